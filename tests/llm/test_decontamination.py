import numpy as np
from pyspark.sql import functions as F

from civicpanel.llm import decontamination
from civicpanel.llm.decontamination import words_of


def brute_force(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        n = min(10, len(own))
        for a in range(len(own) - n + 1 if own else 0):
            for b in range(len(words) - n + 1):
                if words[b:b + n] == own[a:a + n]:
                    hit |= set(range(b, b + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_tables():
    """Made-up texts of few different words, so that windows overlap and repeat often."""
    rng = np.random.default_rng(3)

    def text(n, words):
        return " ".join(rng.choice(words, n))

    items = [(i, text(int(n), ["red", "Blue", "tea", "ünder"])) for i, n in enumerate(rng.integers(10, 30, 12))]
    items += [(100, "One two, THREE"), (101, "lone"), (102, ""), (103, None), (104, "red red red red red red red red red red red"),
              (None, "tea tea"), (9, "one two three"), (9, "one two three")]
    documents = []
    for i in range(60):
        item = items[i % 12][1]
        documents.append((i, text(30, ["red", "blue", "tea", "grey"]) + "; " + item[i % 7:] + "\n" + text(5, ["one", "two", "three"])))
    documents += [(200, None), (201, ""), (202, "!?"), (203, "lone"), (204, "RED " * 5000), (None, "lone x"), (203, "lone")]
    return documents, items


def test_passages_match_a_plain_search(spark):
    documents, items = made_up_tables()
    table = spark.createDataFrame([(d, t, "x") for d, t in documents], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [(i, t) for i, t in items if i is not None]
    want = sorted(((d, *brute_force(t, named)) for d, t in documents if d != 204), key=str)
    for at_once in (250_000, 40):  # all windows together, and in parts
        found = decontamination.find_passages(table, benchmark, windows_at_once=at_once)
        rows = [(r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in
                found.withColumn("n_hit", decontamination.words_hit("spans")).collect()]
        assert sorted((r for r in rows if r[0] != 204), key=str) == want
        assert [r for r in rows if r[0] == 204] == [(204, 5000, 5000, ["104"])]


def test_passages_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    row, = decontamination.find_passages(documents, nothing).collect()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert decontamination.find_passages(documents.limit(0), nothing).count() == 0
    assert documents.select(decontamination.words_hit(F.expr("array(struct(2 as first, 5 as end), struct(3 as first, 9 as end))"))
                            .alias("n")).first().n == 7
