import numpy as np

from civicpanel.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, rank string"


def plain_search(rows, anchors, positives=5, negatives=3):
    found = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for minus, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            found += [(anchor, positive, n + 1, i, -minus, s) for n, (i, s) in enumerate(fits[:negatives])]
    return sorted(found)


def test_hard_negatives_match_a_plain_search(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 40))
    x = np.floor(256 * (centres[rng.integers(0, 6, 900)] + 0.7 * rng.normal(size=(900, 40)))).astype(int)
    x[500:540] = x[3]  # made-up repeats: many ties
    x[10] = 0
    labels = rng.choice(4, 900, p=[0.6, 0.2, 0.1, 0.1])
    rows = [(i, int(labels[i]), x[i].tolist()) for i in range(900)]
    odd = [(2000, None, [1] * 40), (2001, 1, None), (2002, 1, [None] * 40), (2003, 1, [5, 5]), (None, 1, [1] * 40),
           (7, int(labels[7]), x[7].tolist()), (2050, 3, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    for block_rows in (131_072, 60):
        got = hn.hard_negatives(table, table.filter("vec_id % 50 = 0"), block_rows=block_rows)
        assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, got.collect())) == plain_search(rows, set(range(0, 900, 50)))


def test_hard_negatives_of_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, 1, [2, 0], ""), (1, 1, [10, 0], ""), (2, 2, [9, 0], ""), (3, 2, [10, 0], "")], SCHEMA)
    got = hn.hard_negatives(table, table.filter("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 20, 18)]
    assert hn.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hn.hard_negatives(table, table.limit(0)).count() == 0


def test_bounds_hold_and_leave_out_pairs():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.integers(-300, 300, (60, 8)), 8, axis=1) + rng.integers(-20, 20, (60, 64))
    scores, every = x @ x.T, np.ones((60, 60), bool)
    low, high = np.full(60, 100_000), np.full(60, 900_000)
    i, j = hn.possible_pairs(hn.Summaries.of(x), hn.Summaries.of(x), slice(0, 60), low, high, every)
    kept = np.zeros((60, 60), bool)
    kept[i, j] = True
    fits = (scores >= 100_000) & (scores <= 900_000)
    assert kept[fits].all() and kept.sum() < 1.2 * fits.sum()
