from collections import defaultdict

import pytest

from civicpanel.llm import mixing


def targets(sizes, weights=(1, 2, 3), most=3):
    """Fill up by repeated sharing among the sources that still take more."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        total, spare = sum(weight[s] for s in free), 0.0
        for s in free:
            target[s] += left * weight[s] / total
            spare += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
        left = spare
    return target


def test_mix_comes_near_its_targets(spark, documents):
    source = lambda i: None if i % 11 == 0 else f"s{i % 5}" if i % 3 else "big"
    rows = [(i, "word " * (i % 40), source(i)) for i in range(3000)] + [(9000, "one", "tiny"), (9001, None, "tiny")]
    table = documents(rows)
    got = mixing.mixed_words(table).toPandas().set_index("doc_id")
    sizes, taken, found = defaultdict(int), defaultdict(int), {}
    for i, text, name in rows:
        size = len((text or "").split())
        assert got["size"][i] == size and got.taken[i] <= 3 * size
        sizes[name] += size
        taken[name] += got.taken[i]
        found[name] = got.target[i]
    for name, target in targets(sizes).items():
        assert found[name] == pytest.approx(target)
        assert abs(taken[name] - target) <= 20
    again = mixing.mixed_words(table.repartition(7)).toPandas().set_index("doc_id")
    assert (again.taken.sort_index() == got.taken.sort_index()).all()
    mixed = mixing.mix_documents(table)
    assert mixed.columns == table.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(i, 0) * got["size"][i] == got.taken[i] for i in got.index)
    assert mixing.mixed_words(table.limit(0)).count() == 0
