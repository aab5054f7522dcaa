import numpy as np

from civicpanel.llm import embedding_dedup, permutation_index

SCHEMA = "vec_id long, embedding array<float>, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [float(x) if x is not None else None for x in v], "x")
                                  for i, v in vectors], SCHEMA)


def odd_rows(length):
    return [(900, None), (901, [0.0] * length), (902, [float("nan")] * length), (903, [None] * length), (904, []),
            (None, [1.0] * length)]


def test_nearest_neighbours_reach_recall_in_every_shard(spark):
    x = np.random.default_rng(1).normal(size=(800, 12)).astype(np.float32)
    x[700:] = x[0]  # a vector that many rows share
    rows = table(spark, [*enumerate(x), *odd_rows(12), (5, x[5])])
    got = permutation_index.nearest_neighbours(rows, rows.filter("vec_id % 40 = 0"), k=5, pivots=32, min_rerank=50,
                                               rerank_share=0.3, shard_rows=300, block_rows=8).toPandas()
    hits = 0
    for query in range(0, 800, 40):
        distance = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        true = np.lexsort((np.arange(800), distance))[:5]
        mine = got[got.query_id == query].sort_values("rank")
        assert np.allclose(mine.score, distance[mine.vec_id]) and mine["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(true) & set(mine.vec_id))
    assert hits >= 0.9 * 100
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [700, 701, 702, 703, 704]


def test_nearest_neighbours_of_small_and_empty_tables(spark):
    rows = table(spark, [(0, [1, 0]), (1, [0, 1]), (2, [1, 0])])
    got = permutation_index.nearest_neighbours(rows, rows.filter("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 2), (2, 1)]
    assert permutation_index.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + 0.08 * rng.normal(size=(300, 16))
    rows = table(spark, [*enumerate(x), *odd_rows(16), (950, [1.0, 2.0])])
    got = embedding_dedup.near_duplicates(rows, tile_rows=80, step=4).toPandas().set_index("vec_id")
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach) > 0
    assert got.loc[range(300)].n_links.tolist() == (linked.sum(1) - 1).tolist()
    assert got.loc[range(300)].component_id.tolist() == reach.argmax(1).tolist()
    assert got.loc[[900, 901, 902, 903, 904, 950]].kept.all() and (got.kept == (got.index == got.component_id)).all()
    assert embedding_dedup.near_duplicates(rows.limit(0)).count() == 0
