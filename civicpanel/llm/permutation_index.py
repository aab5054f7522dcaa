"""Approximate nearest neighbours by a permutation index.

Every vector is described by the order in which it sees a fixed set of pivot
vectors. Vectors that lie close together see the pivots in nearly the same
order. A pivot's inverted file holds, for each vector of a shard, the place of
the pivot in that vector's order. A query walks the files of its nearest
pivots, adds up the differences in place (the footrule distance), and only the
vectors with the smallest sums are compared by true distance.

The index is cut into shards by a hash of the id, and queries into blocks;
each (shard, block) is one task of bounded size and returns ``k`` rows per
query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.llm.vectors import commonest_length, usable_vectors

FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 256,
                       prefix: int | None = None, rerank_share: float = 0.2, min_rerank: int = 1000,
                       shard_rows: int = 16_384, block_rows: int = 4_096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of ``table`` found for each query.

    ``table`` and ``queries`` hold ``vec_id`` and ``embedding``; other columns
    are ignored. ``score`` is the Euclidean distance in double precision,
    nearest first, ties to the smaller id. A query's own id is no candidate.
    ``pivots`` vectors are drawn from the table by a hash of their id (the
    only sample; every row is indexed). ``prefix`` nearest pivots are kept per
    vector, all by default. In each shard the best ``rerank_share`` by footrule
    distance, and ``min_rerank`` at least, are compared exactly, so smaller
    tables are searched exactly. Rows that :func:`usable_vectors` leaves out
    and vectors of another length than the table's commonest take no part.
    """
    rows = usable_vectors(table)
    length = commonest_length(rows)
    rows = rows.filter(F.size("vector") == length)
    asked = usable_vectors(queries).filter(F.size("vector") == length)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    centres = np.array([r["vector"] for r in drawn], dtype=np.float64).reshape(len(drawn), length)
    prefix = min(prefix or len(drawn), len(drawn))
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // block_rows))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
               .withColumn("block", every(blocks)))
    wanted = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .withColumn("shard", every(shards)))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(shard, block, centres, prefix, k, rerank_share, min_rerank)

    found = (indexed.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block"))
             .applyInPandas(search, FOUND))
    w = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def pivot_places(vectors: np.ndarray, centres: np.ndarray, prefix: int) -> np.ndarray:
    """Place of each pivot in each vector's order, nearest 0; ``prefix`` where it is not among the nearest."""
    distance = (centres ** 2).sum(1) - 2 * vectors @ centres.T
    order = np.argsort(distance, axis=1, kind="stable")[:, :prefix]
    places = np.full(distance.shape, prefix, dtype=np.int16)
    np.put_along_axis(places, order, np.arange(prefix, dtype=np.int16)[None, :], axis=1)
    return places


def _search_shard(shard: pd.DataFrame, block: pd.DataFrame, centres: np.ndarray, prefix: int, k: int,
                  rerank_share: float, min_rerank: int) -> pd.DataFrame:
    if shard.empty or block.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    shard = shard.sort_values("vec_id")
    ids, vectors = shard["vec_id"].to_numpy(), np.stack(shard["vector"].to_numpy())
    asked = np.stack(block["vector"].to_numpy())
    inverted = np.ascontiguousarray(pivot_places(vectors, centres, prefix).T)
    places = pivot_places(asked, centres, prefix)
    keep = min(len(ids), max(min_rerank, k + 1, int(np.ceil(rerank_share * len(ids)))))
    out = []
    for query, vector, seen in zip(block["vec_id"], asked, places, strict=True):
        footrule = np.zeros(len(ids), dtype=np.int64)
        for pivot in np.flatnonzero(seen < prefix):
            footrule += np.abs(inverted[pivot] - seen[pivot])
        ranked = footrule * len(ids) + np.arange(len(ids))  # ties to the smaller id
        near = np.argpartition(ranked, keep - 1)[:keep] if keep < len(ids) else np.arange(len(ids))
        near = near[ids[near] != query]
        score = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out)
