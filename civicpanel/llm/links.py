"""Links between rows: block-pair comparison and connected components.

Comparing all rows of a table needs every pair of blocks once. A block pair
returns one row per node, its number of links and the smallest node it
reaches inside the pair, so a group of thousands of mutual copies costs
thousands of rows, never all their pairs. Components are then joined up
across block pairs by :func:`connected_components`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.storage import cut_lineage


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it reaches over the edges ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new


def with_block_pairs(df: DataFrame, block: str, blocks: str) -> DataFrame:
    """Copy each row to every block pair it belongs to: ``left_block <= right_block``.

    ``block`` is the row's block number, ``blocks`` the number of blocks that
    its group was cut into. A row is sent ``blocks`` times.
    """
    other = F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    return (df.withColumn("_other", other)
            .withColumn("left_block", F.least(block, "_other"))
            .withColumn("right_block", F.greatest(block, "_other")).drop("_other"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: link every larger neighbour
    to a node's smallest neighbour, then every smaller one. Both keep the
    components and shorten paths, so a few rounds do. Each round is stored,
    and a lost executor recomputes one round at most. Null ends and loops
    link nothing; an empty table gives an empty result.
    """
    oriented = (edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .distinct())
    links = cut_lineage(oriented)
    before = None
    for _ in range(max_rounds):
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        links = cut_lineage(_toward_smallest(_larger_to_smallest(links)))
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = links.groupBy("u").agg(F.min("v").alias("v"))
    return (roots.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("v", "v").distinct()))


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct())


def _toward_smallest(links: DataFrame) -> DataFrame:
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def group_blocks(df: DataFrame, group: list[str], order: str, rows_per_block: int) -> DataFrame:
    """Add ``block`` and ``blocks``: each group cut into evenly filled blocks by a hash of ``order``."""
    sizes = df.groupBy(*group).agg(F.count("*").alias("_n"))
    return (df.join(sizes, group)
            .withColumn("blocks", F.ceil(F.col("_n") / rows_per_block).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64(order), F.col("blocks")).cast("int")).drop("_n"))


def first_per_group(df: DataFrame, group: list[str], *order) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
