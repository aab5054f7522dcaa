"""Near-duplicate embeddings by tiled comparison along principal axes.

Unit vectors are turned onto their principal axes, the widest spread first.
Two tiles are multiplied a few axes at a time; what the remaining axes could
still add to a cosine is bounded by the product of the two remaining norms.
Once no pair of a tile can reach the threshold the tile is finished, and when
few pairs are left only those are carried on. Whatever is left at the end is
checked by the cosine of the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.links import connected_components, local_roots, with_block_pairs
from civicpanel.llm.vectors import commonest_length, usable_vectors
from civicpanel.storage import cut_lineage

NODES = "vec_id long, n_links long, root long"


def near_duplicates(table: DataFrame, threshold: float = 0.95, tile_rows: int = 16_384,
                    step: int = 16) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per vector id of ``table``.

    Vectors link where their cosine is at least ``threshold``; a component is
    named by its smallest id, and that row is kept. Vectors that cannot be
    compared (see :func:`usable_vectors`), or have another length than most,
    link with nothing and are kept. Null ids are dropped and repeated ids
    count once. Every pair of tiles is compared, one task each.
    """
    everyone = table.filter("vec_id is not null").select(F.col("vec_id").cast("long")).distinct()
    rows = usable_vectors(table)
    length = commonest_length(rows)
    rows = cut_lineage(rows.filter(F.size("vector") == length))
    axes = principal_axes(rows, length)
    tiles = max(1, -(-rows.count() // tile_rows))
    placed = with_block_pairs(
        rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
        .withColumn("tiles", F.lit(tiles)), "tile", "tiles")

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _compare_tiles(pdf, key[0] == key[1], axes, threshold, step)

    found = cut_lineage(placed.groupBy("left_block", "right_block").applyInPandas(compare, NODES))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (everyone.join(linked, "vec_id", "left")
            .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def principal_axes(rows: DataFrame, length: int) -> np.ndarray:
    """Columns: the principal axes of all unit vectors, the widest first."""
    def moments(batches):
        total = np.zeros((length, length))
        for pdf in batches:
            if len(pdf):
                unit = _unit(np.stack(pdf["vector"].to_numpy()))
                total += unit.T @ unit
        yield pd.DataFrame({"total": [total.ravel()]})

    parts = rows.select("vector").mapInPandas(moments, "total array<double>")
    cells = parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("s")).collect()
    total = np.zeros(length * length)
    for cell in cells:
        total[cell["pos"]] = cell["s"]
    return np.linalg.eigh(total.reshape(length, length))[1][:, ::-1] if length else np.zeros((0, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def candidate_pairs(left: np.ndarray, right: np.ndarray, threshold: float,
                    step: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose products along principal axes may reach ``threshold``; no other pair does."""
    slack = 1e-4  # the sums run in single precision
    dims = left.shape[1]
    rest = [np.sqrt(np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]) for x in (left, right)]
    dense = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, dims, step):
        end = min(at + step, dims)
        dense += left[:, at:end] @ right[:, at:end].T
        if end == dims:
            return np.nonzero(dense >= threshold - slack)
        bound = np.outer(rest[0][:, end], rest[1][:, end])
        bound += dense
        open_pairs = bound >= threshold - slack
        n = np.count_nonzero(open_pairs)
        if n == 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if n * 50 < open_pairs.size:
            i, j = np.nonzero(open_pairs)
            sums = dense[i, j]
            for a in range(end, dims, step):
                b = min(a + step, dims)
                sums = sums + np.einsum("nd,nd->n", left[i, a:b], right[j, a:b])
                left_over = 0 if b == dims else rest[0][i, b] * rest[1][j, b]
                alive = sums + left_over >= threshold - slack
                i, j, sums = i[alive], j[alive], sums[alive]
            return i, j
    return np.nonzero(dense >= threshold - slack)


def _compare_tiles(pdf: pd.DataFrame, same: bool, axes: np.ndarray, threshold: float, step: int,
                   part: int = 2048) -> pd.DataFrame:
    pdf = pdf.sort_values(["tile", "vec_id"])
    ids, tile = pdf["vec_id"].to_numpy(), pdf["tile"].to_numpy()
    unit = _unit(np.stack(pdf["vector"].to_numpy()))
    turned = (unit @ axes).astype(np.float32)
    split = len(ids) if same else int(np.count_nonzero(tile == tile[0]))
    if not same and split == len(ids):
        return pd.DataFrame({"vec_id": [], "n_links": [], "root": []})
    links = np.zeros(len(ids), dtype=np.int64)
    near, far = [], []
    for a in range(0, split, part):
        a_end = min(a + part, split)
        for b in range(a if same else split, len(ids), part):
            b_end = min(b + part, len(ids))
            i, j = candidate_pairs(turned[a:a_end], turned[b:b_end], threshold, step)
            i, j = i + a, j + b
            if same:
                i, j = i[i < j], j[i < j]
            for s in range(0, len(i), 200_000):
                x, y = i[s:s + 200_000], j[s:s + 200_000]
                real = np.einsum("nd,nd->n", unit[x], unit[y]) >= threshold
                x, y = x[real], y[real]
                links += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
                if len(x):
                    root = local_roots(len(ids), x, y)
                    moved = np.flatnonzero(root != np.arange(len(ids)))
                    near.append(moved)
                    far.append(root[moved])
    if not near:
        return pd.DataFrame({"vec_id": [], "n_links": [], "root": []})
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), dtype=np.int64)
    place[by_id] = np.arange(len(ids))
    root = local_roots(len(ids), place[np.concatenate(near)], place[np.concatenate(far)])
    linked = np.flatnonzero(links)
    return pd.DataFrame({"vec_id": ids[linked], "n_links": links[linked], "root": ids[by_id][root[place[linked]]]})
