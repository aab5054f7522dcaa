"""Hard negatives for contrastive training: rows of other labels that score almost as high as the positives.

Every vector is cut into equal segments, and each segment's mean and deviation
are stored. The inner product of two segments is the product of their means,
give or take the product of their deviations, so the sums over all segments
bound a score from both sides. Pairs that cannot score high enough, or must
score too high, drop out; the others are bounded again with smaller segments,
and only what is left in the end is scored exactly, in whole numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.storage import cut_lineage

SEGMENTS = (2, 8, 32)
BEST = "anchor_id long, place int, vec_id long, score long"
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, block_rows: int = 131_072) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables have ``vec_id``, ``label`` and ``vector array<long>``; other
    columns are ignored. A score is the inner product with the anchor; higher
    ones come first, ties by smaller ``vec_id``. An anchor's positives are its
    best ``positives`` other rows of the same label. For each of them the best
    ``negatives`` rows of other labels are returned whose score is between
    ``low_percent`` and ``high_percent`` of the positive's.

    Rows with a null id, label, vector or component take no part, nor do
    vectors of another length than most. Rows that repeat an id count once, by
    the smallest label and vector. Scores must fit 64 bits.

    Anchors and rows are dealt into blocks by a hash, and each pair of blocks
    is searched by one task, so no label or id gathers in one place.
    """
    rows = cut_lineage(_usable(vectors))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    same = F.size("vector") == (length["n"] if length else 0)
    rows, chosen = rows.filter(same), _usable(anchors).filter(same)

    everything = chosen.select("*", F.array(F.lit(LOWEST)).alias("lows"), F.array(F.lit(HIGHEST)).alias("highs"))
    best = cut_lineage(_best(rows, everything, True, positives, block_rows))
    ranges = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    limits = (chosen.join(ranges, chosen["vec_id"] == ranges["anchor_id"])
              .select("vec_id", "label", "vector", *[F.transform("found", limit).alias(name) for name, limit in (
                  ("lows", lambda p: -_whole(-p["score"], low_percent)),
                  ("highs", lambda p: _whole(p["score"], high_percent)))]))
    worst = _best(rows, limits, False, negatives, block_rows)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return (worst.join(positive, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _whole(score: F.Column, percent: int) -> F.Column:
    """The largest whole number that is at most ``percent`` of ``score``."""
    product = score.cast("decimal(38,0)") * F.lit(percent)
    return F.floor(product / F.lit(100)).cast("long")


def _usable(table: DataFrame) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull())
    return (table.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, block_rows: int) -> DataFrame:
    """The ``count`` best rows, with their ``rank``, for each range of scores that an anchor asks for."""
    slots = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(2 * slots, -(-rows.count() // block_rows))
    anchor_blocks = max(1, -(-anchors.count() // (block_rows // 4)))

    def dealt(table: DataFrame, block: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(block, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return best_in_ranges(asked, held, same_label, count)

    keys = ["row_block", "anchor_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, BEST)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


@dataclass
class Summaries:
    """Means and deviations of the segments of some vectors, for each number of segments.

    Both are scaled by the root of the segment's length, so that products of
    means and of deviations add up to bounds of the inner product.
    """

    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> Summaries:
        means, deviations = [], []
        for segments in SEGMENTS:
            if segments < vectors.shape[1]:
                parts = np.array_split(vectors.astype(float), segments, axis=1)
                means.append(np.stack([p.mean(1) * p.shape[1] ** 0.5 for p in parts], axis=1))
                deviations.append(np.stack([p.std(1) * p.shape[1] ** 0.5 for p in parts], axis=1))
        return cls(means, deviations)


def possible_pairs(anchors: Summaries, rows: Summaries, part: slice, low: np.ndarray, high: np.ndarray,
                   allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs among ``allowed`` whose score may lie between an anchor's ``low`` and ``high``; no other pair does."""
    at, of = np.nonzero(allowed)
    dense = True
    for mean, deviation, row_mean, row_deviation in zip(anchors.means, anchors.deviations, rows.means, rows.deviations):
        row_mean, row_deviation = row_mean[part], row_deviation[part]
        if dense:
            middle, width = (mean @ row_mean.T)[at, of], (deviation @ row_deviation.T)[at, of]
        else:
            middle = np.einsum("nd,nd->n", mean[at], row_mean[of])
            width = np.einsum("nd,nd->n", deviation[at], row_deviation[of])
        width += 1e-9 * (np.abs(middle) + width) + 1e-6  # rounding
        open_pairs = (middle + width >= low[at]) & (middle - width <= high[at])
        at, of = at[open_pairs], of[open_pairs]
        dense = len(at) * 20 > allowed.size
    return at, of


def exact_scores(left: np.ndarray, right: np.ndarray, at: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Inner products of the chosen pairs of whole-number vectors."""
    return np.concatenate([np.einsum("nd,nd->n", left[at[s:s + 100_000]], right[of[s:s + 100_000]])
                           for s in range(0, len(at), 100_000)] or [np.zeros(0, dtype=np.int64)])


def best_in_ranges(asked: pd.DataFrame, held: pd.DataFrame, same_label: bool, count: int) -> pd.DataFrame:
    """The best ``count`` rows of ``held`` for each range of scores of each anchor in ``asked``."""
    results = []
    if len(asked) and len(held):
        row_ids, row_labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        row_vectors = np.stack(held["vector"].to_numpy())
        summaries = Summaries.of(row_vectors)
        for start in range(0, len(asked), 512):
            some = asked.iloc[start:start + 512]
            results.append(_best_of_some(some, row_ids, row_labels, row_vectors, summaries, same_label, count))
    return pd.concat(results) if results else pd.DataFrame(columns=["anchor_id", "place", "vec_id", "score"])


def _best_of_some(asked: pd.DataFrame, row_ids: np.ndarray, row_labels: np.ndarray, row_vectors: np.ndarray,
                  summaries: Summaries, same_label: bool, count: int) -> pd.DataFrame:
    ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
    vectors = np.stack(asked["vector"].to_numpy())
    own = Summaries.of(vectors)
    places = max(map(len, asked["lows"]))
    lows, highs = np.full((len(asked), places), HIGHEST), np.full((len(asked), places), LOWEST)
    for i, (low, high) in enumerate(zip(asked["lows"], asked["highs"])):
        lows[i, :len(low)], highs[i, :len(high)] = low, high
    enough = lows.copy()  # what a row must score to be among the best so far
    best = pd.DataFrame({"anchor": [], "place": [], "vec_id": [], "score": []}, dtype=np.int64)
    at, step = 0, 256
    while at < len(row_ids):
        part = slice(at, at + step)
        allowed = (labels[:, None] == row_labels[part]) == same_label
        allowed &= ids[:, None] != row_ids[part]
        i, j = possible_pairs(own, summaries, part, enough.min(1), highs.max(1), allowed)
        scores = exact_scores(vectors, row_vectors[part], i, j)
        found = [best]
        for place in range(places):
            fits = (scores >= enough[i, place]) & (scores <= highs[i, place])
            found.append(pd.DataFrame({"anchor": i[fits], "place": place, "vec_id": row_ids[part][j[fits]],
                                       "score": scores[fits]}))
        if sum(map(len, found[1:])):
            best = (pd.concat(found).sort_values(["anchor", "place", "score", "vec_id"],
                                                 ascending=[True, True, False, True])
                    .groupby(["anchor", "place"], sort=False).head(count))
            full = best.groupby(["anchor", "place"], sort=False)["score"].agg(["size", "min"]).reset_index()
            full = full[full["size"] == count]
            enough[full["anchor"], full["place"]] = full["min"]
        at, step = at + step, min(2 * step, 4096)
    return pd.DataFrame({"anchor_id": ids[best["anchor"]], "place": best["place"], "vec_id": best["vec_id"],
                         "score": best["score"]})
