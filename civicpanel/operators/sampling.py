"""Splits, class weights and oversampling, all seeded and reproducible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.operators.windows import rank_within_groups, unit_hash


def split_within_groups(df: DataFrame, group: Sequence[str], ids: Sequence[str],
                        test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Random train/test split inside each group; groups of one row are dropped.

    Exactly ``ceil(test_fraction · n)`` rows of a group of ``n`` go to test:
    rows are ranked by a seeded hash of their ids, so the same seed always
    gives the same split and labels play no part.
    """
    ranked = rank_within_groups(df, group, unit_hash(*ids, seed=seed), list(ids))
    n_test = F.ceil(F.col("_n") * F.lit(test_fraction))
    return (ranked.filter(F.col("_n") > 1)
            .withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train"))
            .drop("_n", "_rank"))


def class_weight(df: DataFrame, label: str) -> DataFrame:
    """Negatives, positives and their ratio (the weight of a positive row)."""
    return (df.agg(F.count(F.when(F.col(label) == 0, 1)).alias("negatives"),
                   F.count(F.when(F.col(label) == 1, 1)).alias("positives"))
            .withColumn("scale_pos_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives"))))


def with_weight(df: DataFrame, label: str, positive_weight: float, out: str = "weight") -> DataFrame:
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))


def oversample(df: DataFrame, label: str, ids: Sequence[str], seed: int = 42) -> DataFrame:
    """Keep every row once (``copy`` 0) and add minority rows drawn with
    replacement (``copy`` 1..d) until both classes have the majority count.

    Draws are made without collecting: minority rows get a dense rank by a
    seeded hash, each extra copy picks a rank by another hash, and an
    equi-join fetches it.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = df.withColumn("copy", F.lit(0))
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return base
    minority = min(counts, key=lambda k: (counts[k], k))
    n_min = counts[minority]
    deficit = max(counts.values()) - n_min
    pool = rank_within_groups(df.filter(F.col(label) == minority).withColumn("_g", F.lit(0)), ["_g"],
                              unit_hash(*ids, seed=seed), list(ids)).drop("_g", "_n")
    draws = (df.sparkSession.range(1, deficit + 1).withColumnRenamed("id", "copy")
             .withColumn("_rank", (F.floor(unit_hash("copy", seed=seed + 1) * n_min) + 1).cast("long")))
    extra = draws.join(pool, "_rank").drop("_rank")
    return base.unionByName(extra.select(*df.columns, "copy"))


def assign_folds(df: DataFrame, ids: Sequence[str], k: int = 5, seed: int = 7,
                 stratify: str | None = None, out: str = "fold") -> DataFrame:
    """Disjoint folds ``0..k-1``: rows ranked by a seeded hash (within each
    class when stratified) and dealt round-robin, so fold sizes differ by at
    most one per class."""
    group = [stratify] if stratify else ["_g"]
    d = df if stratify else df.withColumn("_g", F.lit(0))
    ranked = rank_within_groups(d, group, unit_hash(*ids, seed=seed), list(ids))
    return (ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int"))
            .drop("_n", "_rank", *([] if stratify else ["_g"])))
