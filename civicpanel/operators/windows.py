"""Ordered computations that stay distributed.

A window partitioned only by a few keys sorts each key's rows in one task; a
key holding a third of all rows would then be a single huge task. The
helpers here split every ordered group into buckets that are monotone in the
ordering, total each bucket, add the totals of earlier buckets (a window over
a small table) and finish with a window inside each bucket. The result equals
the plain window but no task sees more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A seeded hash of ``cols`` mapped to ``[0, 1)``; the same seed gives the same value."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.abs(h.cast("double")) / F.lit(_TWO_63)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (grouping keys
    of summary levels are null by design)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_rk_{k}" for k in keys])


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                   bucket: Column, values: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Running (inclusive) sums of ``values`` in ``order`` within ``by``.

    ``bucket`` must be non-decreasing along ``order`` within each group and
    ``order`` must be unique within a group.
    """
    by = list(by)
    d = df.withColumn("_bucket", bucket)
    totals = d.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_t{i}") for i, v in enumerate(values)])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_o{i}") for i in range(len(values))])
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = join_on_keys(d, offsets, [*by, "_bucket"])
    for i, v in enumerate(values):
        out = out.withColumn(f"{prefix}{v}", F.col(f"_o{i}") + F.sum(v).over(inside))
    return out.drop("_bucket", *[f"_o{i}" for i in range(len(values))])


def rank_within_groups(df: DataFrame, group: Sequence[str], key: Column,
                       tie: Sequence[str], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_n`` (group size) and ``_rank`` (1-based row number by ``key``, then ``tie``).

    ``key`` must lie in ``[0, 1)`` (for example :func:`unit_hash`); each group
    is cut into ``ceil(n / rows_per_bucket)`` key ranges, so a very large group
    is ranked by many tasks.
    """
    group = list(group)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    d = (join_on_keys(df.withColumn("_key", key), sizes, group)
         .withColumn("_one", F.lit(1)))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
    out = running_totals(d, group, [F.col("_key"), *[F.col(t) for t in tie]],
                         F.floor(F.col("_key") * buckets), ["_one"], prefix="_rank")
    return out.withColumnRenamed("_rank_one", "_rank").drop("_one", "_key")


def with_quantile_bucket(df: DataFrame, by: Sequence[str], col: str, n: int = 256,
                         accuracy: int = 10_000, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``_qb``: a bucket of ``col`` within ``by`` that is monotone in ``col``.

    Groups of at most ``rows_per_bucket`` rows are one bucket. Larger groups
    are cut at ``n`` approximate quantiles; only they get cut points, so the
    cut table holds at most ``rows / rows_per_bucket`` groups whatever the
    number of groups. Equal values always share a bucket, which is all
    :func:`running_totals` needs; approximate cuts only make buckets uneven.
    """
    by = list(by)
    keyed = df if by else df.withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    fractions = [i / n for i in range(1, n)]
    large = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_gn"))
             .filter(F.col("_gn") > rows_per_bucket).select(*keys))
    cuts = (join_on_keys(keyed, large, keys, "left_semi")
            .groupBy(*keys).agg(F.percentile_approx(col, fractions, accuracy).alias("_cuts")))
    joined = join_on_keys(keyed, cuts, keys, "left")
    bucket = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(col))), F.lit(0))
    return joined.withColumn("_qb", bucket).drop("_cuts", "_all")


def lag_by_key(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
               offset: int = 1) -> DataFrame:
    """``value`` of the same ``keys`` at ``order - offset`` (an equi-join, not a window)."""
    before = df.select(*keys, (F.col(order) + offset).alias(order), F.col(value).alias(out))
    return df.join(before, [*keys, order], "left")


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, value: str,
                 out: str | None = None) -> DataFrame:
    """Carry the last non-null ``value`` forward within ``keys`` ordered by ``order``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or value, F.last(value, ignorenulls=True).over(w))
