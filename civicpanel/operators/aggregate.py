"""Aggregations: rollups, ratios of sums, pooled density, class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.numeric import ratio


def row_sum(*cols: str) -> Column:
    """Row-wise sum that is null when any term is null."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def rollup_counts(df: DataFrame, keys: Sequence[str],
                  measures: dict[str, Column]) -> DataFrame:
    """Sum each measure expression per key; sums skip nulls (null when none).

    Spark computes the sums partially before the shuffle, so only one row per
    key and partition crosses the network.
    """
    return df.groupBy(*keys).agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])


def pooled_density(df: DataFrame, keys: Sequence[str], population: str = "column2",
                   density: str = "column7") -> DataFrame:
    """People per area pooled over members: ``Σpop / Σ(pop / density)``.

    The area of each member is recovered from its own density; a member whose
    density is 0 or missing adds its people but no area.
    """
    area = F.when(F.col(density) != 0, F.col(population) / F.col(density))
    return (df.groupBy(*keys)
            .agg(F.sum(population).alias("_pop"), F.sum(area).alias("_area"))
            .select(*keys, F.try_divide(F.col("_pop").cast("double"), F.col("_area")).alias("density")))


def class_balance(df: DataFrame, label: str, by: Sequence[str] = (), digits: int = 4) -> DataFrame:
    """Count of each label value with its share of the group's rows."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*by)) if by else F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", ratio(F.col("count"), total, 1.0, digits))


def group_median(df: DataFrame, keys: Sequence[str], value: str,
                 name: str = "median", count_name: str = "count") -> DataFrame:
    """Exact median (mean of the middle two) and count of non-null values per key."""
    return df.groupBy(*keys).agg(F.median(value).alias(name),
                                 F.count(value).alias(count_name))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 rows_per_bucket: int = 100_000) -> DataFrame:
    """Exact median per key (mean of the two middle values) and ``n`` non-null values.

    Values are counted per distinct value and ranked with distributed running
    totals, so a key with very many rows is never sorted in one task.
    """
    from civicpanel.operators.windows import join_on_keys, running_totals, with_quantile_bucket
    keys = list(keys)
    counted = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg(F.count(F.lit(1)).alias("_c")))
    sizes = counted.groupBy(*keys).agg(F.sum("_c").alias("n"))
    cum = running_totals(with_quantile_bucket(counted, keys, value, rows_per_bucket=rows_per_bucket),
                         keys, [F.col(value)],
                         F.col("_qb"), ["_c"])
    cum = join_on_keys(cum, sizes, keys)
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    picked = cum.groupBy(*keys).agg(
        F.min(F.when(F.col("cum__c") >= lo_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("cum__c") >= hi_rank, F.col(value))).alias("_hi"),
        F.first("n").alias("n"))
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(name), "n")
