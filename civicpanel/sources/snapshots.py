"""Tables updated by batches, kept as numbered snapshots.

A snapshot table is Parquet partitioned by an integer ``snapshot`` column.
Batch ``k`` reads the newest snapshot below ``k`` and writes snapshot ``k``
with dynamic partition overwrite, so running batch ``k`` again after a
failure rewrites the same files from the same input: updates are idempotent
and survive restarts without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.storage import exists


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest snapshot (below ``before`` when given), or None."""
    if not exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.filter(F.col("snapshot") < before)
    return df.agg(F.max("snapshot")).first()[0]


def read_snapshot(spark: SparkSession, path: str, number: int | None, schema=None) -> DataFrame | None:
    """Rows of snapshot ``number`` (None when there is none)."""
    if number is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(path).filter(F.col("snapshot") == number).drop("snapshot")


def write_snapshot(df: DataFrame, path: str, number: int) -> None:
    (df.withColumn("snapshot", F.lit(number)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(path))


def current(spark: SparkSession, path: str) -> DataFrame | None:
    return read_snapshot(spark, path, latest_snapshot(spark, path))
