"""Writers: whole-table replacement, year-partition replacement and CSV export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` whole and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df``; return those, read back.

    Uses dynamic partition overwrite, so loading year 109 again never touches
    the files of years 103-108, and the result holds year 109 alone. The
    partitions are noted while writing, so ``df`` is worked out once.
    """
    seen = Observation()
    (df.observe(seen, F.collect_set(F.struct(*partition_by)).alias("partitions")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    written = seen.get.get("partitions") or []
    mine = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(row[c]))
                                                                  for c in partition_by]) for row in written], F.lit(False))
    return df.sparkSession.read.parquet(path).filter(mine).select(*df.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = True, bom: bool = False) -> None:
    """Write ``df`` as CSV with one header line; nulls become empty fields.

    ``single_file`` funnels the rows through one task, so use it only for
    report-sized outputs (a mart of towns by years); order is preserved.
    ``bom`` prefixes U+FEFF to the first header for spreadsheet tools.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, "﻿" + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def read_csv(spark, path: str, schema=None, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV with a header, with a declared schema when given."""
    reader = spark.read.option("header", True).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def count_written(spark, path: str) -> tuple[int, int]:
    """Rows (header excluded) and columns of a CSV folder written by ``write_csv``."""
    back = spark.read.option("header", True).csv(path)
    return back.count(), len(back.columns)

