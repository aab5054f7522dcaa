"""Batch size for Python functions over long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_text_batches_small(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand at most ``rows`` rows at once to Python, for the rest of the session.

    Spark's own limit counts rows, not bytes; ten thousand long documents and
    what is made of them would not fit beside each other in an executor.
    """
    if int(spark.conf.get(SETTING)) > rows:
        spark.conf.set(SETTING, str(rows))
