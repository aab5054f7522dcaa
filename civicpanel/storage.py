"""Where stored tables and checkpoints live.

Stored tables go under ``civicpanel.warehouse.dir`` when the session sets it,
else under Spark's own ``spark.sql.warehouse.dir``; on a cluster both point at
shared storage. Lineage is cut with ``checkpoint()`` into the folder named by
``spark.checkpoint.dir``; only when the session names none is a folder under
the warehouse used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "civicpanel.warehouse.dir"


def warehouse_dir(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so that lost executors do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
