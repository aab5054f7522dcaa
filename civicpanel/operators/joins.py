"""Join helpers: size-checked broadcast and band lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned as is, and the join falls back to a shuffle join that
    adaptive execution may still turn into a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def expand_bands(df: DataFrame, lo: str, hi: str, out: str = "age") -> DataFrame:
    """One row per integer in ``[lo, hi]`` so a range lookup becomes an equi-join."""
    return df.withColumn(out, F.explode(F.sequence(F.col(lo), F.col(hi))))
