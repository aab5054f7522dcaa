"""Which rows of an embedding table take part in vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, vector array<double>)``: one row per id whose vector can be compared.

    Null ids, null, empty and all-zero vectors and vectors holding null or
    non-finite components are left out. Rows that repeat an id count once, by
    their smallest vector.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (df.filter(F.col(id_col).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(v).alias("vector"))
            .withColumn("vector", F.col("vector").cast("array<double>")))


def commonest_length(vectors: DataFrame) -> int:
    """The vector length most rows have (the larger on a tie); 0 for an empty table."""
    top = (vectors.groupBy(F.size("vector").alias("n")).count()
           .orderBy(F.desc("count"), F.desc("n")).first())
    return top["n"] if top else 0
