"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. As many whole passes over the source as fit
are taken first; the rest of the budget goes to the documents that come first
in a weighted random order: each document draws an exponential key, divided by
its quality weight, and smaller keys come first. Sums of words along the keys
show where the budget ends, which leaves one cut-off key per source. Applying
the mix is then a row-wise comparison with a table of one row per source.

Keys depend only on seed, id and text, so reruns give the same mix. All steps
are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.operators.joins import checked_broadcast
from civicpanel.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
MAX_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts with words of usual length, 0.25 for others (tables, codes, runs without spaces)."""
    mean = F.try_divide(F.length(text), size)
    return F.when((mean >= 3) & (mean <= 12), 1.0).otherwise(0.25)


def sampling_keys(documents: DataFrame, seed: int, carry_row: bool = False) -> DataFrame:
    """``(doc_id, source, size, key, slice)``, with the whole row as ``_row`` if wanted.

    The slice number grows with the key.
    """
    uniform = (F.abs(F.xxhash64(F.lit(seed), "doc_id", "text").cast("double")) + 1) / (2.0 ** 63 + 4096)
    carried = [F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")] if carry_row else []
    text, size = F.col("text"), F.col("size")
    return (documents.select("doc_id", "source", "text", word_count(text).alias("size"), *carried)
            .withColumn("key", -F.log(uniform) / quality_weight(text, size)).drop("text")
            .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES)))


def source_budgets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, source_size)``.

    Sources by code point, null last, take ``weights`` in turn. They divide
    ``share`` of all words by weight; no source gets more than ``most`` times
    its size, and what it leaves is divided among the others by weight. The
    level that all unfilled sources share is found by going through the
    sources in the order in which they fill up.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))
    filling = Window.orderBy("fills_at", "_n")
    budget = F.sum("source_size").over(everything) * share
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0.0)))
             / F.sum("w").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    shared = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "_n", "level"))).over(everything)
    return (sizes.withColumn("_n", F.row_number().over(by_name))
            .withColumn("w", F.element_at(turn, (F.col("_n") - 1) % len(weights) + 1).cast("double"))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("budget", budget).withColumn("fills_at", F.col("cap") / F.col("w"))
            .withColumn("level", level).withColumn("shared", shared["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("shared") * F.col("w"), F.col("cap"))).alias("target")))


def mixing_plan(keys: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                most: float = 3.0) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``passes``, and where the partial pass ends.

    The partial pass takes the slices before ``last_slice`` and, inside it, keys
    up to ``last_key``: the document on the boundary is taken if at least half
    of it fits. Only that one slice per source is sorted.
    """
    slices = cut_lineage(keys.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    budgets = source_budgets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(budgets.withColumn("passes", passes.cast("long"))
                       .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    totals = slices.withColumn("_before", F.sum("words").over(so_far) - F.col("words"))
    ends = (_with_source(totals, plan.select("source", "rest"))
            .filter((F.col("_before") < F.col("rest")) & (F.col("_before") + F.col("words") >= F.col("rest")))
            .select("source", "rest", "_before", F.col("slice").alias("last_slice")))
    ends = cut_lineage(ends)
    inside = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2
    last = (_with_source(keys, ends).filter("slice = last_slice").withColumn("_middle", middle)
            .filter("_middle <= rest").groupBy("source").agg(F.max("key").alias("last_key")))
    plan = _with_source(plan.drop("rest"), ends.select("source", "last_slice"), "left")
    return _with_source(plan, last, "left")


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row per source; a null source is a source of its own."""
    other = checked_broadcast(per_source.withColumnRenamed("source", "_source"), MAX_SOURCES)
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def with_copies(keys: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the columns of ``plan`` and ``copies``, how often the mix takes the document."""
    partial = (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & (F.col("key") <= F.col("last_key")))
    return (_with_source(keys, plan)
            .withColumn("copies", F.col("passes") + F.coalesce(partial, F.lit(False)).cast("long")))


def mixed_words(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                most: float = 3.0, seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``documents (doc_id, text, source)``.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted. Null and empty texts have no words. Rows with equal keys (repeated
    rows) are taken or left together. Other columns are ignored.
    """
    keys = cut_lineage(sampling_keys(documents, seed))
    return (with_copies(keys, mixing_plan(keys, weights, share, most))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                  most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``documents`` repeated as often as it takes them, with their columns."""
    keys = cut_lineage(sampling_keys(documents, seed))
    plan = mixing_plan(keys, weights, share, most)
    return (with_copies(sampling_keys(documents, seed, carry_row=True), plan).filter("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))
