"""Toxicity by two Kneser-Ney models of word pairs, one of toxic and one of ordinary texts.

A pair counts once for each text that holds it. A discount is taken off each
count, and what it frees goes to a simpler model. After a given word, that is
the class's model of single words, raised where both classes together expect the
word there, so a passage that only one class has seen is no evidence by itself. A
single word counts by how many different words stand before it; its discount goes
to counts that the classes share, namely in how many of them the word occurs at
all. A text is judged by the difference of its two log-likelihoods per word, over
the whole text and at its most telling word, so a long text does not hide a short
insult. A logistic curve turns the two numbers into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.operators.joins import checked_broadcast
from civicpanel.storage import cut_lineage

NO_WORD = r"[^\p{L}\p{Nl}\p{No}]+"
BROADCAST_ROWS = 1_000_000
BROADCAST_COUNTS = 3_000_000
SUMS = ("toxic", "ordinary", "toxic_after", "ordinary_after", "toxic_freed", "ordinary_freed")


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of toxic to ordinary texts, and the logistic curve.

    ``words (word, ratio, after)`` tells what a word says where its pair is in no
    table, and what falling back to single words after it adds; ``pairs (pair,
    pair_ratio)`` what a pair says. Both have hashes for keys. Words in neither
    table have the ratio ``unseen``. Without tables, no text has any evidence.
    """

    words: DataFrame | None = None
    pairs: DataFrame | None = None
    unseen: float = 0.0
    curve: tuple[float, float, float] = (-1.0, 0.0, 0.0)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame, curve_rows: int = 20_000, discount: float = 3.0,
        word_discount: float = 1.0, strength: float = 1.0) -> ToxicityModel:
    """Learn from all labelled ``documents`` outside the held-out fifth.

    The logistic curve, which has three numbers, is fitted on about
    ``curve_rows`` texts chosen by a hash, at most a quarter; all others give the
    counts. Equal texts count once. A document with several labels is toxic if
    one says so; null labels and ids are ignored. ``discount`` texts are taken off each
    pair, ``word_discount`` different words before it off each word. The model
    grows with the texts and therefore stays in tables. Without any toxic or any
    ordinary text, the model gives every text its prior.
    """
    known = (labels.filter("doc_id is not null and toxic is not null")
             .filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("h"))
    first = cut_lineage(texts.join(checked_broadcast(known, BROADCAST_ROWS), "doc_id").groupBy("h", "doc_id")
                        .agg(F.max("toxic").alias("toxic"), F.count("*").alias("n"))
                        .groupBy("h").agg(F.max("toxic").alias("toxic"), F.min(F.struct("doc_id", "n")).alias("x"))
                        .select("h", "toxic", "x.*"))
    share = min(0.25, curve_rows / max(1, first.count()))
    for_curve = F.pmod(F.xxhash64("h"), F.lit(1 << 20)) < int(share * (1 << 20))
    sizes = first.groupBy(for_curve.alias("curve")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("toxic") > 0, 1)).alias("toxic")).collect()
    rows = {r["curve"]: r for r in sizes}
    model = ToxicityModel()
    if False in rows and 0 < rows[False]["toxic"] < rows[False]["n"]:
        _set_tables(model, _count(_labelled(texts, first.filter(~for_curve)), discount), discount, word_discount)
    drawn = first.filter(for_curve)
    curve = drawn.select("h", "toxic").join(_evidence(_labelled(texts, drawn), model), "h", "left").fillna(0.0).toPandas()
    model.curve = _fit_curve(curve, strength)
    return model


def _labelled(texts: DataFrame, first: DataFrame) -> DataFrame:
    """The texts of the rows in ``first``; only ids and labels are sent around while they are few enough."""
    return texts.join(checked_broadcast(first, BROADCAST_ROWS), ["doc_id", "h"])


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NO_WORD), "")


def _places(words: Column) -> Column:
    """``(before, word)`` for every place; an empty word stands at the boundary of a text, before its first word and
    after its last."""
    edge = F.array(F.lit(""))
    return F.arrays_zip(F.concat(edge, words).alias("before"), F.concat(words, edge).alias("word"))


def _pair_key(before: Column, word: Column) -> Column:
    return F.xxhash64(before, word)


def _count(labelled: DataFrame, discount: float) -> DataFrame:
    """What the models need to know of each word, and of each pair that more than ``discount`` texts of a class hold.

    A row without ``before`` is about a word: ``toxic`` and ``ordinary`` count the different words before it in texts
    of either class, ``*_after`` the pairs that it begins, and ``*_freed`` what the discount takes off those. A row
    with ``before`` counts the texts that hold the pair. ``n`` repeated rows are one text.
    """
    pairs = F.array_distinct(F.transform(_places(_words(F.col("text"))),
                                         lambda p: F.concat(p["before"], F.lit(" "), p["word"])))
    held = labelled.select((F.col("toxic") > 0).alias("is_toxic"), (1 / F.col("n")).alias("part"),
                           F.explode_outer(pairs).alias("pair")).filter("pair is not null")
    counts = (held.groupBy("pair").agg(F.sum(F.when(F.col("is_toxic"), F.col("part")).otherwise(0.0)).alias("t"),
                                       F.sum(F.when(F.col("is_toxic"), 0.0).otherwise(F.col("part"))).alias("o"))
              .select(F.xxhash64(F.substring_index("pair", " ", 1)).alias("u"),
                      F.xxhash64(F.substring_index("pair", " ", -1)).alias("v"), "t", "o"))
    none, zero = F.lit(None).cast("long"), F.lit(0.0)

    def row(before: Column, word: Column, *sums: Column) -> Column:
        return F.struct(before.alias("before"), word.alias("word"),
                        *[x.alias(name) for x, name in zip(sums, SUMS, strict=True)])

    t, o, most = F.col("t"), F.col("o"), F.lit(discount)
    rows = F.array(row(none, F.col("v"), F.signum(t), F.signum(o), *[zero] * 4),
                   row(none, F.col("u"), zero, zero, t, o, F.least(t, most), F.least(o, most)),
                   F.when(F.greatest(t, o) > discount, row(F.col("u"), F.col("v"), t, o, *[zero] * 4)))
    return cut_lineage(counts.select(F.explode(rows).alias("r")).filter("r is not null").select("r.*")
                       .groupBy("before", "word").agg(*[F.sum(name).alias(name) for name in SUMS]))


def _set_tables(model: ToxicityModel, counts: DataFrame, discount: float, word_discount: float) -> None:
    """Turn counts into probabilities under both models and store their log ratios."""
    single, classes = counts.filter("before is null"), ("toxic", "ordinary")
    n_classes = F.signum("toxic") + F.signum("ordinary")
    totals = single.agg(F.sum(n_classes).alias("shared"), *[F.sum(c).alias(c) for c in classes],
                        *[F.sum(F.least(c, F.lit(word_discount))).alias(f"{c}_freed") for c in classes]).first()
    if not totals["toxic"] or not totals["ordinary"]:
        return

    def alone(name: str) -> Column:
        kept = F.greatest(F.col(name) - word_discount, F.lit(0.0))
        return (kept + n_classes * (totals[f"{name}_freed"] / totals["shared"])) / totals[name]

    def backoff(name: str) -> Column:
        return F.coalesce(F.try_divide(f"{name}_freed", f"{name}_after"), F.lit(1.0))

    either = (F.col("toxic") + F.col("ordinary")) / (totals["toxic"] + totals["ordinary"])
    words = cut_lineage(single.select("word", "toxic_after", "ordinary_after", either.alias("either_alone"),
                                      *[alone(c).alias(f"{c}_alone") for c in classes],
                                      *[backoff(c).alias(f"{c}_backoff") for c in classes]))
    after = F.log(F.col("toxic_backoff") / F.col("ordinary_backoff"))
    model.unseen = math.log(totals["toxic_freed"] / totals["toxic"] * totals["ordinary"] / totals["ordinary_freed"])
    #: words that say no more than an unseen one need no row
    model.words = (words.select("word", F.log(F.col("toxic_alone") / F.col("ordinary_alone")).alias("ratio"),
                                after.alias("after"))
                   .filter((F.abs(F.col("ratio") - model.unseen) > 1e-9) | (F.abs("after") > 1e-9)))
    raised = (F.col("toxic") + F.col("ordinary")) / (F.col("toxic_after") + F.col("ordinary_after")) / F.col("either_alone")

    def given(name: str) -> Column:
        kept = F.try_divide(F.greatest(F.col(name) - discount, F.lit(0.0)), f"{name}_after")
        return F.coalesce(kept, F.lit(0.0)) + F.col(f"{name}_backoff") * F.col(f"{name}_alone") * raised

    firsts = words.select(F.col("word").alias("before"), "toxic_after", "ordinary_after", "toxic_backoff", "ordinary_backoff")
    pairs = (counts.filter("before is not null").select("before", "word", *classes)
             .join(words.select("word", "toxic_alone", "ordinary_alone", "either_alone"), "word").join(firsts, "before"))
    model.pairs = cut_lineage(pairs.select(_pair_key(F.col("before"), F.col("word")).alias("pair"),
                                           (F.log(given("toxic") / given("ordinary")) - after).alias("pair_ratio")))


def _evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(h, mean, peak)`` for each text with words: log-likelihood ratio per word, and the largest of a single word."""
    if model.words is None or model.pairs is None:
        return texts.select("h", F.lit(0.0).alias("mean"), F.lit(0.0).alias("peak")).distinct()
    #: a plain explode would have all texts split once more, to leave out empty ones
    places = (texts.select("h", _words(F.col("text")).alias("words"))
              .select("h", F.explode_outer(_places(F.col("words"))).alias("at"))
              .filter("at.before <> '' or at.word <> ''")
              .select("h", F.xxhash64("at.before").alias("before"), F.xxhash64("at.word").alias("word"))
              .select("h", "word", _pair_key(F.col("before"), F.col("word")).alias("pair")))
    ratio = F.coalesce("pair_ratio", "ratio", F.lit(model.unseen))
    return (places.join(checked_broadcast(model.words, BROADCAST_COUNTS), "word", "left")
            .join(checked_broadcast(model.pairs, BROADCAST_COUNTS), "pair", "left")
            .groupBy("h").agg(F.avg(ratio + F.coalesce("after", F.lit(0.0))).alias("mean"), F.max(ratio).alias("peak")))


def _fit_curve(rows: pd.DataFrame, strength: float) -> tuple[float, float, float]:
    """Logistic regression with a small ridge penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(rows)), rows["mean"], rows["peak"]]).astype(float)
    y = (rows["toxic"].to_numpy() > 0).astype(float)
    penalty, w = np.diag([1e-3, 0.01, 0.01]) * strength, np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w) if len(rows) else (-1.0, 0.0, 0.0)


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability that ``text`` is toxic; null and empty texts get that of no evidence."""
    found = cut_lineage(_evidence(documents.select("text", F.xxhash64("text").alias("h")), model))
    found = found.select(F.col("h").alias("_text_key"), F.col("mean").alias("_mean"), F.col("peak").alias("_peak"))
    bias, a, b = map(float, model.curve)
    sum_ = bias + a * F.coalesce("_mean", F.lit(0.0)) + b * F.coalesce("_peak", F.lit(0.0))
    return (documents.withColumn("_text_key", F.xxhash64("text"))
            .join(checked_broadcast(found, BROADCAST_ROWS), "_text_key", "left")
            .select(*documents.columns, (1 / (1 + F.exp(-sum_))).alias(name)))
