"""From raw documents to training data, in five stages.

Toxic documents go, one document of each group of near copies stays, secrets
are blanked out, sources are mixed by weight, and the rest is encoded. Each
stage takes all that the one before it kept. ``run`` stores every stage's
result as Parquet and reads it back, so a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm import jobs, mixing, ngram_join, secrets_crf, toxicity
from civicpanel.llm.batches import keep_text_batches_small
from civicpanel.storage import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic. Null and empty texts stay."""
    keep_text_batches_small(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = "toxicity" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    return toxicity.with_toxicity(docs, model, score).filter(F.col(score) < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 0.8 or more; repeated rows count once.

    Documents without words and without an id are no copies of each other and stay.
    """
    keep_text_batches_small(spark)
    extra = ngram_join.ngram_jaccard_join(docs, threshold=0.8, words=5).groupBy("doc_id").agg(
        F.max("kept").alias("kept")).filter("not kept")
    rows = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    return rows.dropDuplicates()


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` brought up to date."""
    keep_text_batches_small(spark)
    tagger = secrets_crf.learn_tagger(docs)
    return (docs.withColumn("text", secrets_crf.without_secrets("text", tagger))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces in place of the text."""
    keep_text_batches_small(spark)
    return jobs.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; every run has a new folder in the warehouse."""
    folder = table_path(spark, f"corpus_pipeline/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
