"""The training-data jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm import (decontamination, embedding_dedup, mixing, ngram_join, page_text, permutation_index,
                            pieces, pseudonyms, secrets_crf, toxicity, training_order)
from civicpanel.llm.batches import keep_text_batches_small
from civicpanel.storage import table_path


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return permutation_index.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links, components and the kept row of vectors with a cosine of 0.95 or more."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return embedding_dedup.near_duplicates(vectors, threshold=0.95)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    documents = _texts(spark, tables)
    return encode_documents(documents)


def encode_documents(documents: DataFrame) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` to ``documents`` and drop the text."""
    model = _piece_model()
    return (documents.withColumn("piece_ids", pieces.encode_pieces("text", model))
            .withColumn("n_pieces", F.size("piece_ids").cast("long"))
            .withColumn("round_trip", pieces.decode_pieces("piece_ids", model).eqNullSafe(F.col("text")))
            .drop("text"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents: five-word shingles with a similarity of 0.8 or more."""
    return ngram_join.ngram_jaccard_join(_texts(spark, tables), threshold=0.8, words=5)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    return mixing.mixed_words(documents, weights=(1, 2, 3), share=1.0, most=3.0)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of being toxic for every document, learned outside the held-out fifth."""
    documents = _texts(spark, tables)
    model = toxicity.fit(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return (toxicity.with_toxicity(documents, model)
            .select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def documents_with_pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values of each kind were.

    The session setting ``civicpanel.pseudonyms.key`` holds the secret key. Without
    it, each call draws a new one, so values stay linked only within its result.
    """
    key = spark.conf.get("civicpanel.pseudonyms.key", None) or secrets.token_hex(16)
    documents = _texts(spark, tables)
    return documents.select("doc_id", pseudonyms.with_pseudonyms("text", key).alias("found")).select("doc_id", "found.*")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds secrets, by pattern and as learned from the patterns' findings."""
    documents = _texts(spark, tables)
    tagger = secrets_crf.learn_tagger(documents)
    return documents.select("doc_id", secrets_crf.secret_report("text", tagger).alias("found")).select("doc_id", "found.*")


def training_order_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids in training order to a new folder and return each sequence's place."""
    documents = _texts(spark, tables)
    path = table_path(spark, f"training_order/{uuid.uuid4().hex}")
    return training_order.write_in_training_order(documents, path, _piece_model(), key="first epoch")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of the benchmark, and of how many items."""
    found = decontamination.find_passages(_texts(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    n_hit = decontamination.words_hit("spans")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def _piece_model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page, without its menus, notices, adverts, forms and comments."""
    keep_text_batches_small(spark)
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    model = page_text.fit_main_text_model(spark)
    return (pages.select("page_id", "url", page_text.main_text("html", model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    keep_text_batches_small(spark)
    return spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
