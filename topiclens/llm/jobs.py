"""The corpus operators bound to a folder of tables.

Each job takes ``(spark, folder)`` and returns one DataFrame; ``folder`` holds
``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm import (exact_dedup, exact_search, jaccard_join, language_id, license_scan, mixing, neighbours,
                           packing, span_dedup, toxicity, warc)
from topiclens.sources.tables import read_table


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each group stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document for a mix of 1.5 times the corpus, sources weighing 3, 1, 2 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, epochs=2)


def predicted_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    return language_id.predicted_languages(read_table(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The word BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), capacity=2048).drop("ids")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a web archive states it, after writing and reading the archives."""
    return warc.archive_round_trip(read_table(spark, folder, "pages")).drop("url", "payload")


def predicted_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled documents that are not held out."""
    return toxicity.predicted_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that an earlier document already holds."""
    return span_dedup.remove_repeated_spans(read_table(spark, folder, "documents"))


def highest_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, in whole steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").where(exact_search.finite(F.col("embedding")))
    vectors = vectors.select("vec_id", exact_search.whole_steps(F.col("embedding")).alias("embedding"))
    return exact_search.highest_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
