"""Turns a table of documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last keep the columns of the documents.
``run`` applies them to ``<folder>/documents.parquet`` and stores what each
stage returns, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from topiclens.llm.jobs import tokenizer_file
from topiclens.session import new_run_dir, small_batches
from topiclens.sources.tables import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled documents teach."""
    return language_id.keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.drop_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return jaccard_join.keep_one_of_each_group(docs, width=5, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or shorten sources to weights of 3, 1 and 2 in turn."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, epochs=2))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("language identification", recognised_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate join", dissimilar_texts),
    ("source mixing", weighted_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stored = new_run_dir(spark, name.replace(" ", "-"))
        with small_batches(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(stored)
        docs = spark.read.schema(result.schema).parquet(stored)
    return docs
