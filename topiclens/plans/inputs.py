"""Shared inputs of the jobs: the review corpus and its tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import newline_to_space, tokens
from topiclens.sources.reviews import review_documents
from topiclens.sources.tables import read_table


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def documents(spark: SparkSession, folder: str | DataFrame, *columns: str) -> DataFrame:
    """One row per distinct review with ``text`` and the requested columns.

    In place of a folder, jobs take any table of texts with a unique ``review_id``,
    or ``doc_id`` as text files have it; results call either ``review_id``.
    """
    cols = tuple(dict.fromkeys(("text",) + columns))
    if isinstance(folder, DataFrame):
        key = "review_id" if "review_id" in folder.columns else "doc_id"
        return folder.select(F.col(key).alias("review_id"), *cols)
    return review_documents(reviews(spark, folder), cols)


def with_tokens(docs: DataFrame, *keep: str) -> DataFrame:
    """``(review_id, *keep, tokens)`` from a document table with ``text``."""
    return docs.select("review_id", *keep, tokens("text").alias("tokens"))


def review_tokens(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return with_tokens(documents(spark, folder, *keep), *keep)


def normalized_texts(docs: DataFrame) -> DataFrame:
    return docs.select("review_id", newline_to_space("text").alias("text"))

