"""The review feed as a corpus: one row per review, re-deliveries collapsed.

The feed may deliver a review more than once; copies agree in every column
but ``loaded_at``.  Collapsing them is one aggregation keyed by
``review_id``, so the corpus comes out hash-partitioned by review, which the
per-document steps downstream reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.text import newline_to_space, tokens
from topiclens.session import partitions_for, shuffle_partitions

_REVIEW_COLS = ("business_id", "user_id", "stars", "posted_at", "text")


def review_documents(reviews: DataFrame, columns: tuple[str, ...] = _REVIEW_COLS) -> DataFrame:
    """One row per distinct ``review_id`` with the review's own values.

    Values come from the earliest-loaded copy (ties broken by the values
    themselves), so the result is deterministic even if copies disagreed.
    Adds ``first_loaded_at`` and ``copies``.
    """
    first = F.min(F.struct(F.col("loaded_at"), *[F.col(c) for c in columns])).alias("_first")
    # A task sorts its partition in memory, so a larger feed gets more partitions, not larger ones.
    n = partitions_for(reviews.sparkSession, reviews.count())
    parts = [n] if n > shuffle_partitions(reviews.sparkSession) else []
    # Partitioned first, the copies are sorted once, not before and after a shuffle.
    agg = reviews.repartition(*parts, "review_id").groupBy("review_id").agg(
        first,
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("review_id", *[F.col(f"_first.{c}").alias(c) for c in columns],
                      "first_loaded_at", "copies")


def load_reviews_corpus(reviews: DataFrame) -> DataFrame:
    """Corpus table with token counts; no review is dropped for bad text."""
    docs = review_documents(reviews)
    return docs.select(
        "review_id", "business_id", "user_id", "stars", "posted_at", "first_loaded_at",
        "text", "copies", F.size(tokens("text")).cast("int").alias("n_tokens"))


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Write (or replace) the corpus table; re-running gives identical content."""
    corpus.write.mode("overwrite").parquet(path)


def tokenized_reviews(reviews: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, tokens, *extra)`` for every distinct review."""
    docs = review_documents(reviews, tuple(dict.fromkeys(("text",) + tuple(extra))))
    return docs.select("review_id", tokens("text").alias("tokens"), *extra)


def normalized_text(reviews_docs: DataFrame) -> DataFrame:
    """Review text with CR/LF replaced by spaces (the text the jobs cluster)."""
    return reviews_docs.withColumn("text", newline_to_space("text"))
