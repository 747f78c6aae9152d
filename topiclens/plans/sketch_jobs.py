"""Approximate statistics of the review corpus (bounded memory, mergeable)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators import corpus, sketches
from topiclens.plans.inputs import review_tokens


def approx_vocabulary_size_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_vocabulary_size(review_tokens(spark, folder))


def approx_heavy_terms_job(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    return sketches.heavy_terms(review_tokens(spark, folder), phi)


def approx_review_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_length_quantiles(review_tokens(spark, folder))


def approx_distinct_terms_per_business_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_terms(review_tokens(spark, folder, "business_id"), "business_id")


def approx_document_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_document_frequency(corpus.term_counts(review_tokens(spark, folder)))
