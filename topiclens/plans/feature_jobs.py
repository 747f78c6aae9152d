"""Jobs that build the feature tables of the clustering runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.hashing import DEFAULT_NUM_FEATURES
from topiclens.operators import corpus, features, term_statistics
from topiclens.plans.inputs import review_tokens
from topiclens.session import new_run_dir
from topiclens.sources.tables import read_table


def count_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    tok = review_tokens(spark, folder)
    vocab = corpus.vocabulary(tok.select(F.explode("tokens").alias("term")))
    return features.count_vectors(tok, vocab)


def term_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.term_frequency(review_tokens(spark, folder))


def tf_idf_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.tf_idf(review_tokens(spark, folder))


def hashed_tf_job(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    return features.hashed_tf(review_tokens(spark, folder), num_features)


def smoothed_idf_job(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    tok = review_tokens(spark, folder)
    n_docs = tok.count()
    return features.smoothed_idf(features.hashed_tf(tok, num_features), n_docs)


def hashed_tf_idf_job(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    tok = review_tokens(spark, folder)
    htf = features.hashed_tf(tok, num_features)
    return features.hashed_tf_idf(htf, features.smoothed_idf(htf, tok.count()), num_features)


def hash_collisions_job(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    tok = review_tokens(spark, folder)
    return features.hash_collisions(tok.select(F.explode("tokens").alias("term")), num_features)


def tf_idf_after_edits_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Unsmoothed TF-IDF over the current texts, from saved statistics of the reviews as first posted and their edits."""
    path = path or new_run_dir(spark, "term-statistics")
    term_statistics.save_term_statistics(review_tokens(spark, folder), path)
    return term_statistics.tf_idf_after_edits(read_table(spark, folder, "review_edits"), path)
