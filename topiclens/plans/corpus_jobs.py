"""Jobs over the review corpus: loading, tokens, counts and per-business terms."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.functions.cleaning import cleaned
from topiclens.functions.text import newline_to_space
from topiclens.functions.time import utc_month
from topiclens.operators import corpus
from topiclens.plans.inputs import documents, review_tokens, reviews, with_tokens
from topiclens.session import checkpoint_root, new_run_dir
from topiclens.sources.edits import apply_review_edits, read_merged, write_merged
from topiclens.sources.exports import read_export_lines
from topiclens.sources.reviews import load_reviews_corpus, write_corpus
from topiclens.sources.run_requests import validate_run_requests
from topiclens.sources.tables import read_table


def output_dir(spark: SparkSession, folder: str, name: str) -> str:
    """A stable output folder per input folder, so re-running a job replaces its table."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/topiclens/{name}-{key}"


def load_reviews_corpus_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Collapse re-deliveries into one row per review, write (replace) the corpus table, return it."""
    path = output or output_dir(spark, folder, "reviews-corpus")
    write_corpus(load_reviews_corpus(reviews(spark, folder)), path)
    return spark.read.parquet(path)


def tokenize_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(review_id, tokens)``: the tokens every clustering job sees."""
    return review_tokens(spark, folder)


def read_export_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every uploaded text file."""
    return read_export_lines(read_table(spark, folder, "review_exports"))


def prepare_clustering_input_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(review_id, text)``: every review's cleaned text, also written as text files, one review per line.

    The files go to the new folder ``output``; their lines are exactly the returned texts.
    """
    path = output or new_run_dir(spark, "clustering-input")
    checkpoint_root(spark)
    texts = documents(spark, folder).select("review_id", cleaned("text").alias("text")).checkpoint()
    texts.select("text").write.text(path)
    return texts


def apply_review_edits_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current text of every live review after the edit feed is merged.

    Each call writes the whole merged table to a new folder under ``output``, so
    nothing of an earlier state remains in it; invalid edits go to a
    ``quarantine`` table beside it with their reason.
    """
    path = output or output_dir(spark, folder, "merged-reviews")
    merged, quarantine = apply_review_edits(reviews(spark, folder), read_table(spark, folder, "review_edits"),
                                            keep_deleted=True)
    table = f"{path}/merged-{uuid.uuid4().hex[:12]}"
    write_merged(merged, table)
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    return read_merged(spark, table)


def validate_run_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_run_requests(read_table(spark, folder, "run_requests"))


def word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.word_counts(review_tokens(spark, folder))


def vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    tok = review_tokens(spark, folder)
    return corpus.vocabulary(tok.select(F.explode("tokens").alias("term")))


def term_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.term_counts(review_tokens(spark, folder))


def corpus_size_job(spark: SparkSession, folder: str) -> DataFrame:
    return reviews(spark, folder).agg(F.count_distinct("review_id").alias("n_docs"))


def document_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.document_frequency(corpus.term_counts(review_tokens(spark, folder)))


def corpus_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    normalized = docs.select("review_id", newline_to_space("text").alias("text"))
    return corpus.corpus_profile(with_tokens(docs), normalized)


def distinct_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.distinct_documents(review_tokens(spark, folder))


def duplicate_text_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.duplicate_texts(documents(spark, folder, "business_id"))


def business_top_terms_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per business, the n most used terms (ties by descending term)."""
    tok = review_tokens(spark, folder, "business_id")
    counts = corpus.word_counts(tok, by=("business_id",))
    w = Window.partitionBy("business_id").orderBy(F.col("n").desc(), F.col("term").desc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("business_id", F.col("rank").cast("int"), "term", "n"))


def business_distinctive_terms_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per business, the n terms that most set its reviews apart.

    Each business's tokens form one bag; weight = (count / bag size) x
    ln(B / bdf), with B the businesses that have tokens and bdf those whose
    bag holds the term.
    """
    tok = review_tokens(spark, folder, "business_id")
    counts = corpus.word_counts(tok, by=("business_id",))
    bag = counts.groupBy("business_id").agg(F.sum("n").alias("bag"))
    bdf = counts.groupBy("term").agg(F.count(F.lit(1)).alias("bdf"))
    n_b = bag.count()
    weight = (F.col("n") / F.col("bag")) * F.log(F.lit(n_b) / F.col("bdf"))
    scored = (counts.join(bag, "business_id").join(bdf, "term")
              .select("business_id", "term", weight.alias("weight")).where(F.col("weight") > 0))
    w = Window.partitionBy("business_id").orderBy(F.col("weight").desc(), F.col("term").desc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("business_id", F.col("rank").cast("int"), "term", "weight"))


def monthly_term_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, term, n, docs)`` by UTC month of posting."""
    tok = review_tokens(spark, folder, "posted_at").withColumn("month", utc_month("posted_at"))
    counts = corpus.term_counts(tok, by=("month",))
    return counts.groupBy("month", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
