"""Merging the edit feed into the review corpus.

An edit either replaces a review's text (``update``) or removes the review
(``delete``).  Edits arrive out of order and may be delivered twice; the
winner for a review is the valid edit with the latest ``edited_at``, ties to
the larger ``edit_id``, whatever order the edits were loaded in.  Because the
winner is a max over a total order, merging is commutative and idempotent:
replaying edits never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.sources.reviews import review_documents

MERGED_COLUMNS = ("review_id", "business_id", "posted_at", "text", "last_edit_id", "n_edits")
UPSERT_PARTS = 64


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` (repeated deliveries are identical rows)."""
    first = F.min(F.struct("review_id", "action", "text", "edited_at", "loaded_at")).alias("e")
    return edits.groupBy("edit_id").agg(first).select("edit_id", "e.*")


def classify_edits(edits: DataFrame, review_ids: DataFrame) -> DataFrame:
    """Deduplicated edits with a ``reason`` column: null when valid.

    Invalid: the review does not exist (orphan), an update without text, or
    an unknown action.
    """
    known = review_ids.select("review_id").distinct().withColumn("_known", F.lit(True))
    e = distinct_edits(edits).join(known, "review_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("orphan: review not found"))
              .when(~F.col("action").isin("update", "delete"), F.lit("unknown action"))
              .when((F.col("action") == "update") & F.col("text").isNull(), F.lit("update without text")))
    return e.withColumn("reason", reason).drop("_known")


def winning_edits(valid_edits: DataFrame) -> DataFrame:
    """``(review_id, action, text, edit_id, n_edits)``: the latest valid edit per review."""
    order = F.struct("edited_at", "edit_id", "action", "text")
    return (valid_edits.groupBy("review_id")
            .agg(F.max(order).alias("w"), F.count(F.lit(1)).alias("n_edits"))
            .select("review_id", F.col("w.action").alias("action"), F.col("w.text").alias("text"),
                    F.col("w.edit_id").alias("edit_id"), "n_edits"))


def merge_edits(docs: DataFrame, winners: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Apply winners to ``docs(review_id, business_id, posted_at, text)``.

    With ``keep_deleted`` deleted reviews stay as rows flagged ``deleted``
    (tombstones), so a table part whose reviews were all deleted is still
    rewritten by an upsert.
    """
    j = docs.join(winners.withColumnRenamed("text", "new_text"), "review_id", "left")
    deleted = F.coalesce(F.col("action") == "delete", F.lit(False))
    out = j.select("review_id", "business_id", "posted_at",
                   F.when(F.col("action") == "update", F.col("new_text")).otherwise(F.col("text")).alias("text"),
                   F.col("edit_id").alias("last_edit_id"),
                   F.coalesce(F.col("n_edits"), F.lit(0)).cast("long").alias("n_edits"),
                   deleted.alias("deleted"))
    return out if keep_deleted else out.where(~F.col("deleted")).drop("deleted")


def apply_review_edits(reviews: DataFrame, edits: DataFrame,
                       keep_deleted: bool = False) -> tuple[DataFrame, DataFrame]:
    """Current text of every live review, and the quarantined edits.

    Returns ``(merged, quarantine)``; ``quarantine`` holds the invalid edits
    with their ``reason``.  ``keep_deleted`` keeps deleted reviews as
    tombstone rows for upserts.
    """
    docs = review_documents(reviews, ("business_id", "posted_at", "text")).select(
        "review_id", "business_id", "posted_at", "text")
    classified = classify_edits(edits, docs)
    valid = classified.where(F.col("reason").isNull())
    quarantine = classified.where(F.col("reason").isNotNull())
    return merge_edits(docs, winning_edits(valid), keep_deleted), quarantine


def upsert_partition(review_id: str = "review_id") -> F.Column:
    return F.pmod(F.hash(F.col(review_id)), F.lit(UPSERT_PARTS)).alias("part")


def write_merged(rows: DataFrame, path: str) -> None:
    """Upsert merged rows (with tombstones): only the hash parts holding them are replaced.

    The table is partitioned by a hash of ``review_id``; with dynamic
    partition overwrite, writing the complete rows of some parts rewrites
    only those parts.  Writing the same rows again leaves the table unchanged.
    """
    (rows.withColumn("part", upsert_partition())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Live reviews of a merged table (tombstones dropped)."""
    return spark.read.parquet(path).where(~F.col("deleted")).select(*MERGED_COLUMNS)
