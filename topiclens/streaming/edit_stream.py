"""Applying the edit feed to the review table continuously.

Edits are deduplicated by ``edit_id`` in the state store; each micro-batch
quarantines invalid ones, logs the valid ones, and rewrites the hash parts of
the merged table that hold the touched reviews, from the reviews and all
valid edits logged so far.  The winner per review is a max over (edited_at,
edit_id), so an old edit arriving late never overrides a newer one, and a
replayed batch rewrites the same parts with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.sources.edits import classify_edits, merge_edits, read_merged, upsert_partition, winning_edits
from topiclens.streaming.common import EDIT_SCHEMA, deduplicated_feed, read_epochs, run_batches, write_epoch


def stream_apply_review_edits(spark: SparkSession, landing: str, reviews_docs: DataFrame, out: str,
                              checkpoint: str | None = None, available_now: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """Merged table ``(review_id, business_id, posted_at, text, last_edit_id, n_edits)`` under ``out/merged``.

    ``reviews_docs`` holds one row per review (review_id, business_id,
    posted_at, text).
    """
    docs = reviews_docs.select("review_id", "business_id", "posted_at", "text",
                               upsert_partition().alias("part"))
    merged_path = f"{out}/merged"
    initial = docs.select("review_id", "business_id", "posted_at", "text",
                          F.lit(None).cast("long").alias("last_edit_id"), F.lit(0).cast("long").alias("n_edits"),
                          F.lit(False).alias("deleted"), "part")
    initial.write.mode("ignore").partitionBy("part").parquet(merged_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.persist()
        classified = classify_edits(new, docs)
        write_epoch(classified.where(F.col("reason").isNotNull()), f"{out}/quarantine", epoch)
        write_epoch(classified.where(F.col("reason").isNull()).drop("reason"), f"{out}/valid", epoch)
        touched = (spark.read.parquet(f"{out}/valid/epoch={epoch}").select(upsert_partition().alias("part"))
                   .distinct())
        valid = read_epochs(spark, f"{out}/valid")
        valid = valid.where(F.col("epoch") <= epoch).drop("epoch")
        valid_t = valid.withColumn("part", upsert_partition()).join(F.broadcast(touched), "part").drop("part")
        docs_t = docs.join(F.broadcast(touched), "part").drop("part")
        rows = merge_edits(docs_t, winning_edits(valid_t), keep_deleted=True).withColumn("part", upsert_partition())
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(merged_path))
        new.unpersist()

    feed = deduplicated_feed(spark, landing, EDIT_SCHEMA, "edit_id", files_per_trigger)
    run_batches(feed, handle, checkpoint or f"{out}/_checkpoint", available_now)
    return read_merged(spark, merged_path)
