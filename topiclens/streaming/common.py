"""Feeds and epoch-keyed outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

REVIEW_SCHEMA = ("review_id bigint, business_id bigint, user_id bigint, stars int, "
                 "posted_at timestamp, loaded_at timestamp, text string")
EDIT_SCHEMA = ("edit_id bigint, review_id bigint, action string, text string, "
               "edited_at timestamp, loaded_at timestamp")
EXPORT_SCHEMA = "export_id bigint, business_id bigint, exported_at timestamp, body string"


def read_feed(spark: SparkSession, landing: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def deduplicated_feed(spark: SparkSession, landing: str, schema: str, key: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """A feed that emits each ``key`` once, from its first arrival.

    Deduplication keeps the seen keys in the state store, checkpointed with
    the query, so a restart neither repeats nor loses a key; configure the
    RocksDB state store provider when the number of keys is large.
    """
    return read_feed(spark, landing, schema, files_per_trigger).dropDuplicates([key])


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, name: str | None = None):
    """Run ``handler(batch, epoch)`` for each micro-batch; drain and stop when ``available_now``."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        w = w.queryName(name)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write one batch's output to ``root/epoch=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")


def read_epochs(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All batch outputs under ``root`` with their ``epoch``; None when nothing was written yet."""
    try:
        r = spark.read
        if schema:
            r = r.schema(schema + ", epoch long")
        return r.option("basePath", root).parquet(f"{root}/epoch=*")
    except AnalysisException:
        return None
