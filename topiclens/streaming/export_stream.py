"""Ingesting uploaded review files as they arrive, one output row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.sources.exports import read_export_lines
from topiclens.streaming.common import EXPORT_SCHEMA, read_feed


def stream_export_lines(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                        available_now: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """Lines ``(export_id, business_id, line_no, text)`` written by the exactly-once file sink."""
    lines = read_export_lines(read_feed(spark, landing, EXPORT_SCHEMA, files_per_trigger))
    w = (lines.writeStream.format("parquet").option("path", f"{out}/lines")
         .option("checkpointLocation", checkpoint or f"{out}/_checkpoint"))
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        q.awaitTermination()
    return spark.read.schema("export_id bigint, business_id bigint, line_no int, text string").parquet(f"{out}/lines")
