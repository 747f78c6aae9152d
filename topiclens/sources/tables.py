"""Reading the review tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_TABLES = ("reviews", "businesses", "review_edits", "review_exports", "run_requests")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (scan is pruned lazily)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
