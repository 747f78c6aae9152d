"""What a task holds at once must not grow with the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from topiclens.sources.reviews import review_documents


def test_larger_feeds_get_more_partitions(spark):
    reviews = spark.range(250_000).select(F.col("id").alias("review_id"), F.lit("a").alias("text"),
                                          F.timestamp_seconds("id").alias("loaded_at"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        sizes = review_documents(reviews, ("text",)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(sizes) == 3
    assert sum(row["count"] for row in sizes) == 250_000
