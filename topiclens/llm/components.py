"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digest(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(u, v)`` that is not itself the smallest of its component.

    Each round points the larger neighbours of a node at its smallest
    neighbour, then the smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of the longest path.  Nulls are no nodes.
    """
    edges = (links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("w")).agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
        large = (both.join(least, F.col("u") == F.col("w")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct().checkpoint())
        least = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m")).checkpoint()
        small = (large.join(least, F.col("u") == F.col("w")).where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = small.union(least.select(F.col("w").alias("u"), F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
