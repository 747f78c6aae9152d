"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on random lines, and each line keeps its projections
in one sorted array.  A query opens a window around its own projection on every
line and widens all windows round by round.  Vectors that fall into enough
windows are verified with their true inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from topiclens.session import checkpoint_root


class ProjectionIndex:
    """Sorted projections of one block of vectors on lines at right angles.

    Inner products become distances by adding one coordinate that brings all
    vectors to the length of the longest; a query has 0 there.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, seed: int):
        self.ids, self.vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        squares = (scaled ** 2).sum(axis=1)
        self.length = np.sqrt(squares.max())
        padded = np.column_stack([scaled, np.sqrt(np.maximum(squares.max() - squares, 0))])
        size = padded.shape[1]
        self.lines = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0][:, :lines]
        projected = padded @ self.lines
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()

    def collisions(self, query: np.ndarray, held: float) -> np.ndarray:
        """In how many windows around the query each vector lies, once windows hold a share ``held`` of all.

        The windows start at the usual distance of two coordinates and widen
        together.  They end up wide, so the vectors outside are counted.
        """
        at = (query / np.linalg.norm(query) * self.length) @ self.lines[:-1]
        reach = self.length * np.sqrt(2 / len(self.lines))
        while True:
            windows = [np.searchsorted(row, (x - reach, x + reach)) for row, x in zip(self.sorted, at)]
            if np.mean([b - a for a, b in windows]) >= held * len(self.ids):
                break
            reach *= 1.15
        outside = [part for row, (a, b) in zip(self.order, windows) for part in (row[:a], row[b:])]
        return len(self.order) - np.bincount(np.concatenate(outside), minlength=len(self.ids))

    def search(self, query_id: int, query: np.ndarray, k: int, held: float,
               verified: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best of at least ``verified`` vectors with the most collisions."""
        found = np.arange(len(self.ids))
        if len(found) > verified:
            counts = self.collisions(query, held)
            found = np.flatnonzero(counts >= np.partition(counts, -verified)[-verified])
        found = found[self.ids[found] != query_id]
        scores = self.vectors[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, lines: int = 64, held: float = 0.8,
            verified: float = 0.06, block_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excepted.

    Both tables have ``(vec_id, embedding)``; other columns are ignored.
    Returns ``(query_id, rank, vec_id, score)``, ties to the smaller ``vec_id``.
    Vectors that are null, zero or hold null or non-finite numbers take no part,
    and vectors are only compared with others of their dimension.  With fewer
    than ``k`` candidates a query gets them all; a repeated ``vec_id`` counts once.

    Vectors and queries are dealt into blocks of about ``block_rows``; each pair
    of blocks is searched by one task and sends on ``k`` rows per query.
    Windows on the ``lines`` widen until they hold a share ``held`` of a block on
    average; the collision threshold is the highest that a share ``verified`` of
    the block, and at least 500 vectors, reach.
    """
    checkpoint_root(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        wide = df.select("vec_id", F.col("embedding").cast(ArrayType(DoubleType())).alias("embedding"))
        return wide.where(usable(F.col("embedding"))).dropDuplicates(["vec_id"])

    vectors, queries = clean(vectors).checkpoint(), clean(queries).checkpoint()
    blocks = -(-max(vectors.count(), 1) // block_rows)
    query_blocks = -(-max(queries.count(), 1) // block_rows)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_own = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    every, every_query = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, query_blocks))
    dimension = F.size("embedding").alias("dim")
    left = vectors.select(dimension, own.alias("block"), every_query.alias("query_block"), "vec_id", "embedding")
    right = queries.select(dimension, every.alias("block"), query_own.alias("query_block"), "vec_id", "embedding")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(block) and len(asked):
            least = max(500, k + 1, int(verified * len(block)))
            index = ProjectionIndex(block["vec_id"].to_numpy(), np.stack(block["embedding"]), lines, seed)
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                ids, scores = index.search(query_id, np.asarray(query), k, held, least)
                rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["dim", "block", "query_block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
