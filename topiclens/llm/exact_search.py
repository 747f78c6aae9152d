"""Exact search for the highest inner products, by tiled matrix products.

Queries and vectors are dealt into blocks.  One task multiplies a block of queries
with a block of vectors tile by tile, keeps each query's best of every tile and
sends on one short list per query.  The lists are merged as a tree, a few blocks at
a time, so no task ever sees all lists of a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from topiclens.session import checkpoint_root

#: Queries and vectors whose products are held at once: 16 MB of scores.
TILE = (512, 4096)


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component as the number of whole steps of ``1 / steps`` below it."""
    return F.transform(vector.cast(ArrayType(DoubleType())), lambda x: F.floor(x * steps))


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which no sum of products of the rows can be rounded."""
    most = (np.sqrt((queries.astype(float) ** 2).sum(axis=1).max(initial=0))
            * np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0)))
    if most < 2 ** 62:
        return np.float32 if most < 2 ** 23 else np.float64 if most < 2 ** 52 else np.int64
    raise ValueError("inner products of these vectors do not fit in 64 bits")


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row; of equal scores the first columns."""
    if scores.shape[1] <= k:
        return np.indices(scores.shape).reshape(2, -1)
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    above, equal = scores > least, scores == least
    spare = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= spare)))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> pd.DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` best vectors of one block for each query, itself excepted."""
    order = np.argsort(ids, kind="stable")
    kind = _exact_type(queries, vectors)
    ids, vectors, queries = ids[order], vectors[order].astype(kind), queries.astype(kind)
    rows, columns = TILE
    found = []
    for i in range(0, len(queries), rows):
        asked, best = query_ids[i:i + rows], []
        for j in range(0, len(vectors), columns):
            # One more than k, as a query may find itself.
            scores = queries[i:i + rows] @ vectors[j:j + columns].T
            q, v = best_of_tile(scores, k + 1)
            best.append(pd.DataFrame({"query_id": asked[q], "vec_id": ids[j + v], "score": scores[q, v].astype(np.int64)}))
        lists = pd.concat(best)
        lists = lists[lists["query_id"] != lists["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
        found.append(lists.groupby("query_id").head(k))
    return pd.concat(found)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 20_000,
                     fan_in: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself excepted.

    Both tables have ``(vec_id, embedding)`` with whole numbers as components;
    other columns are ignored.  Returns ``(query_id, rank, vec_id, score)``, ties to
    the smaller ``vec_id``.  Every query meets every vector and scores are exact; if
    they could exceed 64 bits, an error is raised.

    Null vectors and those with null components take no part; vectors of other
    dimensions are not compared.  With fewer than ``k`` candidates a query gets them
    all.  Of rows that repeat a ``vec_id`` the one with the greatest vector counts.
    An empty table gives an empty result.

    A task holds ``block_rows`` queries and as many vectors; lists of ``fan_in`` blocks
    are merged at a time.
    """
    checkpoint_root(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        whole = df.select("vec_id", F.col("embedding").cast("array<long>").alias("embedding"))
        return (whole.where(F.coalesce(F.forall("embedding", lambda x: x.isNotNull()), F.lit(False)))
                .groupBy("vec_id").agg(F.max("embedding").alias("embedding")).checkpoint())

    vectors, queries = clean(vectors), clean(queries)
    blocks = -(-max(vectors.count(), 1) // block_rows)
    query_blocks = -(-max(queries.count(), 1) // block_rows)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["dim", "block", "query_block"]
    dimension = F.size("embedding").alias("dim")
    left = vectors.select(dimension, dealt(blocks).alias("block"), every(query_blocks).alias("query_block"),
                          "vec_id", "embedding")
    right = queries.select(dimension, every(blocks).alias("block"), dealt(query_blocks).alias("query_block"),
                           F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "block": [], "vec_id": [], "score": []})
        found = search_block(asked["query_id"].to_numpy(), np.stack(asked["query"]),
                             block["vec_id"].to_numpy(), np.stack(block["embedding"]), k)
        return found.assign(block=block["block"].iloc[0])

    lists = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "query_id long, block int, vec_id long, score long"))
    while True:
        blocks = -(-blocks // fan_in)
        lists = lists.withColumn("block", F.expr(f"cast(block div {fan_in} as int)"))
        order = Window.partitionBy("query_id", "block").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if blocks == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
