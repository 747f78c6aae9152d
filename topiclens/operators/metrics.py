"""Per-cluster metrics and rankings over an assignment.

An assignment is ``(by..., doc, cluster_id, sq_dist)``; cluster ids run
1..k and every cluster appears in the outputs, empty ones included (size 0,
error 0).  All per-cluster tables have k rows per group, so the windows over
them are tiny; rankings over terms or members use ``row_number`` with a
limit, which Spark applies per partition before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cluster_ids(assign: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cluster_id)`` for 1..k in every group of ``assign``."""
    if not by:
        return assign.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("cluster_id"))
    return (assign.select(*by).distinct()
            .select(*by, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("cluster_id"))
            .withColumn("cluster_id", F.col("cluster_id").cast("int")))


def _per_cluster(assign: DataFrame, by: Sequence[str]) -> DataFrame:
    return assign.groupBy(*by, "cluster_id").agg(F.count(F.lit(1)).alias("size"),
                                                 F.sum("sq_dist").alias("error"))


def cluster_stats(assign: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cluster_id, size, error)`` for all k clusters."""
    return (cluster_ids(assign, k, by).join(_per_cluster(assign, by), [*by, "cluster_id"], "left")
            .select(*by, "cluster_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                    F.coalesce("error", F.lit(0.0)).alias("error")))


def cluster_sse(assign: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    return cluster_stats(assign, k, by).select(*by, "cluster_id", "error")


def cluster_sizes(assign: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    return cluster_stats(assign, k, by).select(*by, "cluster_id", "size")


def wssse(assign: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., wssse)``: total squared error."""
    return assign.groupBy(*by).agg(F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("wssse"))


def _group_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def error_share(sse: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cluster_id, share)``: 1000 shared out in proportion to error.

    share = floor(1000 * error / total), or 1 when error is 0; the first
    cluster with the largest error takes the remainder so shares sum to 1000
    (the remainder may be negative).
    """
    total = F.sum("error").over(_group_window(by))
    base = F.when(F.col("error") == 0, F.lit(1)).otherwise(
        F.floor(F.try_divide(F.col("error") * 1000, total))).cast("long")
    order = _group_window(by).orderBy(F.col("error").desc(), F.col("cluster_id").asc())
    s = sse.select(*by, "cluster_id", "error", base.alias("_b"), F.row_number().over(order).alias("_r"))
    rest = F.lit(1000) - F.sum("_b").over(_group_window(by))
    return s.select(*by, "cluster_id",
                    F.when(F.col("_r") == 1, F.col("_b") + rest).otherwise(F.col("_b")).cast("int").alias("share"))


def cumulative_error(sse: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cluster_id, running_error)`` in cluster id order."""
    w = _group_window(by).orderBy("cluster_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sse.select(*by, "cluster_id", F.sum("error").over(w).alias("running_error"))


def top_terms_by_weight(centroids: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cluster_id, rank, term, weight)``: heaviest positive terms, ties by descending term."""
    w = Window.partitionBy(*by, "cluster_id").orderBy(F.col("weight").desc(), F.col("term").desc())
    return (centroids.where(F.col("weight") > 0).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(*by, "cluster_id", F.col("rank").cast("int"), "term", "weight"))


def top_terms_by_frequency(tok: DataFrame, assign: DataFrame, n: int = 10, by: Sequence[str] = (),
                           doc: str = "review_id") -> DataFrame:
    """``(by..., cluster_id, rank, term, n)``: most frequent member tokens, ties by descending term."""
    members = tok.join(assign.select(*by, doc, "cluster_id"), [*by, doc])
    counts = (members.select(*by, "cluster_id", F.explode("tokens").alias("term"))
              .groupBy(*by, "cluster_id", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(*by, "cluster_id").orderBy(F.col("n").desc(), F.col("term").desc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*by, "cluster_id", F.col("rank").cast("int"), "term", "n"))


def term_lists(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cluster_id, terms)``: ranked terms folded into arrays (at most n each)."""
    return (ranked.groupBy(*by, "cluster_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t"))
            .select(*by, "cluster_id", F.col("_t.term").alias("terms")))


def cluster_summary(assign: DataFrame, ranked_terms: DataFrame, k: int, by: Sequence[str] = (),
                    with_share: bool = False) -> DataFrame:
    """``(by..., cluster_id, size, error, wssse[, error_share], terms)`` for all k clusters."""
    stats = cluster_stats(assign, k, by)
    out = stats.withColumn("wssse", F.sum("error").over(_group_window(by)))
    if with_share:
        out = out.join(error_share(stats, by).withColumnRenamed("share", "error_share"), [*by, "cluster_id"])
    out = out.join(term_lists(ranked_terms, by), [*by, "cluster_id"], "left")
    cols = [*by, "cluster_id", "size", "error", "wssse"] + (["error_share"] if with_share else [])
    return out.select(*cols, F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms"))


def member_means(features: DataFrame, labels: DataFrame, doc: str = "review_id") -> DataFrame:
    """``(cluster_id, term, weight)``: the mean of each cluster's members; features are ``(doc, term, weight)``."""
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    return (features.join(labels.select(doc, "cluster_id"), doc)
            .groupBy("cluster_id", "term").agg(F.sum("weight").alias("_s")).join(F.broadcast(sizes), "cluster_id")
            .select("cluster_id", "term", (F.col("_s") / F.col("_n")).alias("weight")))


def errors_to_mean(features: DataFrame, labels: DataFrame, doc: str = "review_id") -> DataFrame:
    """``(cluster_id, error)``: the members' summed squared distance to their mean, free of cancellation.

    Members that lack a term are at distance 0 from 0; the others vary around their own average.
    """
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    have = F.count(F.lit(1))
    terms = (features.join(labels.select(doc, "cluster_id"), doc).groupBy("cluster_id", "term")
             .agg(have.alias("_have"), (F.var_pop("weight") * have).alias("_within"), F.avg("weight").alias("_avg"))
             .join(F.broadcast(sizes), "cluster_id"))
    lacking = F.col("_avg") * F.col("_avg") * F.col("_have") * (F.col("_n") - F.col("_have")) / F.col("_n")
    return terms.groupBy("cluster_id").agg(F.sum(F.col("_within") + lacking).alias("error"))


def cluster_stability(labels: DataFrame, k: int) -> DataFrame:
    """``(cluster_id, size, stability, lowest)``: how well each cluster of the first run comes back in the others.

    ``labels`` is ``(labels)``, every document's cluster in each run.  Two clusters overlap by the share of
    their documents that both hold; a cluster's match in a run is its greatest overlap.  ``stability`` is the
    mean match and ``lowest`` the smallest, null for empty clusters.
    """
    pairs = (labels.select(F.col("labels")[0].alias("cluster_id"), F.posexplode("labels").alias("run", "other"))
             .groupBy("cluster_id", "run", "other").agg(F.count(F.lit(1)).alias("both")))  # at most runs x k x k rows
    size = F.sum("both").over(Window.partitionBy("run", "cluster_id"))
    other_size = F.sum("both").over(Window.partitionBy("run", "other"))
    matches = (pairs.select("cluster_id", "run", size.alias("size"), (F.col("both") / (size + other_size - F.col("both"))).alias("share"))
               .groupBy("cluster_id", "run", "size").agg(F.max("share").alias("match")).where("run > 0"))
    found = matches.groupBy("cluster_id", "size").agg(F.avg("match").alias("stability"), F.min("match").alias("lowest"))
    return (cluster_ids(labels, k).join(found, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).alias("size"), "stability", "lowest"))


def cluster_members(assign: DataFrame, cluster_id: int, doc: str = "review_id") -> DataFrame:
    return assign.where(F.col("cluster_id") == cluster_id).select(doc, "sq_dist")


def ranked_members(assign: DataFrame, n: int, nearest: bool = True, by: Sequence[str] = (),
                   doc: str = "review_id") -> DataFrame:
    """``(by..., cluster_id, rank, doc, sq_dist)``: n nearest (or farthest) members, ties by smaller id."""
    dist = F.col("sq_dist").asc() if nearest else F.col("sq_dist").desc()
    w = Window.partitionBy(*by, "cluster_id").orderBy(dist, F.col(doc).asc())
    return (assign.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*by, "cluster_id", F.col("rank").cast("int"), doc, "sq_dist"))
