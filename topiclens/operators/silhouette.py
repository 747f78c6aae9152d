"""How well clusters are separated: silhouettes without comparing documents in pairs.

With squared Euclidean distances, a document's mean distance to all members of a
cluster is its distance to the members' mean plus the members' mean distance to it.
One pass against k means therefore replaces all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.operators import lloyd, metrics
from topiclens.operators.features import TermWeights

#: Distances below this share of the squared norms they come from are rounding.
ROUNDING = 1e-12


def document_silhouettes(features: DataFrame | TermWeights, assign: DataFrame, k: int, doc: str = "review_id") -> DataFrame:
    """``(doc, cluster_id, silhouette)``; null for all if only one cluster has members.

    ``features``: (doc, term, weight), or ``TermWeights``; ``assign``: (doc, cluster_id) with clusters 1..k.
    """
    rows = features.rows([doc]) if isinstance(features, TermWeights) else features
    means = metrics.member_means(rows, assign, doc)
    centres = lloyd.FixedCentres(features, assign.select(doc), means, k, doc=doc)
    measured = centres.squared_distances(assign.select(doc, "cluster_id"))
    own = F.element_at("sq", F.col("cluster_id"))
    spread = {row["cluster_id"]: (row["size"], row["spread"]) for row in  # at most k rows
              measured.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.avg(own).alias("spread")).collect()}
    if len(spread) < 2:
        return measured.select(doc, "cluster_id", F.lit(None).cast("double").alias("silhouette"))
    sizes = F.array(*[F.lit(float(spread.get(j, (0, 0))[0])) for j in range(1, k + 1)])
    spreads = F.array(*[F.lit(float(spread[j][1]) if j in spread else None).cast("double") for j in range(1, k + 1)])
    size = F.element_at(sizes, F.col("cluster_id"))

    def exact(distance, scale):
        return F.when(distance > ROUNDING * scale, distance).otherwise(0.0)

    mean_distances = F.transform(F.arrays_zip(F.col("sq"), spreads.alias("spread")), lambda c: c["sq"] + c["spread"])
    others = F.filter(F.transform(mean_distances, lambda d, i: F.when(i + 1 != F.col("cluster_id"), d)),
                      lambda d: d.isNotNull())
    a = exact(F.element_at(mean_distances, F.col("cluster_id")) * size / (size - 1), F.col("xn"))
    b = exact(F.array_min(others), F.col("xn"))
    return (measured.select(doc, "cluster_id", size.alias("size"), F.when(size > 1, a).alias("a"), b.alias("b"))
            .select(doc, "cluster_id", F.when((F.col("size") == 1) | (F.greatest("a", "b") == 0), 0.0)
                    .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")).alias("silhouette")))


def cluster_silhouette(features: DataFrame | TermWeights, assign: DataFrame, k: int, doc: str = "review_id") -> DataFrame:
    """``(cluster_id, size, silhouette, overall)`` for clusters 1..k, empty ones included.

    ``silhouette`` is the mean over the members, ``overall`` the mean over all documents.
    A cluster's only member has silhouette 0.
    """
    scores = document_silhouettes(features, assign, k, doc)
    per = scores.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.avg("silhouette").alias("silhouette"),
                                           F.sum("silhouette").alias("_total"))
    every = Window.partitionBy()  # over the k clusters
    return (metrics.cluster_ids(assign, k).join(per, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).alias("size"), "silhouette",
                    F.try_divide(F.sum("_total").over(every), F.sum("size").over(every)).alias("overall")))
