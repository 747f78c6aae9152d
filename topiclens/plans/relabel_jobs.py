"""Keeping cluster labels current after authors edit or delete reviews.

Clustering runs once and leaves its centroids and labels in a folder.  Later edits
are labelled by those centroids: only reviews with an edit are read and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import features, lloyd
from topiclens.plans.inputs import with_tokens
from topiclens.plans.seeded_jobs import K, MAX_ITER, SEED, SeededRun, seeded_kmeans
from topiclens.session import new_run_dir
from topiclens.sources.edits import classify_edits, winning_edits
from topiclens.sources.tables import read_table


def save_labels(run: SeededRun, path: str) -> None:
    """Save a run's centroids ``(term, c)`` and labels to the new folder ``path``."""
    lloyd.centroid_table(run.result.centroids, run.k).write.parquet(f"{path}/centroids")
    run.result.assignments.write.parquet(f"{path}/labels")
    # The number of clusters comes last, so a folder that has it is complete.
    run.docs.sparkSession.createDataFrame([(run.k,)], "k int").coalesce(1).write.parquet(f"{path}/settings")


def relabel_edited_reviews(edits: DataFrame, path: str) -> DataFrame:
    """``(review_id, old_cluster_id, cluster_id, sq_dist)`` for every review labelled in ``path``.

    An updated review gets the nearest saved centroid to the term counts of its new text, ties to
    the lower id; a deleted one gets null.  All others keep their label and distance.
    The latest valid edit decides, whatever order edits arrive in and however often.
    """
    spark = edits.sparkSession
    k = spark.read.parquet(f"{path}/settings").first()["k"]
    centroids = spark.read.schema("term string, c array<double>").parquet(f"{path}/centroids")
    labels = spark.read.schema("review_id long, cluster_id int, sq_dist double").parquet(f"{path}/labels")
    valid = classify_edits(edits, labels).where(F.col("reason").isNull())
    winners = winning_edits(valid).select("review_id", "action", "text")
    tok = with_tokens(winners.where("action = 'update'"))
    norms, rows = lloyd.centroid_norms(centroids, k)
    updated = lloyd.label_nearest(features.count_features(tok), tok, centroids, norms, k, c_rows=rows)
    changes = winners.select("review_id", "action").join(
        updated.select("review_id", F.col("cluster_id").alias("_new"), F.col("sq_dist").alias("_dist")), "review_id", "left")
    edited = F.col("action").isNotNull()
    return labels.join(changes, "review_id", "left").select(
        "review_id", F.col("cluster_id").alias("old_cluster_id"),
        F.when(edited, F.col("_new")).otherwise(F.col("cluster_id")).alias("cluster_id"),
        F.when(edited, F.col("_dist")).otherwise(F.col("sq_dist")).alias("sq_dist"))


def relabel_edited_reviews_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                               seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Cluster the reviews by word counts as they were, save the centroids, and label the edited ones from them."""
    path = model_path or new_run_dir(spark, "review-labels")
    save_labels(seeded_kmeans(spark, folder, k, max_iter, seed, "counts"), path)
    return relabel_edited_reviews(read_table(spark, folder, "review_edits"), path)
