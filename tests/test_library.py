"""Spark ML K-Means and Bisecting K-Means reports: laws that hold for any random draw."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from topiclens.operators import metrics
from topiclens.plans import library_jobs


@pytest.mark.parametrize("mode", ["K", "B"])
def test_report_laws(spark, data_dir, tmp_path, mode):
    folder = f"{data_dir}/sf0.001"
    path = str(tmp_path / f"report-{mode}")
    job = library_jobs.kmeans_hashed_report_job if mode == "K" else library_jobs.bisecting_kmeans_hashed_report_job
    rows = job(spark, folder, k=4, max_iter=10, report_path=path).collect()
    n_docs = spark.read.parquet(f"{folder}/reviews.parquet").select("review_id").distinct().count()
    assert [r["cluster_id"] for r in sorted(rows, key=lambda r: r["cluster_id"])] == [1, 2, 3, 4]
    assert sum(r["size"] for r in rows) == n_docs
    assert math.isclose(sum(r["error"] for r in rows), rows[0]["wssse"], rel_tol=1e-9)
    assert all(len(r["terms"]) <= 10 and (r["size"] > 0 or r["terms"] == []) for r in rows)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    report = json.loads(open(os.path.join(path, files[0])).read())
    assert report["algorithm"] == ("K-Means" if mode == "K" else "Bisecting K-Means")
    assert math.isclose(float(report["WSSSE"]), rows[0]["wssse"], rel_tol=1e-12)


def test_assignments_are_nearest_centres(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    hc = library_jobs.hashed_corpus(spark, folder, 1 << 20)
    model, centres, assign = library_jobs.fit_and_label(hc, "K", 4, 10, 42)
    from topiclens.operators import lloyd
    every = lloyd.FixedCentres(hc.rows, hc.tokens.select("review_id"), centres, 4).all_distances()
    best = every.groupBy("review_id").agg(F.min("sq_dist").alias("best"))
    bad = assign.join(best, "review_id").where(F.col("sq_dist") > F.col("best") + 1e-6).count()
    assert bad == 0


def test_unknown_mode_and_bad_arguments_are_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        library_jobs.run_library_report(spark, f"{data_dir}/sf0.001", "X", 8, 20, 42, 1 << 20)
    with pytest.raises(ValueError):
        library_jobs.kmeans_hashed_report_job(spark, f"{data_dir}/sf0.001", k=0)


def test_bisecting_leaf_centres_are_the_means_of_their_members(spark):
    rows = spark.createDataFrame([(1, 0, 2.0), (1, 1, 4.0), (2, 0, 6.0), (3, 1, 5.0)], "review_id long, term int, weight double")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "review_id long, cluster_id int")
    got = {(r["cluster_id"], r["term"]): r["weight"] for r in metrics.member_means(rows, labels).collect()}
    assert got == {(1, 0): 4.0, (1, 1): 2.0, (2, 1): 5.0}
