"""Laws of labelling new reviews and of per-business clustering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from topiclens.plans import library_jobs


def test_new_reviews_are_labelled_once_after_the_cutoff(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "model")
    labels = library_jobs.predict_new_reviews_job(spark, folder, k=3, max_iter=5, model_dir=out)
    rows = labels.collect()
    ids = [r["review_id"] for r in rows]
    assert len(ids) == len(set(ids))
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    later = (spark.read.parquet(f"{folder}/reviews.parquet").groupBy("review_id").agg(F.min("posted_at").alias("p"))
             .where(F.col("p") >= F.lit(cut)).count())
    assert len(ids) == later
    assert all(1 <= r["cluster_id"] <= 3 and r["sq_dist"] >= 0 for r in rows)
    assert spark.read.parquet(f"{out}/centres").count() > 0 and spark.read.parquet(f"{out}/idf").count() > 0


def test_resume_job_stops_and_finishes_like_one_run(spark, data_dir, tmp_path):
    from topiclens.plans import seeded_jobs
    folder = f"{data_dir}/sf0.001"
    state = str(tmp_path / "state")
    assert seeded_jobs.lloyd_kmeans_resume_job(spark, folder, state_dir=state, pass_budget=2) is None
    resumed = {r["review_id"]: (r["cluster_id"], r["sq_dist"]) for r in
               seeded_jobs.lloyd_kmeans_resume_job(spark, folder, state_dir=state).collect()}
    again = {r["review_id"]: r["cluster_id"] for r in
             seeded_jobs.lloyd_kmeans_resume_job(spark, folder, state_dir=state).collect()}
    whole = {r["review_id"]: r["cluster_id"] for r in
             seeded_jobs.lloyd_kmeans_assignments_job(spark, folder).collect()}
    assert {k: v[0] for k, v in resumed.items()} == whole == again
