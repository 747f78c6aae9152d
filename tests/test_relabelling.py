"""Labels of edited reviews; all reviews and edits here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topiclens.plans import relabel_jobs, seeded_jobs

TEXTS = {1: "pizza pizza good food", 2: "pizza good food food", 3: "car car good tire", 4: "car good tire wash",
         5: "pizza food", 6: None, 7: "tire tire car"}


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    docs = spark.createDataFrame(list(TEXTS.items()), "review_id long, text string")
    path = str(tmp_path_factory.mktemp("labels") / "model")
    relabel_jobs.save_labels(seeded_jobs.seeded_kmeans(spark, docs, 2, 20, weighting="counts"), path)
    return path


def edits(spark, rows):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, r, a, t, at + dt.timedelta(days=d), at) for i, r, a, t, d in rows],
                                 "edit_id long, review_id long, action string, text string, edited_at timestamp, loaded_at timestamp")


def nearest(spark, path, text):
    """The nearest centroid and its squared distance, over all terms."""
    centroids = {r["term"]: r["c"] for r in spark.read.parquet(f"{path}/centroids").collect()}
    counts = Counter((text or "").split())
    return min((sum((counts.get(t, 0) - centroids.get(t, [0, 0])[j]) ** 2 for t in {*counts, *centroids}), j + 1) for j in (0, 1))


def test_only_edited_reviews_change(spark, saved):
    rows = [(1, 1, "update", "car tire unseen", 3), (2, 1, "update", "pizza", 2), (3, 2, "delete", None, 1),
            (4, 3, "update", None, 1), (5, 99, "delete", None, 1), (6, 4, "update", "   ", 1), (1, 1, "update", "car tire unseen", 3)]
    got = {r["review_id"]: r for r in relabel_jobs.relabel_edited_reviews(edits(spark, rows), saved).collect()}
    again = {r["review_id"]: r for r in relabel_jobs.relabel_edited_reviews(edits(spark, rows[::-1]), saved).collect()}
    assert got == again and set(got) == set(TEXTS)
    before = {r["review_id"]: (r["cluster_id"], r["sq_dist"]) for r in spark.read.parquet(f"{saved}/labels").collect()}
    for i, row in got.items():
        assert row["old_cluster_id"] == before[i][0]
        if i == 2:
            assert row["cluster_id"] is None and row["sq_dist"] is None
        elif i in (1, 4):
            dist, cluster = nearest(spark, saved, {1: "car tire unseen", 4: ""}[i])
            assert row["cluster_id"] == cluster and row["sq_dist"] == pytest.approx(dist)
        else:
            assert (row["cluster_id"], row["sq_dist"]) == before[i]


def test_no_edits_change_nothing(spark, saved):
    got = relabel_jobs.relabel_edited_reviews(edits(spark, []), saved)
    assert got.where(F.col("old_cluster_id") != F.col("cluster_id")).count() == 0 and got.count() == len(TEXTS)
