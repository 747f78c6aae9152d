"""Saved hashed models: labelling from their folder, and the centres of every tree node."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topiclens.plans import library_jobs


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["tea cup tea", "tea cup", "cup tea pot", "bus stop", "bus bus stop", "stop bus late", "roof tile", "tile roof roof", "", None]
    return spark.createDataFrame(list(enumerate(texts)), "review_id long, text string")


def labels(df):
    return {r["review_id"]: (r["cluster_id"], pytest.approx(r["sq_dist"], abs=1e-9)) for r in df.collect()}


def test_labels_from_a_saved_model_equal_those_of_the_fit(spark, docs, tmp_path):
    path = str(tmp_path / "model")
    hc = library_jobs.hashed_corpus(spark, docs)
    model, _, fitted = library_jobs.fit_and_label(hc, "K", 3, 10, 42)
    library_jobs.save_model(hc, model, path)
    found = library_jobs.label_reviews(docs, path)
    assert found.count() == docs.count()
    assert {k: v[0] for k, v in labels(found).items()} == {k: v[0] for k, v in labels(fitted).items()}


def test_one_cluster_can_be_saved_and_new_terms_count(spark, docs, tmp_path):
    path = str(tmp_path / "model")
    library_jobs.fit_kmeans_job(spark, docs, k=1, model_path=path)
    new = spark.createDataFrame([(1, "tea"), (2, "unheard words")], "review_id long, text string")
    found = {r["review_id"]: r for r in library_jobs.label_reviews(new, path).collect()}
    assert {r["cluster_id"] for r in found.values()} == {1}
    assert found[2]["sq_dist"] > found[1]["sq_dist"]


def test_tree_holds_every_node_with_its_centre(spark, docs):
    nodes = {r["node_id"]: r for r in library_jobs.bisecting_cluster_tree_job(spark, docs, k=3).collect()}
    (root,) = [r for r in nodes.values() if r["parent_id"] is None]
    assert root["size"] == docs.count()
    for r in nodes.values():
        if not r["is_leaf"]:
            assert r["size"] == nodes[r["left_child"]]["size"] + nodes[r["right_child"]]["size"]
    rows = library_jobs.hashed_corpus(spark, docs).rows
    mean = {r["term"]: r["w"] for r in rows.groupBy("term").agg((F.sum("weight") / docs.count()).alias("w")).collect()}
    assert {c["bucket"]: c["weight"] for c in root["centre"]} == pytest.approx(mean)


def test_fitted_tree_is_returned_whole(spark, docs):
    rows = library_jobs.fit_bisecting_kmeans_job(spark, docs, k=3).collect()
    assert {r["cluster_id"] for r in rows} >= {None}
    assert all(r["weight"] != 0 for r in rows)
    single = library_jobs.fit_bisecting_kmeans_job(spark, docs, k=1)
    assert single.columns == ["node_id", "parent_id", "cluster_id", "bucket", "weight"]
