"""Silhouettes against a comparison of all pairs; all documents are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from topiclens.operators import silhouette


def pairwise(X, labels, k):
    """(size, mean silhouette) per cluster and the mean over all documents."""
    members = {c: [i for i, label in enumerate(labels) if label == c] for c in range(1, k + 1)}
    scores = []
    for i, own in enumerate(labels):
        d = ((X - X[i]) ** 2).sum(1)
        means = {c: d[m].sum() / (len(m) - (c == own)) for c, m in members.items() if len(m) > (c == own)}
        a, b = means.pop(own, None), min(means.values(), default=None)
        scores.append(None if b is None else 0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    if scores[0] is None:
        return {c: (len(m), None) for c, m in members.items()}, None
    return {c: (len(m), np.mean([scores[i] for i in m]) if m else None) for c, m in members.items()}, np.mean(scores)


def rng_labels(n, k):
    return np.random.default_rng(6).integers(1, k + 1, n).tolist()


@pytest.mark.parametrize("labels,k", [
    (rng_labels(40, 3), 3),                         # badly separated
    ([1] * 20 + [2] * 19 + [4], 5),                 # an only member and empty clusters
    ([2] * 40, 3),                                  # one cluster
    ([1 if i in (5, 6, 7) else 3 for i in range(40)], 3)])  # a cluster of equal documents
def test_matches_pairwise_distances(spark, labels, k):
    rng = np.random.default_rng(9)
    X = rng.poisson(0.6, (40, 6)) * rng.random((40, 6)).round(2)
    X[0] = 0
    X[5:8] = X[9]
    rows = [(i, f"t{j}", float(v)) for i, x in enumerate(X) for j, v in enumerate(x) if v]
    features = spark.createDataFrame(rows, "review_id long, term string, weight double")
    assign = spark.createDataFrame(list(enumerate(labels)), "review_id long, cluster_id int")
    want, overall = pairwise(X, labels, k)
    got = silhouette.cluster_silhouette(features, assign, k).collect()
    assert sorted(r["cluster_id"] for r in got) == list(range(1, k + 1))
    for r in got:
        size, mean = want[r["cluster_id"]]
        assert r["size"] == size
        for value, expected in ((r["silhouette"], mean), (r["overall"], overall)):
            assert value is expected if expected is None else math.isclose(value, expected, abs_tol=1e-9)


def test_clusters_of_one_and_the_same_document(spark):
    features = spark.createDataFrame([(i, "t", 0.1) for i in range(7)], "review_id long, term string, weight double")
    assign = spark.createDataFrame([(i, i % 2 + 1) for i in range(7)], "review_id long, cluster_id int")
    assert {r["silhouette"] for r in silhouette.cluster_silhouette(features, assign, 2).collect()} == {0.0}
