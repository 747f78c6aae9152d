"""Clustering requests run by mode over a plain table of texts."""

from __future__ import annotations

import numpy as np
import pytest

from topiclens.plans.request_jobs import run_request, run_requests

# Invented texts about two subjects.
TEXTS = ["bread oven flour", "bread flour yeast", "oven bread yeast", "tyre wheel brake", "wheel brake pedal", "tyre pedal brake"]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(1, "W", 2, 5, None, None), (2, "T", 2, 5, 7, None), (3, "K", 2, 5, None, 1024), (4, "B", 2, 5, None, 1024),
         (5, "w", 2, 5, None, None), (6, "K", 0, 5, None, None)],
        "request_id long, mode string, k int, max_iter int, seed long, num_features int")


@pytest.mark.parametrize("request_id", [1, 2, 3, 4])
def test_each_mode_reports_every_text(spark, requests, request_id, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "review_id long, text string")
    rows = run_request(requests, request_id, docs, str(tmp_path / "report")).collect()
    assert [r["cluster_id"] for r in sorted(rows, key=lambda r: r["cluster_id"])] == [1, 2]
    assert sum(r["size"] for r in rows) == len(TEXTS)
    assert (tmp_path / "report").exists()


@pytest.mark.parametrize("request_id, reason", [(5, "unknown mode 'w'"), (6, "k must be at least 1"), (9, "no request")])
def test_bad_requests_are_refused_with_the_reason(requests, request_id, reason):
    with pytest.raises(ValueError, match=reason):
        run_request(requests, request_id, "no such folder")


def test_requests_run_together_end_as_each_would_alone(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abcdefghijklmnop"), rng.integers(1, 12))) for _ in range(60)] + ["", " ", "a a", "a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(
        [(1, "W", 3, 1, 7, None), (2, "W", 5, 20, None, None), (3, "T", 4, 2, 9, None), (4, "T", 4, 20, 9, None),
         (5, "T", 1, 3, None, None), (6, "K", 3, 5, None, 64), (7, "B", 1, 5, None, 64), (8, "T", 99, 5, None, None),
         (9, None, 2, 5, None, None)],
        "request_id long, mode string, k int, max_iter int, seed long, num_features int")
    got = {}
    for r in run_requests(asked, docs, str(tmp_path / "runs")).collect():
        got.setdefault(r["request_id"], {})[r["cluster_id"]] = r
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    for request_id in (1, 2, 3, 4, 5):
        alone = {r["cluster_id"]: r for r in run_request(asked, request_id, docs).collect()}
        assert sorted(got[request_id]) == sorted(alone)
        for cluster, r in alone.items():
            one = got[request_id][cluster]
            assert (one["size"], one["terms"]) == (r["size"], r["terms"])
            assert (one["error"], one["wssse"]) == pytest.approx((r["error"], r["wssse"]), abs=1e-6)
    for clusters in got.values():
        assert sum(r["size"] for r in clusters.values()) == len(texts)
    refused = {r["request_id"]: r["problem"] for r in spark.read.json(str(tmp_path / "runs" / "refused")).collect()}
    assert sorted(refused) == [8, 9] and "distinct texts" in refused[8]
