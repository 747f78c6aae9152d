"""K-Means on weights of tokenized documents gives what it gives on rows of features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topiclens.operators import features, lloyd

TEXTS = ["a a b", "a b c", "c d", "c d d", "", None, "e f a", "e f", "b  b", "a a b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(g, 100 * g + i, None if text is None else text.split(" ") if text else []) for g in range(4)
            for i, text in enumerate(TEXTS[g:] + [f"only{g} a"])]
    return spark.createDataFrame(rows, "g int, review_id long, tokens array<string>").persist()


def found(result, by):
    return {tuple(r[c] for c in (*by, "review_id")): (r["cluster_id"], pytest.approx(r["sq_dist"], abs=1e-9))
            for r in result.assignments.collect()}


@pytest.mark.parametrize("kind", [features.tf_idf, features.count_features])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_token_weights_equal_rows(spark, docs, kind, by):
    seeds = docs.where("review_id % 100 IN (0, 2)").where("g = 0" if not by else "true").select(
        *by, (F.col("review_id") % 100 / 2 + 1).cast("int").alias("cluster_id"), "review_id")
    compact = kind(docs, by=by, compact=True)
    want = {(*[r[c] for c in by], r["review_id"], r["term"]): pytest.approx(r["weight"]) for r in kind(docs, by=by).collect()}
    assert {(*[r[c] for c in by], r["review_id"], r["term"]): r["weight"]
            for r in compact.rows([*by, "review_id"]).collect()} == want
    runs = [lloyd.lloyd_kmeans(x, docs.select(*by, "review_id"), seeds, 2, 10, by=by) for x in (compact, kind(docs, by=by))]
    assert found(runs[0], by) == found(runs[1], by)


def test_many_groups_are_clustered_in_parts(spark, docs, monkeypatch):
    seeds = docs.where("review_id % 100 IN (0, 2)").select(
        "g", (F.col("review_id") % 100 / 2 + 1).cast("int").alias("cluster_id"), "review_id")
    x, ids = features.tf_idf(docs, by=["g"], compact=True), docs.select("g", "review_id")
    whole = lloyd.lloyd_kmeans(x, ids, seeds, 2, 10, by=["g"])

    def joined(*_):
        raise AssertionError("groups that fit into a task one by one must not be joined by term")

    monkeypatch.setattr(lloyd.LloydKMeans, "_run", joined)
    parts = lloyd.VectorKMeans(x, ids, seeds, 2, 10, by=["g"], broadcast_limit=2 * 16 * 10).run()
    assert found(parts, ["g"]) == found(whole, ["g"])
    traces = [{tuple(row)[:3]: row["wssse"] for row in result.trace.collect()} for result in (parts, whole)]
    assert traces[0] == pytest.approx(traces[1])
