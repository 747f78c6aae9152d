"""Error shares, report files, edit merging and run-request validation on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from topiclens.operators import metrics
from topiclens.sources.edits import apply_review_edits
from topiclens.sources.run_requests import validate_run_requests


@pytest.mark.parametrize("errors,shares", [
    ([0.0, 75.272118, 53.728686, 69.866910, 35.873728], [1, 322, 228, 297, 152]),
    ([107282.609566, 0.0, 0.0, 45868.536082, 0.0], [698, 1, 1, 299, 1]),
    ([1.0, 1.0, 1.0], [334, 333, 333]),
    ([0.0, 0.0], [999, 1]),
])
def test_error_share(spark, errors, shares):
    sse = spark.createDataFrame([(i + 1, e) for i, e in enumerate(errors)], "cluster_id int, error double")
    got = {r["cluster_id"]: r["share"] for r in metrics.error_share(sse).collect()}
    assert [got[i + 1] for i in range(len(errors))] == shares
    run = {r["cluster_id"]: r["running_error"] for r in metrics.cumulative_error(sse).collect()}
    assert abs(run[len(errors)] - sum(errors)) < 1e-9


def test_apply_edits_latest_valid_edit_wins(spark):
    t = dt.datetime(2024, 1, 1)
    reviews = spark.createDataFrame(
        [(1, 10, t, t, "old one"), (1, 10, t, t + dt.timedelta(days=1), "old one"), (2, 10, t, t, "old two"),
         (3, 11, t, t, "old three")],
        "review_id long, business_id long, posted_at timestamp, loaded_at timestamp, text string")
    reviews = reviews.selectExpr("*", "cast(null as long) as user_id", "cast(null as int) as stars")
    # Made-up edit feed for the test: duplicates, an orphan, an update without text and a tie.
    e = [
        (100, 1, "update", "first", t + dt.timedelta(days=2), t),
        (101, 1, "update", "second", t + dt.timedelta(days=3), t),   # latest for review 1
        (101, 1, "update", "second", t + dt.timedelta(days=3), t),   # delivered twice
        (102, 1, "update", "tie loser", t + dt.timedelta(days=1), t),
        (103, 2, "delete", None, t + dt.timedelta(days=2), t),
        (104, 2, "update", "older", t + dt.timedelta(days=1), t + dt.timedelta(days=9)),
        (105, 9, "update", "orphan", t, t),
        (106, 3, "update", None, t, t),
        (107, 3, "update", "tie a", t + dt.timedelta(days=5), t),
        (108, 3, "update", "tie b", t + dt.timedelta(days=5), t),
    ]
    edits = spark.createDataFrame(e, "edit_id long, review_id long, action string, text string, "
                                     "edited_at timestamp, loaded_at timestamp")
    merged, quarantine = apply_review_edits(reviews, edits)
    got = {r["review_id"]: (r["text"], r["last_edit_id"], r["n_edits"]) for r in merged.collect()}
    assert got == {1: ("second", 101, 3), 3: ("tie b", 108, 2)}
    reasons = {r["edit_id"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {105, 106}
    again, _ = apply_review_edits(reviews, edits.union(edits))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_validate_run_requests(spark):
    rows = [(1, "T", 5, 20, None, None), (2, " T", 5, 20, None, None), (3, "w", 5, 20, None, None),
            (4, None, 5, 20, None, None), (5, "K", 0, 20, 42, None), (6, "B", 8, 20, None, None),
            (7, "K", 8, 20, 7, 0), (8, "W", 3, None, None, None), (9, "K", 8, 5, None, 16384)]
    req = spark.createDataFrame(rows, "request_id long, mode string, k int, max_iter int, seed long, num_features int")
    got = {r["request_id"]: (r["valid"], r["effective_seed"], r["effective_num_features"], r["problem"])
           for r in validate_run_requests(req).collect()}
    assert got[1] == (True, 20181031, None, None)
    assert got[6] == (True, 42, 1048576, None)
    assert got[9] == (True, 42, 16384, None)
    for i in (2, 3, 4, 5, 7, 8):
        assert got[i][0] is False and got[i][2] is None and got[i][3]
    assert [got[i][1] for i in (2, 3, 4, 5, 7, 8)] == [None, None, None, 42, 7, 20181031]
