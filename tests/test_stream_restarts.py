"""Streams that stop and start again give what one uninterrupted run gives."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from topiclens.streaming import review_streams
from topiclens.streaming.common import REVIEW_SCHEMA

EARLY = [(1, "tea cup"), (2, "bus stop bus"), (1, "tea cup")]
LATER = [(2, "bus stop bus"), (3, "tea bus"), (4, None)]
COUNTS = {"tea": 2, "cup": 1, "bus": 3, "stop": 1}


def land(spark, rows, landing, loaded=dt.datetime(2025, 3, 1, 12)):
    at = dt.datetime(2025, 3, 1, 12)
    full = [(i, 1, None, None, at, loaded, text) for i, text in rows]
    spark.createDataFrame(full, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out")


def test_word_counts_continue_after_a_stop(spark, folders):
    landing, out = folders
    land(spark, EARLY, landing)
    review_streams.stream_word_counts(spark, landing, out)
    land(spark, LATER, landing)
    found = review_streams.stream_word_counts(spark, landing, out)
    assert {r["term"]: r["n"] for r in found.collect()} == COUNTS


def test_word_counts_do_not_depend_on_the_trigger_size(spark, folders):
    landing, out = folders
    land(spark, EARLY, landing)
    land(spark, LATER, landing)
    found = review_streams.stream_word_counts(spark, landing, out, files_per_trigger=10)
    assert {r["term"]: r["n"] for r in found.collect()} == COUNTS


def test_document_frequencies_continue_after_a_stop(spark, folders):
    landing, out = folders
    land(spark, EARLY, landing)
    review_streams.stream_document_frequency(spark, landing, out)
    land(spark, LATER, landing)
    found = review_streams.stream_document_frequency(spark, landing, out).collect()
    assert {r["term"]: r["df"] for r in found} == {"tea": 2, "cup": 1, "bus": 2, "stop": 1}
    assert {r["n_docs"] for r in found} == {4}


def test_labeller_keeps_its_first_centroids(spark, folders):
    landing, out = folders
    trained = []

    def train():
        trained.append(1)
        docs = spark.createDataFrame([(8, "tea cup"), (9, "bus stop bus")], "review_id long, text string")
        return review_streams.trained_centroids(docs, k=2)

    for rows in (EARLY, LATER):
        land(spark, rows, landing)
        centroids = review_streams.kept_centroids(spark, out, train)
        found = review_streams.stream_assign_reviews(spark, landing, out, centroids, 2).collect()
    assert len(trained) == 1
    assert sorted(r["review_id"] for r in found) == [1, 2, 3, 4]
    by_id = {r["review_id"]: r for r in found}
    assert by_id[1]["sq_dist"] == by_id[2]["sq_dist"] == 0
    assert by_id[1]["cluster_id"] != by_id[2]["cluster_id"]


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_daily_counts_do_not_depend_on_compaction(spark, folders, compact_every):
    landing, out = folders
    hours = [dt.datetime(2025, 3, 1, 12) + dt.timedelta(hours=h) for h in (0, 1, 60)]
    batches = [EARLY, LATER, [(1, "tea cup"), (5, "tea tea")]]
    for rows, loaded in zip(batches, hours):
        land(spark, rows, landing, loaded)
        found = review_streams.stream_daily_term_counts(spark, landing, out, compact_every=compact_every)
        review_streams.compact_seen_reviews(spark, out)
    # A stop before the last batch was committed: the stream repeats it, over a record that holds it already.
    (Path(out) / "_checkpoint" / "commits" / "2").unlink()
    (Path(out) / "_checkpoint" / "commits" / ".2.crc").unlink(missing_ok=True)
    land(spark, [(5, "tea tea"), (6, "cup")], landing)
    found = review_streams.stream_daily_term_counts(spark, landing, out, compact_every=compact_every)
    assert {r["term"]: r["n"] for r in found.collect()} == {**COUNTS, "cup": 2}
    assert [r["review_id"] for r in spark.read.parquet(f"{out}/late").collect()] == [5]
    first = {1: hours[0], 2: hours[0], 3: hours[1], 4: hours[1], 5: hours[2], 6: hours[0]}
    for _ in range(2):
        seen = review_streams.seen_reviews(spark, out).collect()
        assert sorted(r["review_id"] for r in seen) == sorted(first)
        assert len({r["first_loaded_at"] for r in seen}) == 3
        review_streams.compact_seen_reviews(spark, out)


def test_a_stop_during_compaction_loses_no_review(spark, folders, monkeypatch):
    landing, out = folders
    land(spark, EARLY, landing)
    review_streams.stream_daily_term_counts(spark, landing, out)

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)  # the switch to the new files is never written
        with pytest.raises(InterruptedError):
            review_streams.compact_seen_reviews(spark, out)
    assert len(list((Path(out) / "seen" / "files").iterdir())) == 1
    land(spark, LATER, landing)
    found = review_streams.stream_daily_term_counts(spark, landing, out)
    assert {r["term"]: r["n"] for r in found.collect()} == COUNTS
    assert sorted(r["review_id"] for r in review_streams.seen_reviews(spark, out).collect()) == [1, 2, 3, 4]
