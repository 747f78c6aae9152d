"""Seeded Lloyd K-Means: hand-computed cases, a NumPy brute-force run, resume and invariants."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclens.functions.text import tokens
from topiclens.operators import features, lloyd, metrics


def one_dim(spark, points, centres):
    x = spark.createDataFrame([(i, "x", float(v)) for i, v in enumerate(points) if v != 0],
                              "review_id long, term string, weight double")
    docs = spark.createDataFrame([(i,) for i in range(len(points))], "review_id long")
    init = spark.createDataFrame([(j + 1, "x", float(c)) for j, c in enumerate(centres) if c != 0],
                                 "cluster_id int, term string, weight double")
    return x, docs, init


def run_1d(spark, points, centres, max_iter=20):
    x, docs, init = one_dim(spark, points, centres)
    r = lloyd.lloyd_kmeans(x, docs, None, len(centres), max_iter, initial=init)
    a = {row["review_id"]: (row["cluster_id"], row["sq_dist"]) for row in r.assignments.collect()}
    c = {row["cluster_id"]: row["weight"] for row in r.centroids.collect()}
    return r, a, c


def test_tie_goes_to_lower_cluster(spark):
    _, a, c = run_1d(spark, [0, 1, 2], [0, 2])
    assert a[1][0] == 1
    assert c == {1: 0.5, 2: 2.0}


def test_empty_cluster_keeps_its_centroid(spark):
    r, a, c = run_1d(spark, [0, 0, 5, 6], [0, 0])
    assert c.get(1) == 5.5 and c.get(2) is None  # centre 2 is the zero vector
    assert math.isclose(sum(v[1] for v in a.values()), 0.5)
    trace = [t["pass"] for t in r.trace.collect()]
    assert sorted(trace) == list(range(1, len(trace) + 1))


def test_cluster_that_stays_empty_reports_zero(spark):
    r, a, _ = run_1d(spark, [0, 1], [0, 100])
    sizes = {row["cluster_id"]: (row["size"], row["error"]) for row in metrics.cluster_stats(r.assignments, 2).collect()}
    assert sizes == {1: (2, 0.5), 2: (0, 0.0)}


def two_topics(spark, extra=()):
    rows = [(0, "pizza pizza good food"), (1, "pizza good food food"), (2, "car car good tire"),
            (3, "car good tire wash"), *extra]
    docs = spark.createDataFrame(rows, "review_id long, text string")
    return docs.select("review_id", tokens("text").alias("tokens"))


@pytest.mark.parametrize("weighting,sse", [("counts", (1.0, 1.0)), ("tf_idf", (0.030028, 0.075071))])
def test_two_topics(spark, weighting, sse):
    tok = two_topics(spark)
    x = features.count_features(tok) if weighting == "counts" else features.tf_idf(tok)
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster_id int, review_id long")
    r = lloyd.lloyd_kmeans(x, tok.select("review_id"), seeds, 2, 20)
    a = {row["review_id"]: row["cluster_id"] for row in r.assignments.collect()}
    assert a == {0: 1, 1: 1, 2: 2, 3: 2}
    err = {row["cluster_id"]: row["error"] for row in metrics.cluster_sse(r.assignments, 2).collect()}
    assert math.isclose(err[1], sse[0], abs_tol=1e-6) and math.isclose(err[2], sse[1], abs_tol=1e-6)
    if weighting == "counts":
        top = metrics.top_terms_by_weight(r.centroids)
        terms = {c: [t["term"] for t in sorted(top.where(F.col("cluster_id") == c).collect(), key=lambda t: t["rank"])]
                 for c in (1, 2)}
        assert terms == {1: ["pizza", "food", "good"], 2: ["car", "tire", "good", "wash"]}
        freq = metrics.top_terms_by_frequency(tok, r.assignments)
        f2 = [(t["term"], t["n"]) for t in sorted(freq.where("cluster_id = 2").collect(), key=lambda t: t["rank"])]
        assert f2 == [("car", 3), ("tire", 2), ("good", 2), ("wash", 1)]


def test_one_pass_cap_measures_against_final_centroids(spark):
    tok = two_topics(spark)
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster_id int, review_id long")
    r = lloyd.lloyd_kmeans(features.count_features(tok), tok.select("review_id"), seeds, 2, 1)
    total = metrics.wssse(r.assignments).first()["wssse"]
    assert math.isclose(total, 2.0)


def test_duplicates_count_and_distinct_documents(spark):
    tok = two_topics(spark, extra=[(4, "pizza pizza good food")])
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster_id int, review_id long")
    r = lloyd.lloyd_kmeans(features.count_features(tok), tok.select("review_id"), seeds, 2, 20)
    st = {row["cluster_id"]: (row["size"], row["error"]) for row in metrics.cluster_stats(r.assignments, 2).collect()}
    assert st[1][0] == 3 and math.isclose(st[1][1], 4 / 3) and st[2] == (2, 1.0)


def numpy_lloyd(X, seeds, max_iter):
    C = X[seeds].copy()
    prev = None
    for _ in range(max_iter):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        for j in range(len(C)):
            if (lab == j).any():
                C[j] = X[lab == j].mean(0)
        if prev is not None and (lab == prev).all():
            break
        prev = lab
    d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    return d.argmin(1), d.min(1)


def test_matches_numpy_brute_force(spark):
    rng = np.random.default_rng(7)
    n, v, k = 80, 12, 4
    X = rng.poisson(0.7, size=(n, v)).astype(float) * rng.random((n, v)).round(2)
    X[5] = 0.0  # a document without terms
    rows = [(i, f"t{j:02d}", float(X[i, j])) for i in range(n) for j in range(v) if X[i, j] != 0]
    x = spark.createDataFrame(rows, "review_id long, term string, weight double")
    docs = spark.createDataFrame([(i,) for i in range(n)], "review_id long")
    seed_ids = [0, 1, 2, 3]
    seeds = spark.createDataFrame([(j + 1, s) for j, s in enumerate(seed_ids)], "cluster_id int, review_id long")
    want_lab, want_sq = numpy_lloyd(X, seed_ids, 20)
    for buckets in (3, 8):
        r = lloyd.lloyd_kmeans(x, docs, seeds, k, 20, buckets=buckets)
        got = {row["review_id"]: (row["cluster_id"], row["sq_dist"]) for row in r.assignments.collect()}
        assert len(got) == n
        for i in range(n):
            assert got[i][0] == want_lab[i] + 1, i
            assert math.isclose(got[i][1], want_sq[i], rel_tol=1e-9, abs_tol=1e-9)
        trace = sorted((t["pass"], t["wssse"]) for t in r.trace.collect())
        assert all(b[1] <= a[1] + 1e-9 for a, b in zip(trace, trace[1:]))


def test_resume_finishes_like_an_uninterrupted_run(spark, tmp_path):
    tok = two_topics(spark, extra=[(4, "pizza car good"), (5, "wash wash tire"), (6, "food")])
    x = features.tf_idf(tok)
    seeds = spark.createDataFrame([(1, 0), (2, 2), (3, 6)], "cluster_id int, review_id long")
    full = lloyd.lloyd_kmeans(x, tok.select("review_id"), seeds, 3, 20)
    state = str(tmp_path / "state")
    part = lloyd.lloyd_kmeans(x, tok.select("review_id"), seeds, 3, 20, state_dir=state, pass_budget=1)
    assert not part.finished
    done = lloyd.lloyd_kmeans(x, tok.select("review_id"), seeds, 3, 20, state_dir=state)
    assert done.finished
    a = sorted(tuple(r) for r in full.assignments.collect())
    b = sorted(tuple(r) for r in done.assignments.collect())
    assert [t[:2] for t in a] == [t[:2] for t in b]
    assert all(math.isclose(p[2], q[2], abs_tol=1e-12) for p, q in zip(a, b))


def test_arguments_are_checked(spark):
    tok = two_topics(spark)
    with pytest.raises(ValueError):
        lloyd.check_arguments(0, 5)
    with pytest.raises(ValueError):
        lloyd.check_arguments(2, 0)
    docs = spark.createDataFrame([(0, "a"), (1, "a"), (2, "a\n")], "review_id long, text string")
    with pytest.raises(ValueError):
        lloyd.require_seeds(lloyd.seed_documents(docs, 3), 3)
    assert tok.count() == 4


def test_groups_run_like_separate_corpora(spark):
    rng = np.random.default_rng(11)
    groups = {}
    rows, docs, seeds = [], [], []
    for g, (n, k) in enumerate([(40, 3), (25, 2)]):
        X = rng.poisson(0.8, size=(n, 8)).astype(float)
        groups[g] = (X, k)
        for i in range(n):
            docs.append((g, i))
            rows += [(g, i, f"t{j}", float(X[i, j])) for j in range(8) if X[i, j] != 0]
        seeds += [(g, c + 1, c) for c in range(k)]
    x = spark.createDataFrame(rows, "g int, review_id long, term string, weight double")
    d = spark.createDataFrame(docs, "g int, review_id long")
    s = spark.createDataFrame(seeds, "g int, cluster_id int, review_id long")
    kcol = F.when(F.col("g") == 0, F.lit(3)).otherwise(F.lit(2))
    r = lloyd.lloyd_kmeans(x, d, s, 3, 20, by=["g"], k_col=kcol)
    got = {(row["g"], row["review_id"]): (row["cluster_id"], row["sq_dist"]) for row in r.assignments.collect()}
    for g, (X, k) in groups.items():
        lab, sq = numpy_lloyd(X, list(range(k)), 20)
        for i in range(len(X)):
            assert got[(g, i)][0] == lab[i] + 1
            assert math.isclose(got[(g, i)][1], sq[i], rel_tol=1e-9, abs_tol=1e-9)
    runs = {row["g"]: row["passes"] for row in r.runs.collect()}
    assert set(runs) == {0, 1}


def test_sweep_matches_separate_runs(spark):
    rng = np.random.default_rng(5)
    n = 50
    X = rng.poisson(0.9, size=(n, 10)).astype(float)
    rows = [(i, f"t{j}", float(X[i, j])) for i in range(n) for j in range(10) if X[i, j] != 0]
    x = spark.createDataFrame(rows, "review_id long, term string, weight double")
    docs = spark.createDataFrame([(i,) for i in range(n)], "review_id long")
    ks = [2, 3, 4]
    seeds = spark.createDataFrame([(r, c + 1, c) for r, k in enumerate(ks) for c in range(k)],
                                  "run int, cluster_id int, review_id long")
    got = {r["k"]: r for r in lloyd.SweepKMeans(x, docs, seeds, ks, 20).run_sweep().collect()}
    for k in ks:
        lab, sq = numpy_lloyd(X, list(range(k)), 20)
        assert math.isclose(got[k]["wssse"], sq.sum(), rel_tol=1e-9)
        assert got[k]["empty"] == k - len(set(lab))
        one = lloyd.lloyd_kmeans(x, docs, spark.createDataFrame([(c + 1, c) for c in range(k)],
                                                                "cluster_id int, review_id long"), k, 20)
        assert got[k]["passes"] == one.runs.first()["passes"]


def test_settled_documents_are_skipped_without_changing_labels(spark):
    rng = np.random.default_rng(8)
    middle = rng.random((5, 9)) * 4
    X = (middle[rng.integers(0, 5, 300)] + rng.random((300, 9)) * 1.5).round(3)
    x = spark.createDataFrame([(i, f"t{j}", float(v)) for i, row in enumerate(X) for j, v in enumerate(row)],
                              "review_id long, term string, weight double")
    docs = spark.createDataFrame([(i,) for i in range(300)], "review_id long")
    seeds = spark.createDataFrame([(j + 1, j) for j in range(5)], "cluster_id int, review_id long")
    eng = lloyd.LloydKMeans(x, docs, seeds, 5, 20)
    compared = []
    bounds = eng._bounds

    def counted(*args):
        out = bounds(*args)
        compared.append(out.where("far").count())
        return out
    eng._bounds = counted
    got = sorted(map(tuple, eng.run().assignments.collect()))
    labels, sq = numpy_lloyd(X, range(5), 20)
    assert [r[1] - 1 for r in got] == labels.tolist()
    assert all(math.isclose(r[2], want, rel_tol=1e-9) for r, want in zip(got, sq))
    assert len(compared) > 2 and compared[-1] < 150


def test_centroids_from_moved_documents_equal_a_full_count(spark):
    rng = np.random.default_rng(12)
    X = rng.poisson(1.0, (90, 8)) * rng.random((90, 8))
    x = spark.createDataFrame([(i, j, float(v)) for i, row in enumerate(X) for j, v in enumerate(row) if v],
                              "review_id long, term int, weight double")
    docs = spark.createDataFrame([(i,) for i in range(90)], "review_id long")
    seeds = spark.createDataFrame([(j + 1, j) for j in range(4)], "cluster_id int, review_id long")
    eng = lloyd.LloydKMeans(x, docs, seeds, 4, 20)
    eng.prepare()
    C, rows, figures = eng._start(eng.initial_centroids())
    prev = eng.D
    for p in (1, 2, 3):
        prev, counts = eng._save_assignment(eng.assignment(prev, C, rows, figures))
        both = [{r["term"]: r["c"] for r in eng.update(prev, C, rows, counts, figures, full or p == 1).collect()}
                for full in (True, False)]
        assert all(np.allclose(both[0].get(t, [0] * 4), c, atol=1e-12) for t, c in both[1].items())
        C, rows, norms = eng._save_centroids(eng.update(prev, C, rows, counts, figures, p == 1), None)
        figures, _ = eng._figures(counts, norms)
    eng.close()


def test_earlier_results_survive_a_resumed_call(spark, tmp_path):
    tok = two_topics(spark)
    x, seeds = features.tf_idf(tok), spark.createDataFrame([(1, 0), (2, 2)], "cluster_id int, review_id long")
    calls = [lloyd.lloyd_kmeans(x, tok.select("review_id"), seeds, 2, 20, state_dir=str(tmp_path)) for _ in range(2)]
    first, second = (sorted(map(tuple, r.assignments.collect())) for r in calls)
    assert [r[:2] for r in first] == [r[:2] for r in second] and len(first) == 4


def test_only_results_stay_on_storage(spark, tmp_path):
    tok = two_topics(spark)
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster_id int, review_id long")
    r = lloyd.lloyd_kmeans(features.tf_idf(tok), tok.select("review_id"), seeds, 2, 20)
    left = {p.name for p in next(Path(r.state_dir).glob("session-*")).iterdir()}
    assert left == {"assignment", "centroids"}


def test_passes_store_nothing_per_document(spark, monkeypatch):
    rng = np.random.default_rng(3)
    X = rng.poisson(0.9, (120, 10)).astype(float)
    X[7] = 0.0
    x = spark.createDataFrame([(i, f"t{j}", float(v)) for i, row in enumerate(X) for j, v in enumerate(row) if v],
                              "review_id long, term string, weight double")
    docs = spark.createDataFrame([(i,) for i in range(120)], "review_id long")
    ks = [2, 5]
    seeds = spark.createDataFrame([(r, c + 1, c) for r, k in enumerate(ks) for c in range(k)],
                                  "run int, cluster_id int, review_id long")
    stored, store = [], lloyd.LloydKMeans._store
    monkeypatch.setattr(lloyd.LloydKMeans, "_store", lambda self, *args, **kw: stored.append(1) or store(self, *args, **kw))
    found = {r["review_id"]: r["labels"] for r in lloyd.SweepKMeans(x, docs, seeds, ks, 20).run_labels().collect()}
    assert len(stored) == 2  # terms and vectors, however many passes there are
    wanted = [numpy_lloyd(X, list(range(k)), 20)[0] + 1 for k in ks]
    assert found == {i: [int(labels[i]) for labels in wanted] for i in range(120)}
    # Centroids too large for a task are joined by term, with the same result.
    joined = lloyd.SweepKMeans(x, docs, seeds, ks, 20, broadcast_limit=0).run_labels().collect()
    assert {r["review_id"]: r["labels"] for r in joined} == found


def test_equal_documents_have_equal_distances(spark):
    w = np.random.default_rng(4).random(40).tolist()
    rows = [(i, f"t{j}", w[j]) for i in range(30) for j in np.random.default_rng(i).permutation(40).tolist()]
    x = spark.createDataFrame([*rows, (30, "t1", 0.3)], "review_id long, term string, weight double")
    docs = spark.createDataFrame([(i,) for i in range(31)], "review_id long")
    seeds = spark.createDataFrame([(1, 30)], "cluster_id int, review_id long")
    found = lloyd.lloyd_kmeans(x, docs, seeds, 1, 5).assignments.where("review_id < 30").collect()
    assert len(found) == 30 and len({r["sq_dist"] for r in found}) == 1
