"""The seeded TF-IDF K-Means jobs against a dense NumPy run on features built in DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pytest

from topiclens.plans import sql_statements, seeded_jobs
from tests.helpers import duck


def dense_inputs(folder):
    con = duck(folder)
    w = con.sql(sql_statements.TF_IDF_SQL).df()
    ids = sorted(int(i) for i in con.sql(sql_statements.TOKENIZE_REVIEWS_SQL).df()["review_id"])
    seeds = con.sql(sql_statements.SEED_CENTROIDS_SQL).df().sort_values("cluster_id")["review_id"].tolist()
    terms = sorted(set(w["term"]))
    row = {d: i for i, d in enumerate(ids)}
    col = {t: j for j, t in enumerate(terms)}
    X = np.zeros((len(ids), len(terms)))
    for d, t, v in zip(w["review_id"], w["term"], w["weight"]):
        X[row[int(d)], col[t]] = v
    return X, ids, [row[int(s)] for s in seeds], terms


def dense_lloyd(X, seed_rows, max_iter):
    C = X[seed_rows].copy()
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
    return d.argmin(1), d.min(1), C


@pytest.fixture(scope="module")
def expected(data_dir):
    X, ids, seed_rows, terms = dense_inputs(f"{data_dir}/sf0.001")
    lab, sq, C = dense_lloyd(X, seed_rows, 20)
    return ids, lab, sq, C, terms


def test_assignments_match(spark, data_dir, expected):
    ids, lab, sq, _, _ = expected
    got = {r["review_id"]: (r["cluster_id"], r["sq_dist"]) for r in
           seeded_jobs.lloyd_kmeans_assignments_job(spark, f"{data_dir}/sf0.001").collect()}
    assert len(got) == len(ids)
    for i, d in enumerate(ids):
        assert got[d][0] == lab[i] + 1, d
        assert math.isclose(got[d][1], sq[i], rel_tol=1e-7, abs_tol=1e-9)


def test_report_matches(spark, data_dir, expected, tmp_path):
    _, lab, sq, C, terms = expected
    rows = {r["cluster_id"]: r for r in
            seeded_jobs.kmeans_tf_idf_report_job(spark, f"{data_dir}/sf0.001",
                                                 report_path=str(tmp_path / "r")).collect()}
    total = sq.sum()
    assert sum(r["error_share"] for r in rows.values()) == 1000
    for j in range(5):
        members = lab == j
        r = rows[j + 1]
        assert r["size"] == members.sum()
        assert math.isclose(r["error"], sq[members].sum(), rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r["wssse"], total, rel_tol=1e-7)
        positive = [(C[j, t], terms[t]) for t in range(len(terms)) if C[j, t] > 0]
        by_term = sorted(positive, key=lambda p: p[1].encode(), reverse=True)
        want = [t for _, t in sorted(by_term, key=lambda p: p[0], reverse=True)[:10]]
        assert list(r["terms"]) == want
