"""Exact product search against a full scan; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from topiclens.llm import exact_search


def full_scan(vectors, queries, k):
    found = []
    for q, query in queries:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(query, v)), i) for i, v in vectors
                        if i != q and len(v) == len(query))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in vectors], "vec_id long, embedding array<long>, rank string")


@pytest.mark.parametrize("scale,block_rows", [(3, 1000), (3, 7), (10 ** 5, 40), (10 ** 8, 40)])
def test_matches_a_full_scan_with_ties(spark, monkeypatch, scale, block_rows):
    monkeypatch.setattr(exact_search, "TILE", (4, 16))
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-scale, scale + 1, 6).tolist()) for i in range(120)]
    vectors += [(i, vectors[0][1]) for i in range(200, 240)] + [(300, [0] * 6), (301, [1, 2]), (302, [3, 4])]
    queries = [v for v in vectors if v[0] % 10 == 0 or v[0] > 300]
    got = exact_search.highest_products(table(spark, vectors), table(spark, queries), k=5, block_rows=block_rows, fan_in=3)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == full_scan(vectors, queries, 5)


def test_odd_rows(spark):
    odd = table(spark, [(1, [1, 2]), (2, None), (3, [1, None]), (4, [2, 2]), (4, [2, 2]), (5, [2, 2])])
    got = exact_search.highest_products(odd, odd.where("vec_id = 1"), k=20)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4, 6), (1, 2, 5, 6)]
    assert exact_search.highest_products(odd.limit(0), odd).count() == 0
    assert exact_search.highest_products(odd, odd.limit(0)).count() == 0


def test_products_beyond_64_bits_are_refused(spark):
    large = table(spark, [(1, [2 ** 40]), (2, [2 ** 40])])
    with pytest.raises(Exception, match="do not fit in 64 bits"):
        exact_search.highest_products(large, large).collect()


def test_whole_steps_and_finite(spark):
    df = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([1.0, None],), (None,)], "v array<float>")
    kept = df.where(exact_search.finite(df["v"]))
    assert [r[0] for r in kept.select(exact_search.whole_steps(df["v"])).collect()] == [[32, -1]]
