"""Distances between compact document vectors and centroids."""

from __future__ import annotations

import numpy as np

from topiclens.operators.vectors import Centroids, _squared


def test_many_centroids_share_one_lookup_of_each_term():
    rng = np.random.default_rng(7)
    weights = rng.random((20, 30))
    centroids = Centroids(weights, (weights ** 2).sum(axis=1)[:, None])
    sizes = np.array([3, 0, 5])
    ids, w = rng.permutation(30)[:8].astype(np.int32), rng.random(8)
    slots = [*range(4), *range(6, 20)]
    found, _ = _squared(ids, w, sizes, np.zeros(3, int), centroids, slots)
    docs = np.zeros((3, 30))
    docs[np.repeat(np.arange(3), sizes), ids] = w
    expected = ((weights[:, None] - docs[None]) ** 2).sum(axis=2)
    assert np.isinf(found[4:6]).all()
    assert np.allclose(found[slots], expected[slots])
    assert centroids.by_term(slots) is centroids.by_term(slots)
