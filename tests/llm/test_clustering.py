"""Clusters against a plain version with every distance computed, over small vectors made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from declinewatch.llm import clustering
from declinewatch.llm.clustering import cluster_vectors, with_inertia


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in rows[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((apart(v, c), n) for n, c in enumerate(centroids)) for _, v in rows]
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(rows, near) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = lambda n: sum(d for d, c in near if c == n)
    return [(i, c, d, inertia(c), sum(x for x, _ in near), digest[c]) for (i, _), (d, c) in zip(rows, near)]


@pytest.mark.parametrize("seed,spread", [(1, 2), (2, 300)])
def test_equals_brute_force(spark, monkeypatch, seed, spread):
    monkeypatch.setattr(clustering, "ROWS", 13)
    monkeypatch.setattr(clustering, "PIVOTS", 3)
    rng = random.Random(seed)
    # Small whole numbers make many ties; rows are repeated and ids shared.
    rows = [(n, [rng.randint(-spread, spread) + 9 * (n % 3) for _ in range(4)]) for n in range(90)]
    rows += [rows[0], (rows[1][0], rows[2][1])]
    odd = [(900, None), (901, [1, None, 1, 1]), (902, [1]), (903, [1] * 5), (904, [1, 1, 1, 1 << 40]), (905, [])]
    vectors = spark.createDataFrame([(*r, 7, 8) for r in rows + odd], "vec_id long, vector array<long>, cluster int, distance int")
    found = with_inertia(cluster_vectors(vectors, k=8, rounds=3, dimensions=4))
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows, 8, 3))


def test_few_equal_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (None, [3, 5])], "vec_id long, vector array<long>")
    found = cluster_vectors(vectors, k=9, dimensions=2)
    assert len(found.centroids) == 3
    assert {r.vec_id: r.distance for r in found.members.collect()} == {1: 0, 2: 0, None: 0}
    assert with_inertia(cluster_vectors(vectors.where("false"), dimensions=2)).count() == 0


def test_pivots_never_hide_the_nearest_centroid():
    rng = np.random.default_rng(3)
    for size in (3, 1000, 1 << 27):
        points, centroids = (rng.integers(-size, size, (n, 5)) for n in (400, 30))
        pivots = clustering.far_apart(centroids, 4)
        near, best = clustering.nearest_centroids(points, clustering._to_pivots(points, pivots), centroids, pivots)
        exact = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (near == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
