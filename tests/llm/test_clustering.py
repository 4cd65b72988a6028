"""Clusters of vectors against exhaustive search in plain integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from badgeflow.llm.clustering import Centroids, cluster_vectors


def exhaustive(rows, k, rounds, seed=3):
    points = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows]
    centroids = [p for _, p in sorted(points, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        for i in range(len(centroids)):
            members = [p for (_, p), c in zip(points, own) if c == i]
            if members:
                centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [(key, *reversed(nearest(p))) for key, p in points]
    inertia = [sum(d for _, c, d in found if c == i) for i in range(len(centroids))]
    return sorted((key, c, d, inertia[c], sum(inertia), centroids[c]) for key, c, d in found)


@pytest.mark.parametrize("k", [1, 5, 12])
def test_clusters_equal_exhaustive_search(spark, k):
    rng = random.Random(k)
    # A coarse grid, so that vectors repeat and many lie as far from one centroid as from another.
    rows = [(i, [rng.randint(-2, 2) / 4 for _ in range(3)]) for i in range(200)]
    odd = [(900, None), (901, [0.5]), (902, [0.1, None, 0.2]), (903, [0.1, math.nan, 0.2]), (904, [math.inf, 0.0, 0.0]), (905, [1e9, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "c") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(5)
    found = cluster_vectors(table, k, 4, 3)
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found.collect()) == exhaustive(rows, k, 4)
    row = found.first()
    assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, row.centroid)).encode()).hexdigest()


def test_search_among_many_centroids_finds_the_nearest():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.integers(-50, 50, (60, 4)), 2, axis=0)  # each twice: the smaller number wins
    vectors = rng.integers(-60, 60, (3000, 4))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    best, distance = Centroids.of(centroids).nearest(vectors)
    assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_fewer_vectors_than_clusters_and_empty_tables(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [4.0, 4.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id is None, r.distance) for r in cluster_vectors(table, 8, 2, 2).collect()) == [(False, 0), (True, 0), (True, 0)]
    assert cluster_vectors(table.limit(0), 8, 2, 2).collect() == []
