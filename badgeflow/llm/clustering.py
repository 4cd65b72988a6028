"""Clusters of vectors around centroids, with exact integer arithmetic.

Each round assigns every vector to its nearest centroid by Orchard's search: every centroid
has a list of the others, nearest first. A vector walks along the list of the best centroid
so far and moves to the list of a closer one as soon as it meets it. It skips centroids that it
has measured and stops where the list is more than twice as far away as the best: by the triangle
inequality nothing beyond can be closer. Whole Arrow batches walk at once.

Spark splits the vectors; tasks send back sums per centroid. Only centroids, their sums and the
inertias, so a number of values set by ``k`` and the dimensions, pass the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are scaled by this and rounded down to integers.
SCALE = 1024
#: Scaled components stay below this in size, so that four times a squared distance fits into 64 bits.
LARGEST = 1 << 26
#: Vectors that walk at once; their differences from centroids stay in a processor's cache.
BLOCK = 2048


@dataclass(frozen=True)
class Centroids:
    """Centroids with, for each, the others in order of distance."""

    points: np.ndarray
    gaps: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Centroids:
        gaps = np.stack([((points - p) ** 2).sum(1) for p in points])
        np.fill_diagonal(gaps, -1)  # each comes first in its own list, also before equal centroids
        return cls(points, gaps, np.argsort(gaps, axis=1, kind="stable"))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, ties to the smaller number, and its squared distance."""
        n, k = len(vectors), len(self.points)
        best, distance = np.zeros(n, np.int64), ((vectors - self.points[0]) ** 2).sum(1)
        measured = np.zeros((n, k), bool)
        measured[:, 0] = True
        at = np.ones(n, np.int64)
        walking = np.arange(n if k > 1 else 0)
        while len(walking):
            here = best[walking]
            other = self.lists[here, at[walking]]
            # Strictly beyond twice the distance, in squares; at exactly twice there may be a tie.
            near = self.gaps[here, other] <= 4 * distance[walking]
            walking, other = walking[near], other[near]
            at[walking] += 1
            new = ~measured[walking, other]
            rows, other = walking[new], other[new]
            measured[rows, other] = True
            d = ((vectors[rows] - self.points[other]) ** 2).sum(1)
            closer = (d < distance[rows]) | ((d == distance[rows]) & (other < best[rows]))
            moved = rows[closer]
            best[moved], distance[moved], at[moved] = other[closer], d[closer], 1
            walking = walking[at[walking] < k]
        return best, distance


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all its components, none null, non-finite or too large to measure exactly."""
    within = lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False))  # also false for NaN
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, within), F.lit(False))


def _scaled(column: pa.Array, dimensions: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, dimensions)


def _blocks(batch: pa.RecordBatch, at: int, dimensions: int) -> Iterator[np.ndarray]:
    for start in range(0, batch.num_rows, BLOCK):
        yield _scaled(batch.column(at).slice(start, BLOCK), dimensions)


def first_centroids(kept: DataFrame, k: int, seed: int, key: str, vector: str) -> np.ndarray:
    """The ``k`` vectors with the least hashes of seed and key, in that order; fewer if there are fewer vectors."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = kept.select(drawn.alias("drawn"), F.col(vector).alias("vector")).orderBy("drawn", "vector").limit(k).collect()
    return np.array([np.floor(np.array(r["vector"], np.float64) * SCALE) for r in rows]).astype(np.int64)


def _sums(kept: DataFrame, centroids: Centroids, vector: str) -> tuple[np.ndarray, list[int], list[int]]:
    """Per centroid: sums of its vectors' components, their number and the sum of their distances."""
    k, dimensions = centroids.points.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), object)
        for batch in batches:
            for vectors in _blocks(batch, 0, dimensions):
                best, distance = centroids.nearest(vectors)
                for c in np.unique(best):
                    own = best == c
                    sums[c] += [*map(int, vectors[own].sum(0)), int(own.sum()), sum(map(int, distance[own]))]
        cluster, place = np.divmod(np.arange(sums.size), dimensions + 2)
        values = pa.array([str(x) for x in sums.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), values], ["cluster", "place", "value"])

    parts = kept.select(vector).mapInArrow(add, "cluster long, place long, value string")
    total = np.zeros((k, dimensions + 2), object)
    for cluster, place, value in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        total[cluster, place] = int(value)
    return total[:, :dimensions], total[:, dimensions].tolist(), total[:, dimensions + 1].tolist()


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Per usable vector its ``cluster``, the squared ``distance`` from its centroid and the inertias.

    Components count as ``floor(1024 * x)``. Centroids start as the ``k`` vectors with the least seeded
    hashes of their keys; a centroid without vectors stays where it is. ``cluster_inertia`` and ``inertia``
    are the sums of distances over the cluster and over all, ``centroid_sha256`` is a checksum of the
    centroid's components and ``centroid`` holds them.

    Left out are null vectors, those with another number of components, and those with one that is null,
    not finite or 65,536 or more in size. Repeated rows count each; with fewer than ``k`` vectors there are
    as many clusters as vectors; other columns are ignored. An empty table gives an empty result.
    """
    kept = vectors.where(usable(F.col(vector), dimensions)).select(key, vector)
    points = first_centroids(kept, k, seed, key, vector)
    schema = (
        f"`{key}` {kept.schema[0].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, "
        "centroid_sha256 string, centroid array<long>"
    )
    if not len(points):
        return vectors.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        sums, counts, _ = _sums(kept, Centroids.of(points), vector)
        points = np.array([[int(x) // n for x in s] if n else p for s, n, p in zip(sums, counts, points.tolist())], np.int64)
    final = Centroids.of(points)
    inertias = _sums(kept, final, vector)[2]
    checksums = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = np.array(inertias, np.int64), sum(inertias)
        names = pa.array(checksums)
        places = pa.array(points.tolist(), pa.list_(pa.int64()))
        for batch in batches:
            found = [final.nearest(v) for v in _blocks(batch, 1, dimensions)] or [(np.zeros(0, np.int64),) * 2]
            best, distance = (np.concatenate(x) for x in zip(*found))
            columns = [best.astype(np.int32), distance, own[best], np.full(len(best), total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), names.take(pa.array(best)), places.take(pa.array(best))],
                [key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "centroid"],
            )

    return kept.mapInArrow(rows, schema)
