"""Clusters of vectors around centroids, with a table of distances to fixed pivots that spares most exact distances."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.session import parallelism, staged

PIVOTS = 16
# Components up to this size have squared distances that fit a long, in up to 64 dimensions.
LARGEST = 1 << 27
# Vectors that a task compares at a time.
ROWS = 4096


@dataclass(frozen=True)
class Clusters:
    """``members`` has vec_id, cluster and distance (squared) of every vector; ``centroids`` one whole-number row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> Clusters:
    """Group ``vectors`` (vec_id, vector as array<long>; others are left out) around ``k`` centroids.

    The centroids start as the vectors with the smallest SHA-256 of
    ``seed:vec_id``.  Each round assigns every vector to its nearest centroid
    (ties: the first) and moves each centroid that has vectors to their
    componentwise mean, rounded down; at the end all are assigned once more.
    Distances are exact whole numbers.

    Every vector's distances to a few fixed pivots are stored once.  By the
    triangle inequality, how much they differ from a centroid's own distances to
    the pivots is a lower bound, and only centroids whose bound is within the
    best distance found are compared exactly.

    Vectors of another length, null ones, ones with a null component and ones
    with a component beyond 2**27 take no part.  Repeated rows count as often
    as they occur.  With fewer than ``k`` vectors there are as many centroids as
    vectors, and none without any.
    """
    whole = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    usable = vectors.select("vec_id", "vector").where(F.col("vector").isNotNull() & whole)
    spark = vectors.sparkSession
    # A bounded sort: each task keeps its first k rows.
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(mark, "vector").limit(k).select("vector").collect()
    if not first:
        return Clusters(spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dimensions), np.int64))
    centroids = np.array([r.vector for r in first], np.int64)
    pivots = far_apart(centroids, PIVOTS)
    table = staged(_with_pivot_distances(usable.repartition(parallelism(spark)), pivots), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)
    return Clusters(staged(_assigned(table, centroids, pivots), "clusters"), centroids)


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows of ``points``, each the farthest from those before it."""
    chosen, nearest = [0], _distances(points, points[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1]]))
    return points[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` from ``b``, a row each or one for all."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_distances(points, p) for p in pivots], axis=1).astype(float))


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its squared distance."""
    theirs = _to_pivots(centroids, pivots)
    bound = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - theirs[None, :, p]), out=bound)
    guess = bound.argmin(axis=1)
    best = _distances(points, centroids[guess])
    # A little slack makes up for the rounding of square roots.
    near = bound * (1 - 1e-9) - 1e-6 <= np.sqrt(best.astype(float))[:, None]
    near[np.arange(len(points)), guess] = True
    for c in range(len(centroids)):
        rows = np.flatnonzero(near[:, c])
        exact = _distances(points[rows], centroids[c])
        closer = (exact < best[rows]) | ((exact == best[rows]) & (c < guess[rows]))
        guess[rows[closer]], best[rows[closer]] = c, exact[closer]
    return guess, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _to_pivots(_matrix(batch.column(1), pivots.shape[1]), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>")


def _near(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    """For some rows at a time: their ids, vectors, nearest centroids and distances."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            some = batch.slice(at, ROWS)
            points, far = _matrix(some.column(1), centroids.shape[1]), _matrix(some.column(2), len(pivots))
            yield some.column(0), points, *nearest_centroids(points, far, centroids, pivots)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after a round; each task adds up its own vectors first."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, points, cluster, _ in _near(batches, centroids, pivots):
            np.add.at(sums, cluster, points)
            sizes += np.bincount(cluster, minlength=k)
        at = np.arange(k * dimensions)
        columns = [at // dimensions, at % dimensions, sums.ravel(), np.repeat(sizes, dimensions)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "component", "total", "n"])

    parts = table.mapInArrow(add_up, "cluster long, component long, total long, n long")
    means = parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("n"))
    moved = centroids.copy()
    for cluster, component, total, n in means.collect():  # one row per centroid and component
        if n:
            moved[cluster, component] = total // n
    return moved


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _near(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, "vec_id long, cluster int, distance long")


def with_inertia(found: Clusters) -> DataFrame:
    """The members with their cluster's and the whole table's inertia and a digest of their final centroid.

    Adds cluster_inertia and inertia (distances summed over the cluster and over
    all) and centroid_sha256 (of the centroid's components, joined by commas).
    """
    sums = dict(found.members.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, found.centroids[c].tolist())).encode()).hexdigest()
    rows = [(c, total, sum(sums.values()), digest(c)) for c, total in sums.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row per centroid.
    clusters = found.members.sparkSession.createDataFrame(rows, schema)
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components, in steps of 1/256, around 40 centroids."""
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    # Components beyond the largest one allowed stay beyond it.
    limit = F.lit(float(2 * LARGEST))
    step = lambda x: F.when(finite(x), F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * 256).cast("double"))).cast("long"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.transform("embedding", step).alias("vector"))
    return with_inertia(cluster_vectors(vectors))
