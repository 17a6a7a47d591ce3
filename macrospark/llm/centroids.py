"""Clustering of embeddings around centroids.

The nearest centroid of a vector is found by the threshold algorithm. For every
dimension the centroids are sorted by their value there. Each list is walked
outward from the vector's own value, nearest centroid first; every centroid met
for the first time gets its exact distance. A centroid not met yet is at least as
far away in every dimension as the list has been walked, so once the sum of these
squared distances exceeds the best exact distance, no other can be as near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.shared import written
from macrospark.llm.vectors import matrix, totals, whole_numbers

SCALE = 256
FAR = np.iinfo(np.int64).max
# Vectors walked at a time; bounds the memory of a task.
GROUP = 1024


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every point; of
    equally near ones, the smallest number. Both arrays hold whole numbers."""
    found = [_walk(points[i:i + GROUP], centroids) for i in range(0, len(points), GROUP)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _walk(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    k, d = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # A row of FAR at both ends stands for the end of the lists.
    lists = np.vstack([np.full(d, FAR), np.take_along_axis(centroids, order, 0), np.full(d, FAR)])
    dims = np.arange(d)
    cluster, best = np.full(len(points), k), np.full(len(points), FAR)
    active, x = np.arange(len(points)), points
    up = np.column_stack([np.searchsorted(lists[1:-1, j], x[:, j]) for j in dims]) + 1
    down = up - 1
    met = np.zeros((len(points), k), bool)
    while len(active):
        above, below = lists[up, dims], lists[down, dims]
        above = np.where(above == FAR, FAR, above - x)
        below = np.where(below == FAR, FAR, x - below)
        rise = above < below
        here = order[np.where(rise, up, down) - 1, dims]
        up, down = up + rise, down - ~rise

        fresh = np.zeros_like(met)
        np.put_along_axis(fresh, here, True, 1)
        fresh &= ~met
        met |= fresh
        row, number = np.nonzero(fresh)
        exact = np.full(met.shape, FAR)
        exact[row, number] = ((x[row] - centroids[number]) ** 2).sum(axis=1)
        first = exact.argmin(axis=1)
        distance = exact[np.arange(len(active)), first]
        old, held = best[active], cluster[active]
        better = (distance < old) | ((distance == old) & (first < held))
        best[active], cluster[active] = np.where(better, distance, old), np.where(better, first, held)

        frontier = (np.minimum(above, below) ** 2).sum(axis=1)
        on = (frontier <= best[active]) & ~met.all(axis=1)
        active, x, up, down, met = active[on], x[on], up[on], down[on], met[on]
    return cluster, best


def first_centroids(kept: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose vec_id, behind the seed, has the smallest SHA-256."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.select(mark.alias("mark"), "x").orderBy(F.col("mark").asc_nulls_last(), "x").limit(count).collect()
    return np.array([r.x for r in rows], np.int64)


def moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of the vectors nearest to it, rounded down; one
    without vectors stays."""
    k, d = centroids.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        points = matrix(batch.column("x"), d).astype(np.int64)
        cluster, _ = nearest(points, centroids)
        out = np.zeros((k, d + 1), np.int64)
        np.add.at(out, cluster, np.column_stack([points, np.ones(len(points), np.int64)]))
        return out

    total = totals(kept.select("x"), sums, "long")
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster(vectors: DataFrame, count: int = 40, dimension: int = 64, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector of ``embedding`` to one of ``count`` centroids.

    Returns vec_id, cluster, distance (squared, between whole numbers
    floor(256 c)), cluster_inertia and inertia (the distances summed over the
    cluster and over all), and centroid, the cluster's final centroid.

    Vectors that are null, of another length than ``dimension``, or that hold
    null, non-finite or huge entries are left out. Repeated vectors and vec_ids
    each have their row. With fewer vectors than ``count``, each is a first
    centroid; of equal centroids only the first gets vectors. No vector, no rows.
    The driver holds the centroids and one sum for each of their components.
    """
    spark = vectors.sparkSession
    kept = written(whole_numbers(vectors, SCALE, dimension=dimension), "vectors")
    centroids = first_centroids(kept, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(matrix(batch.column("x"), dimension).astype(np.int64), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                    names=["vec_id", "cluster", "distance"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    assigned = written(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "assigned")
    # One row for each centroid at most.
    inertia = {r.cluster: r.inertia for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    whole = sum(inertia.values())
    facts = spark.createDataFrame([(c, s, whole, centroids[c].tolist()) for c, s in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                               "inertia", "centroid")
