"""Whitening and clustering of embeddings against plain versions of both."""

import math

import numpy as np
import pytest

from macrospark.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, x int, weight string, cluster int"
DAMAGED = [None, [], [0.5, None, 0.5, 0.5], [math.nan] * 4, [0.5, math.inf, 0.5, 0.5], [1e30, 0.0, 0.0, 0.0], [0.5] * 3]


def table(spark, vectors):
    rows = [(i, v, 1, "w", 2) for i, v in enumerate([*vectors, *DAMAGED])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def some_vectors(chance, copies):
    axes = np.array([[3, 1, 0, 0], [0, 1, 1, 0], [0, 0, .3, .1], [0, .1, 0, .05]])
    made = [(np.array([chance.gauss(0, 1) for _ in range(4)]) @ axes).astype(np.float32).tolist() for _ in range(60)]
    return made + made[:1] * copies + made[1:4]


def scaled(vectors, scale, shift=0):
    return np.array([[math.floor(scale * c) + shift for c in v] for v in vectors])


@pytest.mark.parametrize("weights", ["copies", "one"])
def test_whitened_vectors_equal_a_plain_version(spark, chance, weights):
    vectors = some_vectors(chance, 40)
    found = whitening.whiten(table(spark, vectors), components=3, weights=weights)
    x = scaled(vectors, 1024, 100_000)
    fitted = x if weights == "copies" else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])

    rows = sorted(found.rows.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(len(vectors))) and found.size == n
    assert [int(r.deviation) for r in rows] == [sum(int(d) ** 2 for d in n * v - sums) for v in x]
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-9)
    assert np.allclose(found.explained, values[::-1][:3] / values.sum())
    assert found.identity_error < 1e-9


def test_vectors_without_variance_have_null_components(spark):
    found = whitening.whiten(table(spark, [[0.5, 0.5, 0.5, 0.5]] * 3))
    assert [(r.deviation, r.whitened) for r in found.rows.collect()] == [(0, [None] * 4)] * 3
    assert found.identity_error == 0


def test_whitening_of_no_vector(spark):
    assert whitening.whiten(table(spark, [])) is not None  # one damaged vector has a length of its own
    assert whitening.whiten(table(spark, []).where("embedding is null")) is None


def test_nearest_centroid_equals_all_distances(chance):
    for k, d, reach in ((1, 1, 3), (7, 3, 2), (40, 8, 30), (5, 64, 1000)):
        draw = lambda n: np.array([[chance.randint(-reach, reach) for _ in range(d)] for _ in range(n)])
        points, middles = draw(1500), draw(k)
        middles[-1] = middles[0]
        distances = ((points[:, None] - middles[None]) ** 2).sum(axis=2)
        number, distance = centroids.nearest(points, middles)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_equal_a_plain_version(spark, chance):
    vectors = some_vectors(chance, 30)
    rows = centroids.cluster(table(spark, vectors), count=6, dimension=4, rounds=3).collect()
    x = scaled(vectors, 256)
    kept = table(spark, vectors).selectExpr("vec_id", "sha2('2:' || vec_id, 256) mark")
    first = [r.vec_id for r in kept.where(f"vec_id < {len(vectors)}").orderBy("mark").limit(6).collect()]
    middles = x[first]
    for step in range(4):
        distances = ((x[:, None] - middles[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < 3:
            middles = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else m
                                for c, m in enumerate(middles)])
    low = distances.min(axis=1)
    assert {(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid))
            for r in rows} == {(i, c, low[i], low[nearest == c].sum(), low.sum(), tuple(middles[c]))
                               for i, c in enumerate(nearest)}
    assert len(rows) == len(vectors)


def test_clusters_of_few_or_no_vectors(spark):
    rows = centroids.cluster(table(spark, [[1.0, 0.0, 0.0, 0.0]] * 2), dimension=4).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in rows] == [(0, 0, 0)] * 2
    assert centroids.cluster(table(spark, []), dimension=4).count() == 0
