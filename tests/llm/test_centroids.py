"""Clustering against plain comparison of all vectors with all centroids."""

import hashlib
import math

import numpy as np

from wavelore.llm.centroids import Simplex, clustered, nearest


def test_bounds_lose_no_nearest_centroid():
    rng = np.random.default_rng(3)
    for spread, pivots in ((3, 8), (200, 2), (200, 1), (0, 4)):
        centroids = rng.integers(-spread, spread + 1, (30, 5))
        centroids[7] = centroids[3]
        points = np.vstack([rng.integers(-spread, spread + 1, (500, 5)), centroids])
        simplex = Simplex(centroids[:10], pivots)
        numbers, distances = nearest(points, simplex.apexes(points), centroids, simplex.apexes(centroids))
        every = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (numbers == every.argmin(axis=1)).all()
        assert (distances == every.min(axis=1)).all()


def test_rounds_equal_plain_integer_clustering(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(np.float32(x)) for x in rng.normal(i % 5, 0.3, 3)], "x", 1.5) for i in range(200)]
    vectors += [(200, vectors[0][1], "copy", 0.0), (0, vectors[0][1], "again", 0.0)]
    odd = [(300, None), (301, []), (302, [1.0, 2.0]), (303, [1.0, None, 2.0]), (304, [math.nan, 0.0, 0.0]), (305, [math.inf, 0.0, 0.0])]
    table = spark.createDataFrame(vectors + [(*r, None, None) for r in odd], "vec_id long, embedding array<double>, cluster string, apex double")
    found = clustered(table, clusters=6, rounds=3, dimension=3).collect()

    points = [(i, [math.floor(256 * x) for x in e]) for i, e, *_ in vectors]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))[:6]
    centroids = [p for _, p in first]
    gap = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    for turn in range(4):
        near = [min(range(6), key=lambda k: (gap(p, centroids[k]), k)) for _, p in points]
        if turn < 3:
            groups = [[p for (_, p), n in zip(points, near) if n == k] for k in range(6)]
            centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    expected = sorted((i, n, gap(p, centroids[n]), centroids[n]) for (i, p), n in zip(points, near))
    assert sorted(map(tuple, found)) == expected


def test_few_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    huge = spark.createDataFrame([(1, [1e38, -1e38]), (2, [0.0, 0.0]), (None, [0.0, 0.0])], schema)
    assert {(r["vec_id"], r["distance"]) for r in clustered(huge, dimension=2).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert clustered(huge.where("false"), dimension=2).count() == 0
