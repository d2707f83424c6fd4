"""Clustering of integer vectors around centroids, exact, with most comparisons avoided.

The distances of a vector to a few pivots fix its place as the apex of a
simplex over them.  Distances between two apexes, on the same side and on
opposite sides of the pivots' plane, bound the distance of their vectors from
below and above.  A centroid whose lower bound exceeds another's upper bound
can't be the nearest; only the others are compared, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.lineage import checkpointed

#: Components beyond this are held at it, so that squared distances fit 64 bits.
LIMIT = 1 << 26

#: Share of squared lengths by which bounds may be off through rounding.
SLACK = 1e-5

#: Vectors compared at a time.
BLOCK = 2048


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of two integer arrays, or of all rows to one vector."""
    gaps = points - other
    return np.einsum("ij,ij->i", gaps, gaps)


class Simplex:
    """Pivots placed in as few dimensions as their distances allow."""

    def __init__(self, candidates: np.ndarray, most: int = 8):
        """Choose up to ``most`` pivots, each the farthest from the plane of those before it."""
        self.pivots = candidates[:1]
        self.corners = np.zeros((1, 0))
        while len(self.pivots) < min(most, len(candidates)):
            places = self.apexes(candidates)
            far = int(places[:, -1].argmax())
            if places[far, -1] <= 1e-3 * np.abs(places).max():
                break
            self.pivots = np.vstack([self.pivots, candidates[far]])
            self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), places[far]])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of each vector over the pivots; the last is its height above their plane."""
        squares = np.stack([squared_distances(points, p) for p in self.pivots], axis=1).astype(float)
        corners = self.corners[1:]
        right = (squares[:, :1] - squares[:, 1:] + np.einsum("ij,ij->i", corners, corners)) / 2
        flat = np.linalg.solve(corners, right.T).T if len(corners) else right
        height = np.sqrt(np.maximum(squares[:, 0] - np.einsum("ij,ij->i", flat, flat), 0))
        return np.column_stack([flat, height])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; the smaller number on ties.

    ``apexes`` and ``tops`` are the simplex coordinates of vectors and centroids.
    """
    flat = np.maximum(
        np.einsum("ij,ij->i", apexes[:, :-1], apexes[:, :-1])[:, None]
        + np.einsum("ij,ij->i", tops[:, :-1], tops[:, :-1])
        - 2 * apexes[:, :-1] @ tops[:, :-1].T,
        0,
    )
    heights, peaks = apexes[:, -1:], tops[:, -1]
    slack = SLACK * (np.einsum("ij,ij->i", apexes, apexes)[:, None] + np.einsum("ij,ij->i", tops, tops))
    upper = (flat + (heights + peaks) ** 2 + slack).min(axis=1, keepdims=True)
    row, number = np.nonzero(flat + (heights - peaks) ** 2 - slack <= upper)
    exact = squared_distances(points[row], centroids[number])
    starts = np.searchsorted(row, np.arange(len(points)))
    least = np.minimum.reduceat(exact, starts)
    hits = np.flatnonzero(exact == least[row])
    return number[hits[np.searchsorted(row[hits], np.arange(len(points)))]], least


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, tops: np.ndarray) -> Iterator[tuple]:
    """Blocks of ids and vectors with the numbers of and distances to their nearest centroids."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            points = matrix(part["point"], part.num_rows).astype(np.int64)
            yield part["vec_id"], points, *nearest(points, matrix(part["apex"], part.num_rows), centroids, tops)


def integer_vectors(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the integer parts of ``scale`` times each component.

    Vectors of another length or with NULL or non-finite components are left
    out; repeated rows stay.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return vectors.where(f"size(embedding) = {dimension} AND {finite}").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(f"transform(embedding, x -> cast(floor(greatest(least(double(x) * {scale}d, {LIMIT}d), -{LIMIT}d)) AS int))").alias("point"),
    )


def moved(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: the rounded-down means of the vectors nearest to each."""
    tops = simplex.apexes(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for _, rows, numbers, _ in assigned(batches, centroids, tops):
            counts += np.bincount(numbers, minlength=len(centroids))
            order = np.argsort(numbers, kind="stable")
            present, starts = np.unique(numbers[order], return_index=True)
            sums[present] += np.add.reduceat(rows[order], starts, axis=0)
        for i in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({"cluster": pa.array([i], pa.int32()), "totals": pa.array([[counts[i], *sums[i]]], pa.list_(pa.int64()))})

    totals = (
        points.mapInArrow(add, "cluster int, totals array<long>")
        .select("cluster", F.posexplode("totals"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col").alias("total"))
        .toPandas()
        .pivot(index="cluster", columns="pos", values="total")
    )
    centroids = centroids.copy()
    for cluster, row in zip(totals.index, totals.to_numpy()):
        centroids[cluster] = row[1:] // row[0]
    return centroids


def clustered(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimension: int = 64, scale: int = 256, pivots: int = 8
) -> DataFrame:
    """Each usable vector's ``cluster``, squared ``distance`` to its centroid and that ``centroid``.

    ``vectors`` holds ``vec_id`` and ``embedding``; see ``integer_vectors`` for
    the rows that are kept.  The first centroids are the vectors whose ids,
    written after ``seed`` and a colon, have the smallest SHA-256; a row
    without an id is never one.  Fewer vectors make fewer clusters.  Equal
    vectors fall into one cluster.  An empty table gives no rows, and other
    columns are ignored.  The driver holds the centroids only.
    """
    points = integer_vectors(vectors, dimension, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id IS NOT NULL").orderBy(digest, "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], dtype=np.int64).reshape(len(first), dimension)
    result = "vec_id long, cluster int, distance long"
    if not first:
        return vectors.sparkSession.createDataFrame([], f"{result}, centroid array<long>")
    simplex = Simplex(centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(matrix(batch["point"], batch.num_rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], ["vec_id", "point", "apex"])

    placed = checkpointed(points.mapInArrow(place, "vec_id long, point array<int>, apex array<double>"))
    for _ in range(rounds):
        centroids = moved(placed, centroids, simplex)
    tops = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in assigned(batches, centroids, tops):
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"])

    found = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return placed.mapInArrow(assign, result).join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster every embedding of a corpus.

    Each row carries the summed distances of its cluster and of all clusters,
    NULL if they exceed 64 bits, and a digest of its centroid.
    """
    rows = clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = checkpointed(rows.select("vec_id", "cluster", "distance", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")))
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    parts = [r["cluster_inertia"] for r in sums]
    whole = None if None in parts or sum(parts) >= 1 << 63 else sum(parts)
    inertia = spark.createDataFrame([(*r, whole) for r in sums], "cluster int, cluster_inertia long, inertia long")
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
