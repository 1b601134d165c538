"""Exact integer k-means that rules centroids out by stored pivot distances.

Every vector's distances to a few fixed pivots, the starting centroids, are
stored once.  By the triangle inequality the difference between a vector's and
a centroid's distance to the same pivot is a lower bound of the distance
between the two.  A round therefore starts from the centroid with the smallest
bound and computes exact distances only for those whose bound does not rule
them out.  Vectors and centroids are whole numbers, so equal distances are
truly equal and the result depends neither on the order nor on the layout of
the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize, table_path

# Squared distances of 64 components of this size still fit 64 bits.
LARGEST = 1 << 27


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, ties to the smaller one, and the squared distance to it.

    ``to_pivots`` holds the vectors' squared distances to the pivots.
    """
    near = np.sqrt(to_pivots)
    least = np.zeros((len(vectors), len(centroids)))
    for number, centroid in enumerate(centroids):
        centroid_to_pivots = np.sqrt(squared_distances(pivots, centroid))
        least[:, number] = np.abs(near - centroid_to_pivots).max(axis=1)
    chosen = least.argmin(axis=1)
    apart = vectors - centroids[chosen]
    best = np.einsum("ij,ij->i", apart, apart)
    for number, centroid in enumerate(centroids):
        # The bounds are rounded, so a centroid is ruled out only if it is clearly too far away.
        open_rows = np.flatnonzero((least[:, number] * (1 - 1e-9) - 1e-9 <= np.sqrt(best)) & (chosen != number))
        exact = squared_distances(vectors[open_rows], centroid)
        closer = (exact < best[open_rows]) | ((exact == best[open_rows]) & (number < chosen[open_rows]))
        chosen[open_rows[closer]] = number
        best[open_rows[closer]] = exact[closer]
    return chosen, best


def _usable(vectors: DataFrame, key: str, vector: str, width: int) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) == width) & finite).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))


def _whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    scaled = np.floor(scale * _matrix(column, width))
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components times {scale} must lie within {LARGEST}")
    return scaled.astype(np.int64)


def _rows_of(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's key, ``cluster`` and squared ``distance``, and the final centroids.

    Components become floor(scale * x).  Vectors of another width and vectors
    with a null or non-finite component are left out; repeated rows count
    each time.  The vectors whose keys have the smallest SHA-256 start as
    centroids (null keys last); with fewer vectors there are fewer centroids.
    A centroid moves to the rounded-down mean of its vectors and stays if it
    has none.  Components beyond 2^27 after scaling raise an error.
    """
    usable = _usable(vectors, key, vector, width)
    digest = F.sha2(F.concat(F.lit("1:"), F.col("key").cast("string")), 256)
    first = usable.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return usable.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, width), np.int64)
    pivots = np.floor(scale * np.array([row["vector"] for row in first])).astype(np.int64)

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("vector"), width, scale)
            apart = np.stack([squared_distances(whole, p) for p in pivots], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), _rows_of(whole), _rows_of(apart)], ["key", "vector", "to_pivots"])

    key_type = usable.schema["key"].dataType.simpleString()
    stored = materialize(usable.mapInArrow(with_pivots, f"key {key_type}, vector array<bigint>, to_pivots array<bigint>"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("vector"), width)
        return whole, *nearest(whole, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    centroids = pivots
    for _ in range(rounds):
        centroids = _moved(stored, centroids, assigned)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, chosen, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    found = materialize(stored.mapInArrow(final, f"key {key_type}, cluster int, distance bigint"))
    return found.withColumnRenamed("key", key), centroids


def _moved(stored: DataFrame, centroids: np.ndarray, assigned) -> np.ndarray:
    """The centroids after one round: sums per task, added up exactly per cluster and component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, chosen, _ = assigned(batch, centroids)
            numbers = np.unique(chosen)
            totals = np.stack([whole[chosen == n].sum(axis=0) for n in numbers]) if len(numbers) else np.zeros_like(whole)
            counts = np.bincount(chosen, minlength=len(centroids))[numbers]
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(counts), _rows_of(totals)], ["cluster", "n", "totals"])

    partial = stored.mapInArrow(sums, "cluster int, n bigint, totals array<bigint>")
    parts = partial.select("cluster", "n", F.posexplode("totals").alias("place", "total"))
    # One row per centroid and component, however many vectors there are.
    added = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for row in added.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with how tight its cluster and the whole clustering are."""
    found, centroids = cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    # One row per centroid, however many vectors there are.
    tightness = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    rows = [
        (n, tightness.get(n), sum(tightness.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for n, c in enumerate(centroids.tolist())
    ]
    per_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
