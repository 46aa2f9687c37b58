"""Vector tables, and the k-means centroids that both search indexes fit on a sample of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, xxhash64

from tallyhouse.cluster import materialize
from tallyhouse.llm import ragged
from tallyhouse.llm.sampling import hash_sample

SAMPLE_VALUES = 2**21
LLOYD_STEPS, ROWS_AT_ONCE = 12, 1024


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and its ``embedding``, cast to double precision, as ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are
    deduplicated by keeping the greatest vector. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        embeddings.where(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )


@dataclass(frozen=True)
class Vectors:
    """Materialized ``rows`` of ``vec_id`` and ``vector``, with row count and maximum dimension."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def store(cls, df: DataFrame) -> Vectors:
        """Materialize ``df`` and compute its row count and maximum vector dimension."""
        materialized = materialize(df, "vectors")
        count, max_dimensions = materialized.agg(
            F.count("*"), F.max(size("vector"))
        ).first()
        return cls(materialized, count, max_dimensions or 1)

    def sample(self, max_values: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and the matrix of a sample with at most ``max_values`` components."""
        sampled = hash_sample(
            self.rows, max(1, max_values // self.dimensions), "vec_id"
        )
        table = sampled.withColumn("draw", xxhash64("vec_id")).toArrow().sort_by("draw")
        return table["vec_id"].to_numpy(), to_matrix(
            table["vector"], self.dimensions
        ).astype(float)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dimensions``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (sizes == dimensions).all():
        return values.reshape(len(sizes), dimensions)
    matrix = np.zeros((len(sizes), dimensions), values.dtype)
    columns = ragged.positions_in_row(sizes)
    in_bounds = columns < dimensions
    matrix[ragged.row_indices(sizes)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the centroid nearest to each point."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // ROWS_AT_ONCE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def k_means(
    points: np.ndarray, max_clusters: int, spherical: bool = False
) -> np.ndarray:
    """Fit at least one and at most ``max_clusters`` centroids. Points must be in random order."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    _, first_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(first_indices)[: max(1, max_clusters)]]
    for _ in range(LLOYD_STEPS):
        assignments = nearest_centre(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in points.T]
        )[sizes > 0]
        centroids = l2_normalize(sums) if spherical else sums / sizes[sizes > 0, None]
    return centroids
