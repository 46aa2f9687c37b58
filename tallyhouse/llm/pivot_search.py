"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, so the index is a sorted
sequence of annuli (Jagadish et al., "iDistance", 2005). By the triangle inequality, the gap between
an annulus and the query's own distance to the pivot is a lower bound on the distance to any vector
in the annulus; 2 q.x = |q|^2 + |x|^2 - |q - x|^2 turns that into an upper bound on the score. A
query scans annuli in descending order of upper bound, and prunes those below its k-th best score.

Pruning is effective when the vectors are clustered. If they are spread evenly over many
dimensions, the search approaches a blocked scan of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, floor, transform

from tallyhouse.cluster import materialize
from tallyhouse.llm.sharded_search import (
    TopKCandidates,
    ShardedIndex,
    schedule_best_first,
    runs,
)
from tallyhouse.llm.vectors import (
    SAMPLE_VALUES,
    Vectors,
    filter_finite_vectors,
    k_means,
    to_matrix,
    nearest_centre,
)

MAX_PIVOTS = 1024
RINGS_PER_PIVOT = 8
ANNULUS_ROWS = 256
# Upper bounds are padded by this fraction of the squared norms, well above any rounding error.
ROUNDING_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """The pivot, inner and outer radii, and maximum vector norm of each annulus."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class PivotDistances:
    """The pivots, and the coarse ``rings`` around them used to route queries to shards."""

    pivots: np.ndarray
    rings: Annuli
    cell_sizes: np.ndarray

    score_type: ClassVar = "long"
    segment_schema: ClassVar = pa.schema(
        {
            "pivot": pa.int64(),
            "inner": pa.float64(),
            "outer": pa.float64(),
            "length": pa.float64(),
            "ids": pa.binary(),
            "vectors": pa.binary(),
        }
    )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.pivots.shape[1]

    def ceilings(self, queries: np.ndarray, annuli: Annuli) -> np.ndarray:
        """Return an upper bound on the score for each query (row) and annulus (column)."""
        query_sq_norms = np.linalg.norm(queries, axis=1, keepdims=True) ** 2
        pivot_sq_norms = (self.pivots**2).sum(axis=1)[annuli.pivot]
        pivot_scores = (queries @ self.pivots.T)[:, annuli.pivot]
        distances = np.sqrt(
            (query_sq_norms + pivot_sq_norms - 2 * pivot_scores).clip(0)
        )
        gaps = np.maximum(distances - annuli.outer, annuli.inner - distances).clip(0)
        triangle_bound = (query_sq_norms + annuli.length**2 - gaps**2) / 2
        ball_bound = pivot_scores + np.sqrt(query_sq_norms) * annuli.outer
        tolerance = ROUNDING_TOLERANCE * (
            query_sq_norms + pivot_sq_norms + annuli.length**2
        )
        return np.minimum(triangle_bound, ball_bound) + tolerance

    def segments(self, rows: pa.Table) -> Iterator[dict]:
        """Split the rows into narrow annuli, ordered by pivot and distance."""
        rows = rows.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        vectors = to_matrix(rows["vector"], self.dimensions)
        ids, pivots, distances, norms = (
            rows[name].to_numpy() for name in ("vec_id", "pivot", "distance", "length")
        )
        for run in runs(pivots, ANNULUS_ROWS):
            yield {
                "pivot": pivots[run[0]],
                "inner": distances[run[0]],
                "outer": distances[run[-1]],
                "length": norms[run].max(),
                "ids": ids[run].tobytes(),
                "vectors": vectors[run].tobytes(),
            }

    def home_cells(self, queries: np.ndarray) -> np.ndarray:
        """Return the non-empty ring with the highest upper bound for each query."""
        upper_bounds = self.ceilings(queries, self.rings)
        return np.where(self.cell_sizes > 0, upper_bounds, -np.inf).argmax(axis=1)

    def cells_to_visit(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of the rings whose upper bound is at least each query's score threshold."""
        return self.ceilings(queries, self.rings) >= thresholds[:, None]

    def scan(
        self, segments: list[dict], queries: np.ndarray, top_k: TopKCandidates
    ) -> None:
        """Scan annuli by descending upper bound, pruning those that cannot reach the top k."""
        annuli = Annuli(
            *(np.array([row[name] for row in segments]) for name in Annuli._fields)
        )
        upper_bounds = self.ceilings(queries, annuli)
        for annulus, scheduled in schedule_best_first(upper_bounds):
            active = scheduled[
                upper_bounds[scheduled, annulus] >= top_k.floors[scheduled]
            ]
            if len(active):
                ids = np.frombuffer(segments[annulus]["ids"], np.int64)
                vectors = np.frombuffer(segments[annulus]["vectors"], np.int64)
                is_candidate = top_k.query_ids[active, None] != ids
                scores = _exact_inner_products(
                    queries[active], vectors.reshape(len(ids), -1), is_candidate
                )
                top_k.offer_all(active, ids, scores)


@dataclass(frozen=True)
class ExactIndex:
    """An exact index of ``vec_id`` and ``embedding`` rows, quantised as floor(``scale`` * x).

    Rows with a null id, a null vector, or a null or non-finite component are excluded from both
    candidates and queries; zero vectors are valid as both. Rows are deduplicated by id, keeping
    the greatest vector. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """

    index: ShardedIndex
    scale: float

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        scale: float,
        sample_values: int = SAMPLE_VALUES,
        shard_rows: int | None = None,
    ) -> ExactIndex:
        """Choose pivots from a sample of ``sample_values`` components, and index all rows.

        The sample affects only search speed, never the results.
        """
        vectors = Vectors.store(_quantise(embeddings, scale))
        _, sample = vectors.sample(sample_values)
        pivots = k_means(
            sample, min(MAX_PIVOTS, math.isqrt(vectors.count // RINGS_PER_PIVOT))
        )
        boundaries = _compute_ring_boundaries(sample, pivots)

        @arrow_udf("pivot long, distance double, length double, cell long")
        def compute_key(column: pa.Array) -> pa.Array:
            points = to_matrix(column, pivots.shape[1]).astype(float)
            pivot, distance = _assign_to_pivots(points, pivots)
            cell = pivot * RINGS_PER_PIVOT + (
                distance[:, None] > boundaries[pivot]
            ).sum(axis=1)
            fields = [pivot, distance, np.linalg.norm(points, axis=1), cell]
            return pa.StructArray.from_arrays(
                fields, ["pivot", "distance", "length", "cell"]
            )

        keyed = vectors.rows.withColumn("key", compute_key("vector")).select(
            "vec_id", "vector", "key.*"
        )
        rows = materialize(keyed, "keyed")
        aggregations = [
            count("*"),
            F.min("distance"),
            F.max("distance"),
            F.max("length"),
        ]
        cell_stats = np.zeros((len(aggregations), len(pivots) * RINGS_PER_PIVOT))
        for cell, *stats in rows.groupBy("cell").agg(*aggregations).collect():
            cell_stats[:, cell] = stats
        rings = Annuli(
            np.repeat(np.arange(len(pivots)), RINGS_PER_PIVOT), *cell_stats[1:]
        )
        method = PivotDistances(pivots, rings, cell_stats[0].astype(np.int64))
        return cls(ShardedIndex.store(rows, method, shard_rows), scale)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` inner products.

        A query never matches its own id. All other rows are returned if there are fewer than
        ``k``, and an empty index returns none. Ties go to the smaller ``vec_id``. A score that
        overflows a long fails the job.
        """
        return self.index.search(_quantise(queries, self.scale), k)


def _quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    quantised = transform("vector", lambda component: floor(component * scale))
    return filter_finite_vectors(embeddings).withColumn("vector", quantised)


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using faster doubles when no partial sum can reach 2 ** 53."""
    left = queries.astype(float)
    right = vectors.astype(float)
    float_products = left @ right.T
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**52:
        return float_products.astype(np.int64)
    if (np.abs(float_products[is_candidate]) >= 2**63).any():
        raise OverflowError(
            "An inner product does not fit 64 bits; use a smaller scale"
        )
    return queries @ vectors.T


def _assign_to_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pivot = nearest_centre(points, pivots)
    return pivot, np.linalg.norm(points - pivots[pivot], axis=1)


def _compute_ring_boundaries(sample: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the radii that split each pivot's sample points into rings of equal count."""
    pivot, distance = _assign_to_pivots(sample, pivots)
    boundaries = np.zeros((len(pivots), RINGS_PER_PIVOT - 1))
    quantiles = np.arange(1, RINGS_PER_PIVOT) / RINGS_PER_PIVOT
    for pivot_id in np.unique(pivot):
        boundaries[pivot_id] = np.quantile(distance[pivot == pivot_id], quantiles)
    return boundaries
