"""Approximate maximum inner product search over inverted lists (IVF), scanned in column blocks.

Vectors are clustered into lists by direction, and a query probes its nearest lists. An extra
component gives a list's vectors the same norm, which reduces maximum inner product search to
nearest neighbour search. After a random rotation, the fraction of a squared distance that falls in
the first d of D dimensions follows Beta(d / 2, (D - d) / 2). So after each block of columns, a
candidate is pruned if its partial distance rejects the hypothesis that it is as near as the
current k-th best (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations", 2023). The rest are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, exists

from tallyhouse.cluster import materialize
from tallyhouse.llm.sharded_search import (
    TopKCandidates,
    ShardedIndex,
    schedule_best_first,
    rank_top_k,
    runs,
)
from tallyhouse.llm.vectors import (
    ROWS_AT_ONCE,
    SAMPLE_VALUES,
    Vectors,
    l2_normalize,
    filter_finite_vectors,
    k_means,
    to_matrix,
    nearest_centre,
)

TARGET_RECALL, SIGNIFICANCE = 0.96, 0.002
PILOT_QUERIES, SAMPLE_ROWS_PER_LIST = 256, 8
BLOCK_COLUMNS = 16
SEGMENT_ROWS = 512
VALUES_AT_ONCE = 2**21
# While more than this fraction of pairs remain, a dense matrix product is faster than indexing.
DENSE_SHARE = 0.05
# Allows for single-precision rounding error in squared distances, which are at most 4.
ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class AdaptiveScan:
    """Scan parameters: list centroids and sizes, the rotation, and per-block pruning bounds."""

    centroids: np.ndarray
    cell_sizes: np.ndarray
    probes: int
    rotation: np.ndarray
    shares: np.ndarray

    score_type: ClassVar = "double"
    segment_schema: ClassVar = pa.schema(
        {
            "cell": pa.int64(),
            "length": pa.float64(),
            "ids": pa.binary(),
            "columns": pa.binary(),
            "vectors": pa.binary(),
        }
    )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the original vectors."""
        return self.centroids.shape[1]

    def segments(self, rows: pa.Table) -> Iterator[dict]:
        """Split each list into segments of similar-norm vectors, rotated and stored by column."""
        vectors = to_matrix(rows["vector"], self.dimensions)
        ids = rows["vec_id"].to_numpy()
        cells = rows["cell"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms, cells))
        for run in runs(cells[order], SEGMENT_ROWS):
            indices = order[run]
            max_norm = norms[indices[0]]
            extra_component = np.sqrt(1 - (norms[indices] / max_norm) ** 2)
            augmented = np.column_stack([vectors[indices] / max_norm, extra_component])
            yield {
                "cell": cells[indices[0]],
                "length": max_norm,
                "ids": ids[indices].tobytes(),
                "columns": (augmented @ self.rotation).T.astype(np.float32).tobytes(),
                "vectors": vectors[indices].tobytes(),
            }

    def home_cells(self, queries: np.ndarray) -> np.ndarray:
        """Return the nearest list for each query."""
        return _probe_order(queries, self.centroids, self.cell_sizes)[:, 0]

    def cells_to_visit(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of the nearest ``probes`` lists, extended to cover more than ``k`` rows."""
        order = _probe_order(queries, self.centroids, self.cell_sizes)
        rows_before = self.cell_sizes[order].cumsum(axis=1) - self.cell_sizes[order]
        is_probed = (np.arange(order.shape[1]) < self.probes) | (rows_before <= k)
        return np.take_along_axis(is_probed, np.argsort(order, axis=1), axis=1)

    def scan(
        self, segments: list[dict], queries: np.ndarray, top_k: TopKCandidates
    ) -> None:
        """Scan each query's probed lists, nearest first, and score the unpruned candidates."""
        segments = sorted(
            segments, key=lambda seg: (seg["cell"], -seg["length"], seg["ids"])
        )
        cells = [segment["cell"] for segment in segments]
        is_probed = self.cells_to_visit(queries, top_k.floors, top_k.k)[:, cells]
        centroid_scores = np.where(
            is_probed, queries @ self.centroids[cells].T, -np.inf
        )
        rotated = (l2_normalize(queries) @ self.rotation[:-1]).astype(np.float32)
        norms = np.linalg.norm(queries, axis=1)
        for segment_index, query_indices in schedule_best_first(centroid_scores):
            segment = segments[segment_index]
            ids = np.frombuffer(segment["ids"], np.int64)
            columns = np.frombuffer(segment["columns"], np.float32).reshape(
                -1, len(ids)
            )
            vectors = np.frombuffer(segment["vectors"]).reshape(len(ids), -1)
            squared_radii = 2 - 2 * top_k.floors[query_indices] / (
                norms[query_indices] * segment["length"]
            )
            pairs = np.stack(
                self.survivors(rotated[query_indices], columns, squared_radii)
            )
            num_tiles = pairs.shape[1] * self.dimensions // VALUES_AT_ONCE + 1
            for rows, candidates in np.array_split(pairs, num_tiles, axis=1):
                # Sum from left to right so that identical vectors get identical scores.
                products = queries[query_indices[rows]] * vectors[candidates]
                top_k.offer(
                    query_indices[rows], ids[candidates], products.cumsum(axis=1)[:, -1]
                )

    def survivors(
        self, queries: np.ndarray, columns: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs that may be within the query's radius."""
        thresholds = (
            (np.outer(self.shares, squared_radii) + ROUNDING_TOLERANCE)
            .clip(-1, 5)
            .astype(np.float32)
        )
        blocks = zip(_split_dimensions(len(columns)), thresholds)
        distances = np.zeros((len(queries), columns.shape[1]), np.float32)
        is_active = np.ones(distances.shape, bool)
        for block, threshold in blocks:
            left, right = queries[:, block], columns[block]
            distances += (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=0)
                - 2 * left @ right
            )
            is_active &= distances <= threshold[:, None]
            if np.count_nonzero(is_active) <= DENSE_SHARE * is_active.size:
                break
        rows, candidates = np.nonzero(is_active)
        distances = distances[rows, candidates]
        for block, threshold in blocks:
            distances += (
                (queries[rows, block] - columns[block, candidates].T) ** 2
            ).sum(axis=1)
            is_active = distances <= threshold[rows]
            rows = rows[is_active]
            candidates = candidates[is_active]
            distances = distances[is_active]
        return rows, candidates


@dataclass(frozen=True)
class ApproximateIndex:
    """An IVF index over all valid rows of ``vec_id`` and ``embedding``.

    Rows with a null id, and vectors that are null, zero, or have a null or non-finite component,
    are excluded from both candidates and queries. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """

    index: ShardedIndex

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_values: int = SAMPLE_VALUES,
        shard_rows: int | None = None,
    ) -> ApproximateIndex:
        """Fit centroids on a sample of ``sample_values`` components, and index all rows.

        To tune the probe count, up to ``PILOT_QUERIES`` rows are searched by brute force over all
        rows, and enough lists are probed to reach ``target_recall`` on their ``k`` neighbours.
        """
        vectors = Vectors.store(_filter_valid_vectors(embeddings))
        ids, sample = vectors.sample(sample_values)
        # Hold the pilot queries out of centroid training to avoid overestimating recall.
        num_pilots = min(PILOT_QUERIES, len(sample) // 4)
        num_lists = min(math.isqrt(vectors.count), len(sample) // SAMPLE_ROWS_PER_LIST)
        centroids = k_means(
            l2_normalize(sample[num_pilots:]), num_lists, spherical=True
        )

        @arrow_udf("long")
        def find_nearest_list(column: pa.Array) -> pa.Array:
            points = l2_normalize(to_matrix(column, centroids.shape[1]))
            return pa.array(nearest_centre(points, centroids))

        rows = materialize(
            vectors.rows.withColumn("cell", find_nearest_list("vector")), "lists"
        )
        sizes = np.zeros(len(centroids), np.int64)
        for cell, size in rows.groupBy("cell").count().collect():
            sizes[cell] = size
        probe_ranks = _get_neighbour_probe_ranks(
            rows, ids[:num_pilots], sample[:num_pilots], k, centroids, sizes
        )
        num_probes = 1 + int(
            np.quantile(probe_ranks or [len(sizes)], target_recall, method="higher")
        )
        num_dims = vectors.dimensions + 1
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((num_dims, num_dims))
        )
        share_bounds = np.array(
            [
                _distance_share_upper_bound(block.stop, num_dims)
                for block in _split_dimensions(num_dims)
            ]
        )
        method = AdaptiveScan(centroids, sizes, num_probes, rotation, share_bounds)
        return cls(ShardedIndex.store(rows, method, shard_rows))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` matches.

        A query never matches its own id. It returns all other rows if there are fewer than ``k``,
        and no rows if the index is empty. Ties are broken by ascending ``vec_id``.
        """
        return self.index.search(_filter_valid_vectors(queries), k)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_nonzero = exists("embedding", lambda component: component != 0)
    return filter_finite_vectors(embeddings.where(is_nonzero))


def _split_dimensions(num_dims: int) -> list[slice]:
    bounds = (
        np.linspace(0, num_dims, max(1, num_dims // BLOCK_COLUMNS) + 1)
        .round()
        .astype(int)
    )
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def _distance_share_upper_bound(scanned_dims: int, num_dims: int) -> float:
    """Return the ``1 - SIGNIFICANCE`` quantile of the squared distance share scanned so far."""
    if scanned_dims == num_dims:
        return 1.0
    shares = np.linspace(0, 1, 20_001)[1:-1]
    log_density = (scanned_dims / 2 - 1) * np.log(shares) + (
        (num_dims - scanned_dims) / 2 - 1
    ) * np.log1p(-shares)
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return float(
        shares[
            np.searchsorted(cumulative_mass, (1 - SIGNIFICANCE) * cumulative_mass[-1])
        ]
    )


def _probe_order(
    queries: np.ndarray, centroids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sort the lists from nearest to farthest for each query, with empty lists last."""
    return np.argsort(np.where(sizes > 0, -queries @ centroids.T, np.inf), axis=1)


def _get_neighbour_probe_ranks(
    rows: DataFrame,
    ids: np.ndarray,
    pilot_queries: np.ndarray,
    k: int,
    centroids: np.ndarray,
    sizes: np.ndarray,
) -> list[int]:
    """For each true neighbour of each pilot query, return the zero-based probe rank of its list."""
    candidates = rows.mapInArrow(
        partial(_brute_force_search, ids, pilot_queries, k),
        "query_id long, vec_id long, score double",
    )
    # Small enough to broadcast: at most k rows per pilot query.
    neighbours = rows.join(broadcast(rank_top_k(candidates, k)), "vec_id").select(
        "query_id", "cell"
    )
    probe_ranks = dict(
        zip(ids, np.argsort(_probe_order(pilot_queries, centroids, sizes), axis=1))
    )
    return [probe_ranks[query_id][cell] for query_id, cell in neighbours.collect()]


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_k = TopKCandidates(ids, np.full(len(ids), -np.inf), k, -np.inf)
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            tile = batch.slice(start, ROWS_AT_ONCE)
            scores = queries @ to_matrix(tile["vector"], queries.shape[1]).T
            top_k.offer_all(np.arange(len(ids)), tile["vec_id"].to_numpy(), scores)
    yield top_k.found()
