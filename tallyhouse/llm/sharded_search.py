"""Top-k search by inner product over an index that is stored in shards of bounded size.

An ``IndexMethod`` partitions vectors into cells and scans them. The cells are concatenated and
split into shards, so adjacent cells share a shard and a large cell spans many. A query first
searches its primary shard, which belongs to its best cell. The k-th score found there becomes its
score threshold, which lets the method prune other shards and most of the work in those it probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.cluster import materialize, shuffle_tasks
from tallyhouse.functions.literals import number_array
from tallyhouse.llm import ragged
from tallyhouse.llm.vectors import ROWS_AT_ONCE, to_matrix
from tallyhouse.operators.skew import lookup_join

# Limits on the number of vector components per shard, and in the queries handled by one task.
MIN_SHARD_VALUES = 2**15
MAX_SHARD_VALUES = 2**22
QUERY_VALUES = 2**19

# Sentinel score of an unfilled top-k slot, by score type.
EMPTY_SLOT_SCORES = {"double": -np.inf, "long": -(2**63) + 1}


class TopKCandidates:
    """The running top ``k`` candidates of each query. Ties are broken by the smaller id."""

    def __init__(
        self, query_ids: np.ndarray, thresholds: np.ndarray, k: int, empty_score: float
    ) -> None:
        self.query_ids = query_ids
        self.floors = thresholds.copy()
        self.k = k
        self.vacant = empty_score
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), empty_score)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge one candidate per entry of ``query_indices`` and raise the score thresholds."""
        is_eligible = (scores >= self.floors[query_indices]) & (
            ids != self.query_ids[query_indices]
        )
        updated, new_counts = np.unique(query_indices[is_eligible], return_counts=True)
        if not len(updated):
            return
        query_indices = np.concatenate(
            [query_indices[is_eligible], np.repeat(updated, self.k)]
        )
        ids = np.concatenate([ids[is_eligible], self.ids[updated].ravel()])
        scores = np.concatenate([scores[is_eligible], self.scores[updated].ravel()])
        group_starts = ragged.sizes_to_offsets(new_counts + self.k)[:-1, None]
        top_k = np.lexsort((ids, -scores, query_indices))[
            group_starts + np.arange(self.k)
        ]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )

    def offer_all(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a matrix of ``scores`` with one row per query and one column per candidate."""
        rows, columns = np.nonzero(scores >= self.floors[query_indices, None])
        self.offer(query_indices[rows], ids[columns], scores[rows, columns])

    def found(self) -> pa.RecordBatch:
        """Return ``query_id``, ``vec_id`` and ``score`` for every filled slot."""
        is_filled = self.scores != self.vacant
        query_ids = np.repeat(self.query_ids, is_filled.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_filled],
                "score": self.scores[is_filled],
            }
        )


class IndexMethod(Protocol):
    """An index method. It is sent to every task, so its size must not grow with the row count."""

    dimensions: int
    score_type: str
    segment_schema: pa.Schema
    cell_sizes: np.ndarray

    def segments(self, rows: pa.Table) -> Iterator[dict]:
        """Build the scannable segments for one shard's rows."""

    def home_cells(self, queries: np.ndarray) -> np.ndarray:
        """Return the best non-empty cell for each query."""

    def cells_to_visit(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a boolean mask of the cells that each query must probe."""

    def scan(
        self, segments: list[dict], queries: np.ndarray, top_k: TopKCandidates
    ) -> None:
        """Scan one shard's segments and merge their candidates into ``top_k``."""


@dataclass(frozen=True)
class ShardLayout:
    """Maps cells to shards: cell ``i`` begins at slot ``starts[i]``; a shard has ``size`` slots."""

    starts: np.ndarray
    size: int

    def of_row(self) -> Column:
        """Return each row's shard by hashing its ``vec_id`` to a slot within its ``cell``."""
        starts = number_array(self.starts.tolist())
        cell = col("cell").cast("int")
        slot = starts[cell] + pmod(xxhash64("vec_id"), starts[cell + 1] - starts[cell])
        return floor(slot / self.size)

    def homes(self, cells: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """Return each query's primary shard, spreading a large cell's queries over its shards."""
        hashes = query_ids.astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(8)
        offsets_in_cell = hashes.astype(np.int64) % np.diff(self.starts)[cells]
        return (self.starts[cells] + offsets_in_cell) // self.size

    def visitors(self, probe_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard with a mask of the queries that probe any of its cells."""
        for shard, first_slot in enumerate(range(0, self.starts[-1], self.size)):
            low, high = np.searchsorted(
                self.starts, [first_slot, first_slot + self.size - 1], "right"
            )
            yield shard, probe_mask[:, low - 1 : high].any(axis=1)


@dataclass(frozen=True)
class ShardedIndex:
    """A vector index stored as materialized ``segments``, keyed by ``shard``."""

    method: IndexMethod
    shards: ShardLayout
    segments: DataFrame

    @classmethod
    def store(
        cls, rows: DataFrame, method: IndexMethod, shard_rows: int | None
    ) -> ShardedIndex:
        """Index ``rows`` of ``vec_id``, ``vector`` and ``cell``, by default one shard per task."""
        starts = ragged.sizes_to_offsets(method.cell_sizes)
        values_per_task = (
            int(starts[-1]) * method.dimensions // shuffle_tasks(rows.sparkSession)
        )
        values_per_shard = min(max(values_per_task, MIN_SHARD_VALUES), MAX_SHARD_VALUES)
        layout = ShardLayout(
            starts, shard_rows or max(1, values_per_shard // method.dimensions)
        )
        schema = method.segment_schema.append(pa.field("shard", pa.int64()))

        def build_segments(shard: pa.Table) -> pa.Table:
            segments = [
                {**row, "shard": shard["shard"][0]} for row in method.segments(shard)
            ]
            return pa.Table.from_pylist(segments, schema)

        by_shard = rows.withColumn("shard", layout.of_row()).groupBy("shard")
        segments = by_shard.applyInArrow(build_segments, from_arrow_schema(schema))
        return cls(method, layout, materialize(segments, "index"))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the top ``k`` matches for each query row of ``vec_id`` and ``vector``.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        empty_score = lit(EMPTY_SLOT_SCORES[self.method.score_type])
        queries = queries.select(col("vec_id").alias("query_id"), "vector")
        has_candidates = lit(bool(self.shards.starts[-1]))
        primary_probes = self._route(
            queries.where(has_candidates).withColumn("floor", empty_score),
            _route_to_primary_shard,
        )
        primary_results = materialize(self._visit(primary_probes, k), "found")
        kth_score = when(count("*") == k, F.min("score")).alias("kth_score")
        thresholds = primary_results.groupBy("query_id").agg(kth_score)
        with_thresholds = primary_probes.join(thresholds, "query_id", "left").select(
            "query_id",
            "vector",
            coalesce("kth_score", empty_score).alias("floor"),
            "shard",
        )
        secondary_probes = self._route(
            with_thresholds, partial(_route_to_secondary_shards, k)
        )
        return rank_top_k(primary_results.union(self._visit(secondary_probes, k)), k)

    def _route(self, queries: DataFrame, route_fn) -> DataFrame:
        method = self.method
        layout = self.shards
        score_type = self.method.score_type

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROWS_AT_ONCE):
                    yield from route_fn(
                        method, layout, batch.slice(start, ROWS_AT_ONCE)
                    )

        schema = (
            f"query_id long, vector array<{score_type}>, floor {score_type}, shard long"
        )
        return materialize(queries.mapInArrow(route_batches, schema), "visits")

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Scan each shard for its queries, salting and replicating hot shards across tasks."""
        method = self.method
        queries_per_task = max(1, QUERY_VALUES // self.method.dimensions)
        num_replicas = ceil(count("*") / queries_per_task).alias("copies")
        replica_counts = materialize(
            probes.groupBy("shard").agg(num_replicas), "copies"
        )
        salt = pmod(xxhash64("query_id"), "copies").alias("copy")
        all_salts = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
        salted_probes = lookup_join(probes, replica_counts, ["shard"], "inner").select(
            *probes.columns, salt
        )
        replicated_segments = self.segments.join(replica_counts, "shard").select(
            *self.segments.columns, all_salts
        )
        return (
            replicated_segments.groupBy("shard", "copy")
            .cogroup(salted_probes.groupBy("shard", "copy"))
            .applyInArrow(
                lambda shard, queries: _scan(method, k, shard, queries),
                f"query_id long, vec_id long, score {method.score_type}",
            )
        )


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` rows with a ``rank``. Each task shuffles only its top rows."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def schedule_best_first(priorities: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair segments (columns) with queries (rows) in growing rounds, highest priority first.

    Pairs with a priority of negative infinity are skipped.
    """
    ranks = np.argsort(np.argsort(-priorities, axis=1, kind="stable"), axis=1)
    start = 0
    while start < priorities.shape[1]:
        stop = 8 * start + 1
        in_round = (ranks >= start) & (ranks < stop) & (priorities > -np.inf)
        for segment in np.flatnonzero(in_round.any(axis=0)):
            yield segment, np.flatnonzero(in_round[:, segment])
        start = stop


def runs(keys: np.ndarray, max_rows: int) -> Iterator[np.ndarray]:
    """Yield the indices of each run in sorted ``keys``, in even parts of at most ``max_rows``."""
    for run in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
        yield from np.array_split(run, -(-len(run) // max_rows))


def _route_to_primary_shard(
    method: IndexMethod, layout: ShardLayout, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    cells = method.home_cells(to_matrix(queries["vector"], method.dimensions))
    primary_shards = layout.homes(cells, queries["query_id"].to_numpy())
    yield queries.append_column("shard", pa.array(primary_shards))


def _route_to_secondary_shards(
    k: int, method: IndexMethod, layout: ShardLayout, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    vectors = to_matrix(queries["vector"], method.dimensions)
    primary_shards = queries["shard"].to_numpy()
    probe_mask = method.cells_to_visit(vectors, queries["floor"].to_numpy(), k)
    for shard, should_probe in layout.visitors(probe_mask & (method.cell_sizes > 0)):
        if len(routed := queries.filter(should_probe & (primary_shards != shard))):
            yield routed.set_column(3, "shard", pa.array(np.full(len(routed), shard)))


def _scan(method: IndexMethod, k: int, shard: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's top ``k`` in one shard, or no results if no row hashed to the shard."""
    query_ids, thresholds = (queries[name].to_numpy() for name in ("query_id", "floor"))
    top_k = TopKCandidates(
        query_ids, thresholds, k, EMPTY_SLOT_SCORES[method.score_type]
    )
    if len(shard):
        method.scan(
            shard.to_pylist(), to_matrix(queries["vector"], method.dimensions), top_k
        )
    return pa.table(top_k.found())
