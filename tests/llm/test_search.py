"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm import sharded_search
from tallyhouse.llm.adaptive_scan import ApproximateIndex
from tallyhouse.llm.pivot_search import ExactIndex
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_tuples

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [1.0]),
]


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )


def make_clustered_vectors(count: int, dimensions: int, spread: float) -> np.ndarray:
    """Generate vectors of varying norm around 12 centroids. Every third vector duplicates the first."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    vectors = centroids + spread * rng.normal(size=centroids.shape)
    vectors *= rng.uniform(0.9, 1.1, (count, 1))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


def compute_exact_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize("shard_rows, scale", [(None, 256), (90, 2), (300, 2**27)])
def test_exact_search_matches_brute_force(spark, monkeypatch, shard_rows, scale):
    monkeypatch.setattr(sharded_search, "QUERY_VALUES", 8 * 25)
    vectors = make_clustered_vectors(900, 8, 0.3)
    vectors[10] = 0
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, [*rows, *rows[:20], *INVALID_EMBEDDINGS])
    index = ExactIndex.build(df, scale, sample_values=2000, shard_rows=shard_rows)
    result_df = index.search(df.where("vec_id % 10 = 0 OR vec_id < 0"), k=5)
    quantized = np.floor(vectors * scale).astype(np.int64)
    assert sorted(collect_tuples(result_df)) == compute_exact_top_k(
        quantized, range(0, 900, 10), 5
    )


def test_overflow_raises_only_for_required_scores(spark):
    df = make_embeddings_df(spark, [(1, [2.0**40]), (2, [3.0]), (3, [-(2.0**40)])])
    query_df = df.where("vec_id = 1")
    index = ExactIndex.build(df.where("vec_id < 3"), 1)
    assert collect_tuples(index.search(query_df, k=5)) == [(1, 1, 2, 3 * 2**40)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        index.search(df.where("vec_id = 3"), k=5)


def test_score_upper_bounds_prune_most_clustered_vectors(spark):
    vectors = make_clustered_vectors(3000, 8, 0.1)
    method = ExactIndex.build(
        make_embeddings_df(spark, enumerate(vectors.tolist())), 256
    ).index.method
    quantized = np.floor(vectors * 256)
    score_thresholds = np.sort(quantized[1:200:3] @ quantized.T)[:, -6]
    scanned_counts = (
        method.cells_to_visit(quantized[1:200:3], score_thresholds, 5)
        @ method.cell_sizes
    )
    assert scanned_counts.mean() < 0.3 * len(vectors)


@pytest.mark.parametrize("spread, shard_rows", [(0.5, None), (100.0, 700)])
def test_approximate_search_has_high_recall_and_exact_scores(spark, spread, shard_rows):
    vectors = make_clustered_vectors(3000, 64, spread)
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(
        spark, [*rows, *rows[:20], *INVALID_EMBEDDINGS, (-5, [0.0] * 64)]
    )
    index = ApproximateIndex.build(
        df, k=10, sample_values=64 * 1200, shard_rows=shard_rows
    )
    actual = sorted(
        collect_tuples(index.search(df.where("vec_id % 20 = 0 OR vec_id < 0"), k=10))
    )
    expected = compute_exact_top_k(vectors, range(0, 3000, 20), 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert index.index.method.probes < len(index.index.method.centroids)


def test_partial_distances_prune_far_candidates_and_keep_near_ones(spark):
    df = make_embeddings_df(
        spark, enumerate(make_clustered_vectors(20, 64, 1).tolist())
    )
    method = ApproximateIndex.build(df, k=1).index.method
    offsets = np.random.default_rng(0).normal(size=(65, 5000))
    offsets = (offsets / np.linalg.norm(offsets, axis=0)).astype(np.float32)
    origin = np.zeros((1, 65), np.float32)
    radius = np.ones(1)
    assert len(method.survivors(origin, offsets, radius)[0]) > 0.99 * 5000
    # With their second half zeroed these lie within the radius, so only early pruning rejects them.
    truncated = np.vstack(
        [offsets[:32] / np.linalg.norm(offsets[:32], axis=0), np.zeros((33, 5000))]
    )
    assert (
        len(method.survivors(origin, 0.95 * truncated.astype(np.float32), radius)[0])
        == 0
    )


@pytest.mark.parametrize("build", [ExactIndex.build, ApproximateIndex.build])
def test_small_index_returns_all_neighbours_and_pads_short_vectors(spark, build):
    df = make_embeddings_df(
        spark, [(1, [2.0]), (2, [-1.0, 5.0]), (3, [-1.0, 4.0, 1.0])]
    )
    result_df = build(df, 1).search(df.where("vec_id = 1"), k=5)
    assert sorted(collect_tuples(result_df)) == [(1, 1, 2, -2), (1, 2, 3, -2)]


@pytest.mark.parametrize("build", [ExactIndex.build, ApproximateIndex.build])
@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_rows_when_index_has_no_other_vectors(spark, build, rows):
    index = build(make_embeddings_df(spark, rows), 1)
    assert (
        collect_tuples(index.search(make_embeddings_df(spark, [(1, [1.0, 2.0])]), k=3))
        == []
    )
