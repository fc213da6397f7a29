"""Tests for collision-counting nearest neighbour search against brute force."""

import numpy as np
import pytest

from caremart.llm import queries
from caremart.llm.vector_search import (
    CollisionCountingConfig,
    ProjectionIndex,
    find_nearest_neighbours,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_dataframe, read_rows, with_conflicting_columns


def recall(results: list[tuple], vectors: dict[int, list[float]], k: int) -> float:
    """Return recall@k, asserting that each query has k neighbours in rank order with exact scores."""
    keys = np.array(sorted(vectors))
    matrix = np.array([vectors[key] for key in sorted(vectors)], np.float64)
    hits = []
    for query_id in {row[0] for row in results}:
        scores = dict(
            zip(
                keys.tolist(),
                (matrix * vectors[query_id]).sum(axis=1).round(12),
                strict=True,
            )
        )
        del scores[query_id]
        _, ranks, neighbour_ids, actual_scores = zip(
            *sorted(row for row in results if row[0] == query_id), strict=True
        )
        ranked_ids = sorted(scores, key=lambda key: -scores[key])
        assert ranks == tuple(range(1, k + 1)) and list(neighbour_ids) == [
            key for key in ranked_ids if key in neighbour_ids
        ]
        assert actual_scores == pytest.approx(
            [scores[key] for key in neighbour_ids], abs=1e-11
        )
        hits += [key in neighbour_ids for key in ranked_ids[:k]]
    return np.mean(hits)


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_index_search_has_high_recall(spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5000, 48))
    vectors *= rng.lognormal(0, spread_of_lengths, (5000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    query_vectors = rng.normal(size=(40, 48))
    results = ProjectionIndex(
        vectors, np.arange(5000), CollisionCountingConfig()
    ).search(query_vectors, np.full(40, -1), 10)
    ground_truth = np.argsort(-query_vectors @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, (actual, _) in zip(ground_truth, results, strict=True)
            ]
        )
        >= 0.95
    )


def test_collisions_are_monotonic_in_window_width_and_threshold_separates_near_from_far():
    vectors = np.random.default_rng(0).normal(size=(3000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectionIndex(vectors, np.arange(3000), CollisionCountingConfig())
    narrow_counts, wide_counts = index.collisions(
        index.lines[:, :-1] @ vectors[[0, 0]].T, np.array([0.5, 1.1])
    )
    assert narrow_counts[0] == len(index.lines) and (narrow_counts <= wide_counts).all()
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    assert (
        wide_counts[distances <= 1.1].min()
        >= index.threshold
        > wide_counts[distances >= 1.5].max()
    )


def test_grid_uses_full_blocks_unless_tasks_would_be_idle():
    config = CollisionCountingConfig(shard_rows=10_000, block_rows=10_000)
    assert config.grid(0, 0, tasks=8) == config.grid(500, 25, tasks=8) == (1, 1)
    assert config.grid(20_000, 10_000, tasks=8) == (2, 4)
    assert config.grid(20_000_000, 1_000_000, tasks=1000) == (2000, 100)


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(medium_dir, "embeddings")
    }
    results = queries.nearest_embeddings(spark, medium_dir).collect()
    assert {row.query_id for row in results} == {
        key for key in vectors if key % 20 == 0
    }
    assert recall(results, vectors, 20) >= 0.95


def test_merges_results_across_shards_and_blocks_and_breaks_ties_by_key(spark):
    matrix = np.random.default_rng(0).normal(size=(600, 16)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_dataframe(spark, "embeddings", enumerate(matrix.tolist()))
    config = CollisionCountingConfig(shard_rows=200, block_rows=16)
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 40"), 5, config
    ).collect()
    assert recall(results, dict(enumerate(matrix.tolist())), 5) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-4.0, 0.0]),
        (3, [0.5, 1.0]),
        (3, [2.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_dataframe(
            spark,
            "embeddings",
            [*rows, (4, [1.0] * 3), *enumerate(invalid_vectors, 10)],
        )
    )
    results_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"), 20
    )
    assert collect_sorted_rows(results_df, *results_df.columns) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -4.0),
    ]
