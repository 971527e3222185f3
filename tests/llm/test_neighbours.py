"""Tests for approximate nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from basketry.llm import neighbours
from basketry.llm.neighbours import CollisionCountingConfig, find_nearest_neighbours
from tests.compare import assert_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("shape", ["sphere", "clusters", "any length"])
def test_recall_is_at_least_90_percent_across_shards(corpus, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points += rng.normal(size=(10, 32))[np.arange(3000) // 300] * (shape == "clusters")
    points *= rng.lognormal(size=(3000, 1)) if shape == "any length" else 1
    scores = points @ points.T - np.diag(np.full(3000, np.inf))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 40)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }

    vectors_df = corpus(enumerate(points.tolist()), VECTOR_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df.where("vec_id % 40 = 0"), vectors_df, k=10
    ).collect()
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual]
    )


def test_search_verifies_under_10_percent_of_vectors(monkeypatch):
    verified_counts = []
    original_largest = neighbours._largest
    monkeypatch.setattr(
        neighbours,
        "_largest",
        lambda rows, *args: verified_counts.append(len(rows))
        or original_largest(rows, *args),
    )
    points = np.random.default_rng(2).normal(size=(10_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    neighbours._search_top_k(
        points, points[:20], np.arange(20), 10, CollisionCountingConfig()
    )
    assert sum(verified_counts) < 0.1 * 20 * len(points)


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(corpus):
    valid_rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (7, [2.0, -1.0]),
        (8, [-1.0, 0.0]),
        (10, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = corpus(
        [*valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 5 OR vec_id >= 10"), vectors_df, k=5
    )
    assert_rows(neighbours_df, [(5, 1, 7, 2.0), (5, 2, 9, 2.0), (5, 3, 8, -1.0)])
    assert_rows(find_nearest_neighbours(vectors_df, vectors_df.limit(0)), [])
    assert_rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df), [])


def test_duplicate_vectors_are_ranked_by_ascending_id(corpus):
    vectors_df = corpus(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)], VECTOR_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1"), vectors_df, k=3
    )
    assert_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])
