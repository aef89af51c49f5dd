"""Tests for exact top-k search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.ball_tree import NO_SCORE, BallTree
from tallyhouse.llm.queries import nearest_embeddings

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(left * right for left, right in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (40, 8))
    return centroids[rng.integers(0, 40, 20_000)] + rng.integers(-30, 30, (20_000, 8))


def test_ball_tree_is_exact_and_prunes_most_clustered_points(clustered):
    tree = BallTree(np.arange(len(clustered)), clustered)
    queries = clustered[:50]
    ids, scores = tree.search(queries, 5, np.full(50, NO_SCORE))
    expected = np.argsort(-(queries @ clustered.T), axis=1, kind="stable")[:, :5]
    assert np.array_equal(ids, expected)
    baseline_scored, tree.scored = tree.scored, 0
    assert baseline_scored < 0.5 * len(queries) * len(clustered)

    assert np.array_equal(tree.search(queries, 5, floors=scores[:, -1])[0], expected)
    assert tree.scored < baseline_scored


def test_scores_beyond_double_precision_are_exact_or_raise_overflow():
    points = np.array([[2**30, 1], [2**30, 2]])
    ids, scores = BallTree(np.arange(2), points).search(
        points[:1], 2, np.array([NO_SCORE])
    )
    assert ids.tolist() == [[1, 0]] and scores.tolist() == [[2**60 + 2, 2**60 + 1]]
    with pytest.raises(OverflowError):
        BallTree(np.arange(2), points * 4).search(points * 4, 1, np.full(2, NO_SCORE))
