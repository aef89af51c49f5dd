"""Exact maximum inner product search within one shard (Ram and Gray, 2012).

For a query q, scores in a ball with centre c and radius r are at most ``dot(q, c) + |q| * r``.
Nodes are visited best-first by this bound, and pruned for a query when the bound is below its
current kth score. Queries traverse the tree as a batch, so scoring a leaf takes a single matrix
multiplication.
"""

from __future__ import annotations

import heapq
import itertools
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1

_LEAF_SIZE = 128

# Relative margin added to bounds, much larger than their floating-point error.
_BOUND_MARGIN = 1e-9


class Ball(NamedTuple):
    """A tree node, with the row indices of the points it contains."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[Ball, ...]


class BallTree:
    """A ball tree over the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self._ids, self._points = ids, points
        self._coordinates = points.astype(np.float64)
        self._root = self._ball(np.arange(len(points)))
        self.scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray,
        own_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` points, breaking ties by smaller id.

        Excludes points that score below the query's minimum in ``floors`` or match its id in
        ``own_ids``. Unfilled slots hold `NO_SCORE`. ``self.scored`` counts inner products computed.
        """
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        operands = (float_queries, self._coordinates)
        if not self._floats_are_exact(norms.max()):
            operands = (queries, self._points)
        top_k = _TopKBuffer(k, floors, own_ids)
        heap, tiebreaker = [], itertools.count()

        def push_node(ball: Ball, query_indices: np.ndarray) -> None:
            bounds = (
                float_queries[query_indices] @ ball.centre
                + norms[query_indices] * ball.radius
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), ball, query_indices, bounds)
            )

        push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, ball, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[bounds >= top_k.kth[query_indices]]
            if not len(query_indices):
                continue
            for child in ball.children:
                push_node(child, query_indices)
            if not ball.children:
                scores = (operands[0][query_indices] @ operands[1][ball.rows].T).astype(
                    np.int64
                )
                top_k.admit(query_indices, self._ids[ball.rows], scores)
                self.scored += scores.size
        return top_k.ids, top_k.scores

    def _floats_are_exact(self, max_query_norm: float) -> bool:
        """Return whether float64, which multiplies much faster, represents every sum exactly."""
        max_score = max_query_norm * np.linalg.norm(self._coordinates, axis=1).max()
        if max_score >= 2.0**63 * (1 - _BOUND_MARGIN):
            raise OverflowError(
                "The vectors are too long for their scores to fit into 64 bits"
            )
        return max_score < 2.0**52

    def _ball(self, rows: np.ndarray) -> Ball:
        points = self._coordinates[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _BOUND_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= _LEAF_SIZE:
            return Ball(centre, radius, rows, ())
        # A median split between two distant pivots keeps the tree balanced, even with duplicates.
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(rows[np.argsort(points @ (pivot_a - pivot_b))], 2)
        return Ball(centre, radius, rows, tuple(self._ball(half) for half in halves))


class _TopKBuffer:
    """The running top-k points for each query, and the minimum score a new candidate needs."""

    def __init__(self, k: int, floors: np.ndarray, own_ids: np.ndarray | None) -> None:
        self._k, self._own_ids = k, own_ids
        self.kth = floors.copy()
        self.ids = np.zeros((len(floors), k), np.int64)
        self.scores = np.full((len(floors), k), NO_SCORE)

    def admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a score matrix of queries (rows) by points (columns) into the top-k results."""
        is_candidate = scores >= self.kth[query_indices, None]
        if self._own_ids is not None:
            is_candidate &= ids != self._own_ids[query_indices, None]
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        scores = np.where(
            is_candidate[has_candidates], scores[has_candidates], NO_SCORE
        )
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self._k]
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.kth[query_indices] = np.maximum(
            self.kth[query_indices], self.scores[query_indices, -1]
        )
