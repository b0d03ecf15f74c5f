"""Exact top-k inner product search within one shard, by branch and bound over a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 128

LOWEST_SCORE = np.iinfo(np.int64).min
LAST_ID = np.iinfo(np.int64).max

# Bounds are computed in floating point. This relative tolerance is far larger than their rounding error.
_BOUND_TOLERANCE = 1e-9


class BallTreeNode:
    """A ball of integer vectors within ``radius`` of ``centre``. Leaves store them; other nodes have two children."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        points = vectors.astype(np.float64)
        self.centre = points.mean(axis=0)
        self.first_id = ids.min()
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max()
        self.longest = np.linalg.norm(points, axis=1).max()
        if len(ids) <= leaf_size:
            self.ids = ids
            self.vectors = vectors
            self.halves = []
            return
        # Bisect along the line between two distant pivots. Order equal vectors by id so that ties can be pruned.
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        order = np.lexsort((ids, points @ (pivot_a - pivot_b)))
        self.halves = [
            BallTreeNode(ids[half], vectors[half], leaf_size)
            for half in np.array_split(order, 2)
        ]


@dataclass
class TopKSearch:
    """A batched top-k search. Row ``i`` of ``scores`` and ``ids`` holds the best results so far for query ``i``.

    The last entry in a row is its pruning threshold. Seeding a row with an existing result makes the search
    prune candidates that cannot beat it. Results are ranked by descending score, then ascending id.
    """

    query_ids: np.ndarray
    queries: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    exclude_own_id: bool = True
    products_computed: int = 0

    def run(self, root: BallTreeNode) -> None:
        """Visit nodes best-first by upper bound, each only for the queries whose results it could still improve."""
        points = self.queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        tie_breaker = count()
        heap = []

        def push_node(node: BallTreeNode, rows: np.ndarray) -> None:
            norm_bound = norms[rows] * node.longest
            bounds = np.minimum(
                points[rows] @ node.centre + norms[rows] * node.radius, norm_bound
            )
            bounds = np.maximum(
                np.floor(bounds + _BOUND_TOLERANCE * norm_bound), LOWEST_SCORE
            )
            heapq.heappush(
                heap,
                (-bounds.max(), node.first_id, next(tie_breaker), node, rows, bounds),
            )

        push_node(root, np.arange(len(points)))
        while heap:
            *_, node, rows, bounds = heapq.heappop(heap)
            rows = rows[self._beats(rows, bounds[:, None], node.first_id)[:, 0]]
            if len(rows) and not node.halves:
                self._score_leaf(node, rows, largest=norms[rows].max() * node.longest)
            elif len(rows):
                for child in node.halves:
                    push_node(child, rows)

    def _beats(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def _score_leaf(self, leaf: BallTreeNode, rows: np.ndarray, largest: float) -> None:
        products = _exact_inner_products(self.queries[rows], leaf.vectors, largest)
        self.products_computed += products.size
        is_better = self._beats(rows, products, leaf.ids)
        if self.exclude_own_id:
            is_better &= self.query_ids[rows, None] != leaf.ids
        improved_rows, (row_idx, leaf_idx), k = (
            rows[is_better.any(axis=1)],
            np.nonzero(is_better),
            self.ids.shape[1],
        )

        query_rows = np.concatenate([improved_rows.repeat(k), rows[row_idx]])
        scores = np.concatenate(
            [self.scores[improved_rows].ravel(), products[is_better]]
        )
        ids = np.concatenate([self.ids[improved_rows].ravel(), leaf.ids[leaf_idx]])
        order = np.lexsort((ids, ~scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], improved_rows)[:, None] + np.arange(k)
        ]
        self.scores[improved_rows], self.ids[improved_rows] = scores[top_k], ids[top_k]


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, largest: float
) -> np.ndarray:
    """Compute all pairwise inner products in the fastest dtype that is exact for magnitudes up to ``largest``."""
    if largest < 2.0**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    if largest < 2.0**62:
        return queries @ vectors.T
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, -LAST_ID, LAST_ID
    ).astype(np.int64)
