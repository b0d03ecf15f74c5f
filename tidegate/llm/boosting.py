"""Histogram-based gradient-boosted trees for binary classification (labels 0 and 1), stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidegate.llm.sampling import prior_log_odds, sigmoid


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. Node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Each tree level is vectorized over all rows and trees."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[row, self.features[tree, nodes]]
                    > self.thresholds[tree, nodes]
                )
            )
        return sigmoid(self.intercept + self.leaves[tree, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Training hyperparameters. Each tree samples ``feature_share`` of the features, bucketed in quantile ``bins``."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.25
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, values: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit the ensemble. Each tree is grown level by level and takes one Newton step on the logistic loss."""
        n_splits = (1 << self.depth) - 1
        n_features = values.shape[1]
        ensemble = TreeEnsemble(
            features=np.zeros((self.trees, n_splits), np.int64),
            thresholds=np.full((self.trees, n_splits), np.inf),
            leaves=np.zeros((self.trees, n_splits + 1)),
            intercept=prior_log_odds(labels),
        )
        if not len(labels):
            return ensemble
        edges = np.stack([self._bin_edges(column) for column in values.T])
        binned = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, values.T)
            ]
        )
        margins = np.full(len(labels), ensemble.intercept)
        rows = np.arange(len(labels))
        rng = np.random.default_rng(self.seed)

        for tree in range(self.trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            sampled_features = rng.permutation(n_features)[
                : max(1, int(n_features * self.feature_share))
            ]
            nodes = np.zeros(len(labels), np.int64)
            for n_nodes in (1 << level for level in range(self.depth)):
                best_idx, split_bins = self._best_splits(
                    binned[sampled_features], nodes, n_nodes, gradients, hessians
                )
                ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features = (
                    sampled_features[best_idx]
                )
                ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, weights, n_splits + 1)
                for weights in (gradients, hessians)
            )
            ensemble.leaves[tree] = -self.rate * grad_sum / (hess_sum + self.l2)
            margins += ensemble.leaves[tree, nodes]
        return ensemble

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edge of each bin, midway between a quantile and the next larger value."""
        distinct = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best feature and last left-side bin, or the highest bin if no split has positive gain."""
        bin_ids = binned + nodes * self.bins

        def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            histograms = [
                np.bincount(row, weights, n_nodes * self.bins).reshape(
                    n_nodes, self.bins
                )
                for row in bin_ids
            ]
            left = np.stack(histograms, axis=1).cumsum(axis=2)
            return left, left[:, :, -1:] - left

        def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return gradient**2 / (hessian + self.l2)

        (grad_l, grad_r), (hess_l, hess_r) = compute_split_sums(
            gradients
        ), compute_split_sums(hessians)
        gains = (
            score(grad_l, hess_l)
            + score(grad_r, hess_r)
            - score(grad_l + grad_r, hess_l + hess_r)
        )
        gains = np.where(
            np.minimum(hess_l, hess_r) >= self.min_leaf_weight, gains, 0
        ).reshape(n_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.bins - 1)
