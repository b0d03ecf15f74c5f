"""FTRL-proximal logistic regression (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidegate.llm.sampling import prior_log_odds, sigmoid


@dataclass(frozen=True)
class FtrlOptimizer:
    """The FTRL-proximal optimizer and its hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so it stays high for
    rare features. A weight stays exactly 0 until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 8
    seed: int = 0

    def fit(
        self, rows: Sequence[np.ndarray], values: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the fitted weights and intercept. Rows list distinct feature indices into ``values``."""
        intercept_index = len(values)
        prior = prior_log_odds(labels)
        values = np.append(values, 1.0)
        l1_penalties = np.append(np.full(intercept_index, self.l1), 0.0)
        linear_accumulator = np.zeros(len(values))
        gradient_norms = np.zeros(len(values))

        def compute_weights(features: np.ndarray) -> np.ndarray:
            linear_term = linear_accumulator[features]
            penalty = l1_penalties[features]
            soft_thresholded = (
                np.minimum(np.maximum(linear_term, -penalty), penalty) - linear_term
            )
            return soft_thresholded / (
                (self.beta + gradient_norms[features]) / self.alpha + self.l2
            )

        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row_index in rng.permutation(len(rows)):
                features = np.concatenate([rows[row_index], [intercept_index]])
                weights = compute_weights(features)
                active_values = values[features]
                old_norms = gradient_norms[features]
                gradients = (
                    sigmoid(prior + weights @ active_values) - labels[row_index]
                ) * active_values
                gradient_norms[features] = new_norms = np.sqrt(
                    old_norms**2 + gradients**2
                )
                linear_accumulator[features] += (
                    gradients - (new_norms - old_norms) / self.alpha * weights
                )
        weights = compute_weights(np.arange(len(values)))
        return weights[:-1], prior + float(weights[-1])
