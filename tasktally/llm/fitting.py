"""Utilities for fitting linear models on bounded-size samples with sparse features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def keeping(self, columns: np.ndarray) -> "Sparse":
        """Select ``columns`` and reindex them in the given order."""
        index_map = np.full(self.shape[1], -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        selected = np.flatnonzero(index_map[self.columns] >= 0)
        shape = (self.shape[0], len(columns))
        return Sparse(
            self.rows[selected],
            index_map[self.columns[selected]],
            self.values[selected],
            shape,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    curvature: np.ndarray,
    l1: np.ndarray | float = 0.0,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a smooth loss plus an ``l1`` penalty using accelerated proximal gradient descent.

    ``objective`` returns the loss and its gradient. ``curvature`` only needs to be correct up to a
    constant factor, since the step size is found by backtracking line search.
    """
    weights = initial_weights
    lookahead = initial_weights
    scale = 1.0
    momentum_steps = 0
    for _ in range(max_iter):
        loss, gradient = objective(lookahead)
        while True:
            step_size = scale / curvature
            updated = lookahead - step_size * gradient
            updated = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
            step = updated - lookahead
            if (
                objective(updated)[0]
                <= loss + (step * (gradient + step / step_size / 2)).sum() + 1e-9
            ):
                break
            scale /= 2
        if np.abs(step).max(initial=0) < 1e-5:
            return updated
        momentum_steps = (
            momentum_steps + 1
            if (step * curvature * (updated - weights)).sum() > 0
            else 0
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
        scale *= 1.2
    return weights
