"""Ridge logistic regression on soft labels, for bounded samples with sparse features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ENTRY_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseMatrix:
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(self.rows, self.columns, vector, self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(self.columns, self.rows, vector, self.shape[1])

    def _sums(
        self,
        output_idx: np.ndarray,
        input_idx: np.ndarray,
        vector: np.ndarray,
        output_size: int,
    ) -> np.ndarray:
        sums = np.zeros(output_size)
        for start in range(0, len(self.values), ENTRY_BATCH_SIZE):
            batch = slice(start, start + ENTRY_BATCH_SIZE)
            np.add.at(
                sums,
                output_idx[batch],
                self.values[batch] * vector.take(input_idx[batch]),
            )
        return sums


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, ridge: float, max_iter: int = 80
) -> np.ndarray:
    """Fit weights that minimise cross-entropy against the probabilities in `targets`, plus the ridge (L2) penalty."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.times(weights)
        loss = (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge / 2 * weights @ weights
        )
        return (
            loss,
            features.transposed_times(sigmoid(log_odds) - targets) + ridge * weights,
        )

    return _minimise(loss_and_gradient, np.zeros(features.shape[1]), max_iter)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction = -_inverse_hessian_times(gradient, history)
        slope = gradient @ direction
        if -slope <= 1e-9 * (1 + loss):
            break
        step_size = 1.0
        while (trial := objective(x + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * slope:
            step_size /= 2
        history.append((step_size * direction, trial[1] - gradient))
        x, (loss, gradient) = x + step_size * direction, trial
    return x


def _inverse_hessian_times(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
