"""Sparse logistic regression for samples that fit in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 60
NEW_FEATURES_PER_SWEEP = 16
TOLERANCE = 1e-2


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with entries sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a copy of the matrix with a dense column appended."""
        num_rows, num_cols = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(num_rows, dtype=self.rows.dtype)),
            np.append(self.columns, np.full(num_rows, num_cols, self.columns.dtype)),
            np.append(self.values, values.astype(self.values.dtype)),
            (num_rows, num_cols + 1),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising L1-regularised log loss.

    Rows are weighted by ``sample_weights``; 0 excludes a row. Coordinate descent updates the active
    set and adds only the features with the steepest gradients, which keeps the model sparse.
    """
    weights, logits = np.zeros(features.shape[1]), np.zeros(features.shape[0])
    col_offsets = np.searchsorted(features.columns, np.arange(len(weights) + 1))
    bias = 0.0

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray | float, penalty: float
    ) -> float:
        probs = sigmoid(logits[rows])
        weighted_values = sample_weights[rows] * values
        gradient = weighted_values @ (probs - labels[rows]) + penalty
        hessian = (weighted_values * values) @ (probs * (1 - probs)) + 1e-9
        return min(max(-gradient / hessian, -1.0), 1.0)

    for _ in range(MAX_SWEEPS):
        step = newton_step(slice(None), 1.0, 0.0)
        bias, logits, max_step = bias + step, logits + step, abs(step)
        residuals = sample_weights * (labels - sigmoid(logits))
        neg_grad = np.bincount(
            features.columns, features.values * residuals[features.rows], len(weights)
        )
        active = np.flatnonzero(weights)
        candidates = np.flatnonzero((neg_grad > l1_penalty) & (weights == 0))
        added = candidates[
            np.argsort(-neg_grad[candidates])[
                : NEW_FEATURES_PER_SWEEP + len(active) // 4
            ]
        ]
        working_set = np.concatenate([active, added])
        for column in working_set[np.argsort(-neg_grad[working_set])]:
            entries = slice(col_offsets[column], col_offsets[column + 1])
            rows, values = features.rows[entries], features.values[entries]
            step = max(newton_step(rows, values, l1_penalty), -weights[column])
            weights[column] += step
            logits[rows] += step * values
            max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights, bias
