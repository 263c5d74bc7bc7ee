"""Logistic regression on a bounded sparse sample, with a logit pairing penalty."""

from typing import NamedTuple, Self

import numpy as np

_ITERATIONS = 1_500
_INTERCEPT_WITHOUT_POSITIVES = -10.0


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X @ weights``, given one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def column_sums(self, weights: np.ndarray, num_cols: int) -> np.ndarray:
        """Return ``X.T @ weights``, given one weight per row."""
        return np.bincount(self.columns, self.values * weights[self.rows], num_cols)

    def scaled(self, factors: np.ndarray) -> Self:
        """Return the matrix with each column multiplied by its factor."""
        return self._replace(values=self.values * factors[self.columns])

    def pair_differences(self) -> Self:
        """Return the difference of each row pair: row 0 minus row 1, row 2 minus row 3, etc."""
        keys = self.rows.astype(np.int64) // 2 << 32 | self.columns
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(
            inverse, np.where(self.rows % 2, -self.values, self.values)
        )
        keys = keys[values != 0]
        values = values[values != 0]
        return type(self)(keys >> 32, keys & 0xFFFFFFFF, values, self.count // 2)

    def curvatures(self, weights: np.ndarray, num_cols: int) -> np.ndarray:
        """Return a diagonal upper bound on ``X.T @ diag(weights) @ X``."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.column_sums(
            weights * abs_matrix.times(np.ones(num_cols)), num_cols
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    differences: SparseRows,
    num_cols: int,
    pair_penalty: float,
    l1_penalty: float,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the model and return ``num_cols`` non-negative weights followed by the intercept.

    Minimises the class-balanced log loss, plus an elastic net penalty, plus ``pair_penalty / 2``
    times the squared logit of each row of ``differences``. Uses accelerated projected gradient
    descent, with per-weight step sizes derived from a curvature bound.
    """
    if not labels.any():
        return np.append(np.zeros(num_cols), _INTERCEPT_WITHOUT_POSITIVES)
    intercept_col = (
        np.arange(examples.count),
        np.full(examples.count, num_cols),
        np.ones(examples.count),
    )
    examples = SparseRows(*map(np.append, examples[:3], intercept_col), examples.count)
    is_feature = np.arange(num_cols + 1) < num_cols
    num_cols = num_cols + 1
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    pair_weights = np.full(differences.count, pair_penalty)
    curvature = examples.curvatures(sample_weights / 4, num_cols) + l2_penalty + 1e-9
    curvature += differences.curvatures(pair_weights, num_cols)

    weights = lookahead = np.zeros(num_cols)
    for iteration in range(_ITERATIONS):
        errors = sample_weights * (sigmoid(examples.times(lookahead)) - labels)
        gradient = examples.column_sums(errors, num_cols) + is_feature * (
            l1_penalty + l2_penalty * lookahead
        )
        gradient += differences.column_sums(
            pair_weights * differences.times(lookahead), num_cols
        )
        updated = (lookahead - gradient / curvature).clip(
            min=np.where(is_feature, 0, -np.inf)
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights
