"""A binary decision tree that is fitted to a small table and applied as a column expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """A node that routes rows with ``feature <= threshold`` to ``low``. Leaves are predictions."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree by minimising Gini impurity, breaking ties in favour of the earlier feature."""
    majority_label = bool(2 * labels.sum() > len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_label
    splits = {
        name: _find_best_split(values, labels, min_leaf)
        for name, values in features.items()
    }
    name = min(splits, key=lambda feature: splits[feature][0])
    impurity, threshold = splits[name]
    if np.isinf(impurity):
        return majority_label
    low, high = (
        fit_tree(
            {n: v[mask] for n, v in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return low if low == high else Split(name, threshold, low, high)


def predict_tree(tree: Tree, row: Column) -> Column:
    """Return the tree's prediction for a struct column with one field per feature."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = row[tree.feature] <= tree.threshold
    return F.when(is_low, predict_tree(tree.low, row)).otherwise(
        predict_tree(tree.high, row)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the lowest-impurity split on ``values``."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])
    n_low = np.arange(1, len(values))
    n_high = np.arange(len(values) - 1, 0, -1)
    pos_low = positives[:-1]
    pos_high = positives[-1] - positives[:-1]
    impurity = (
        pos_low * (n_low - pos_low) / n_low + pos_high * (n_high - pos_high) / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_index = impurity.argmin()
    return (
        float(impurity[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
