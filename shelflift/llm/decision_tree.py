"""A binary decision tree classifier for small training sets, using Gini impurity as the split criterion."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree to one feature row per boolean label. Tied splits use the earlier feature; tied leaves are True."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = [
        (*_find_best_split(values, labels, min_samples_leaf), feature)
        for feature, values in enumerate(features.T)
    ]
    impurity, threshold, feature = min(splits, key=lambda split: split[0])
    if impurity == np.inf:
        return majority
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict_label(tree: Tree, features: Sequence[float]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the lowest weighted impurity and its threshold. The impurity is infinite if no split is valid."""
    order = np.argsort(values, kind="stable")
    values, low_positives, n_low = (
        values[order],
        np.cumsum(labels[order])[:-1],
        np.arange(1, len(values)),
    )
    high_positives = labels.sum() - low_positives
    n_high = len(values) - n_low
    impurity = (
        low_positives * (n_low - low_positives) / n_low
        + high_positives * (n_high - high_positives) / n_high
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx : best_idx + 2].mean())
