"""A lightweight decision tree for classifying a page's blocks within the task that has the page in memory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    threshold: float
    at_most: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by minimizing Gini impurity at each split. Leaves predict the majority class, or false on a tie."""
    majority_label = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    best_splits = (_find_best_split(values, labels, min_leaf) for values in features.T)
    candidates = [
        (*split, feature) for feature, split in enumerate(best_splits) if split
    ]
    if not candidates:
        return majority_label
    _, threshold, feature = min(candidates)
    left_mask = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(feature, threshold, left, right)


def predict(tree: Tree, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    """Return the impurity and threshold of the best split on one feature, or ``None`` if no split is valid."""
    order = values.argsort(kind="stable")
    values = values[order]
    positives = labels[order].cumsum()
    left_sizes = np.flatnonzero(np.diff(values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_leaf) & (left_sizes <= len(values) - min_leaf)
    ]
    if not len(left_sizes):
        return None
    left_pos = positives[left_sizes - 1]
    right_pos = positives[-1] - positives[left_sizes - 1]
    impurity = left_pos * (1 - left_pos / left_sizes) + right_pos * (
        1 - right_pos / (len(values) - left_sizes)
    )
    split_index = left_sizes[impurity.argmin()]
    return float(impurity.min()), float(
        values[split_index - 1 : split_index + 1].mean()
    )
