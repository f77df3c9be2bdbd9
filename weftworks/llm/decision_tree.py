"""A decision tree classifier that is fitted on a small table and applied as a Spark expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented by their boolean prediction."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def fit_tree(
    features: pd.DataFrame,
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    priority_features: Sequence[str] = (),
) -> Split | bool:
    """Fit a tree, splitting on ``priority_features`` where possible and then by Gini impurity.

    Ties go to the earlier feature, and a leaf with equal class counts predicts ``False``.
    """
    majority_class = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = {
        name: _find_best_split(features[name].to_numpy(), labels, min_samples_leaf)
        for name in features
    }
    impurities = {
        name: round(split[0], 9) for name, split in splits.items() if split[0] < np.inf
    }
    if not impurities:
        return majority_class
    name = next(
        filter(impurities.__contains__, priority_features),
        min(impurities, key=impurities.get),
    )
    _, threshold = splits[name]
    left_mask = features[name].to_numpy() <= threshold
    left, right = (
        fit_tree(
            features[mask],
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
            priority_features,
        )
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(name, threshold, left, right)


def predict_with_tree(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    """Build a column expression that computes the tree's prediction from the feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    left = predict_with_tree(tree.at_most, features)
    right = predict_with_tree(tree.above, features)
    return F.when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the split that minimizes Gini impurity."""
    order = np.argsort(values)
    values = values[order]
    left_positives = labels[order].cumsum()[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_samples_leaf)
    ] = np.inf
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        values[best_index : best_index + 2].mean()
    )
