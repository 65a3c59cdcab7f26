"""Gradient-boosted trees over integer features, evaluated as a Spark expression.

Spark aggregates the examples into counts per feature combination. The trees are fitted on those counts
using the second-order updates of Chen and Guestrin (2016), then compiled to nested CASE expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class SplitNode:
    """A split that routes rows with ``feature <= bound`` to ``low``. A numeric child is a leaf value."""

    feature: str
    bound: int
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A calibrated tree ensemble with probability ``sigmoid(slope * sum(tree outputs) + intercept)``."""

    trees: list[SplitNode | float]
    slope: float
    intercept: float
    threshold: float

    def probability_sql(self, features_sql: str) -> str:
        """Build the SQL for the predicted probability from a SQL expression for the feature struct."""

        def tree_to_sql(tree: SplitNode | float) -> str:
            if isinstance(tree, SplitNode):
                return f"IF({features_sql}.{tree.feature} <= {tree.bound}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
            return f"{tree!r}D"

        return f"1 / (1 + exp(-({self.slope!r}D * ({' + '.join(map(tree_to_sql, self.trees))}) + {self.intercept!r}D)))"


def fit_boosted_trees(
    examples: DataFrame,
    target_precision: float,
    num_rounds: int = 24,
    max_depth: int = 4,
) -> BoostedTrees:
    """Fit a model on rows with a ``features`` struct and boolean ``label`` and ``held_out`` columns.

    Held-out rows are excluded from tree fitting. They calibrate the probability (Platt, 1999) and select the
    lowest threshold of at least 0.5 that reaches ``target_precision``. One row per feature combination is
    collected to the driver, so the caller must limit the number of examples.
    """
    feature_names = examples.select("features.*").columns
    weighted_examples = examples.groupBy("features", "label", "held_out").agg(
        F.count("*").alias("weight")
    )
    rows = sorted(
        weighted_examples.select("features.*", "label", "held_out", "weight").collect()
    )
    *feature_values, labels, held_out, weights = (
        np.array(rows, np.int64).reshape(-1, len(feature_names) + 3).T
    )
    features, held_out = dict(zip(feature_names, feature_values)), held_out.astype(bool)
    if any(len(set(labels[mask])) < 2 for mask in (held_out, ~held_out)):
        raise ValueError(
            "both the training and the held-out examples need true and false labels"
        )

    trees, scores = [], np.zeros(len(labels))
    for _ in range(num_rounds):
        probabilities = _logistic(scores)
        gradient = weights * (labels - probabilities)
        hessian = weights * probabilities * (1 - probabilities)
        trees.append(
            _grow_tree(
                features, gradient, hessian, np.flatnonzero(~held_out), max_depth
            )
        )
        scores += _values(trees[-1], features)
    scores, labels, weights = scores[held_out], labels[held_out], weights[held_out]
    slope, intercept = _fit_platt_scaling(scores, labels, weights)
    threshold = _select_threshold(
        _logistic(slope * scores + intercept), labels, weights, target_precision
    )
    return BoostedTrees(trees, slope, intercept, threshold)


def _logistic(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))


def _grow_tree(
    features: dict[str, np.ndarray],
    gradient: np.ndarray,
    hessian: np.ndarray,
    rows: np.ndarray,
    max_depth: int,
) -> SplitNode | float:
    total_gradient = gradient[rows].sum()
    total_hessian = hessian[rows].sum()
    best_gain = total_gradient**2 / (total_hessian + _L2_PENALTY) + _L2_PENALTY
    best_split = None
    for name, values in features.items() if max_depth else ():
        split_values, bins = np.unique(values[rows], return_inverse=True)
        left_gradient, left_hessian = (
            np.bincount(bins, derivative[rows]).cumsum()
            for derivative in (gradient, hessian)
        )
        gains = left_gradient**2 / (left_hessian + _L2_PENALTY)
        gains += (total_gradient - left_gradient) ** 2 / (
            total_hessian - left_hessian + _L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (name, int(split_values[gains.argmax()]))
    if best_split is None:
        return float(_LEARNING_RATE * total_gradient / (total_hessian + _L2_PENALTY))
    is_left = features[best_split[0]][rows] <= best_split[1]
    left, right = (
        _grow_tree(features, gradient, hessian, child_rows, max_depth - 1)
        for child_rows in (rows[is_left], rows[~is_left])
    )
    return SplitNode(*best_split, left, right)


def _values(
    tree: SplitNode | float, features: dict[str, np.ndarray]
) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    return np.where(
        features[tree.feature] <= tree.bound,
        _values(tree.low, features),
        _values(tree.high, features),
    )


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Sequence[float]:
    """Fit a logistic regression of the labels on the scores using Newton's method."""
    design_matrix = np.c_[scores, np.ones(len(scores))]
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _logistic(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design_matrix + _L2_PENALTY * np.eye(2)
        coefficients += np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (labels - probabilities))
            - _L2_PENALTY * coefficients,
        )
    return coefficients.tolist()


def _select_threshold(
    probabilities: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    target_precision: float,
) -> float:
    for threshold in np.arange(50, 100) / 100:
        predicted_positives = weights * (probabilities >= threshold)
        if predicted_positives @ labels >= target_precision * predicted_positives.sum():
            return float(threshold)
    return 1.0
