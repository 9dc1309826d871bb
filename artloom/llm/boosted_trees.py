"""Gradient-boosted trees for binary classification (Friedman, 2001), fitted on a small sample and compiled to SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows ``left`` if their ``feature`` is at most ``limit``. Children are splits or leaf values."""

    feature: int
    limit: int
    left: "Split | float"
    right: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts a row's log-odds by summing its leaf values."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.35,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss. ``features`` must be small non-negative integers, one row per example."""
        rows, counts = np.unique(
            np.column_stack([features, labels]), axis=0, return_counts=True
        )
        features = rows[:, :-1]
        labels = rows[:, -1]
        margins = np.zeros(len(rows))
        fitted_trees = []
        for _ in range(trees if len(rows) else 0):
            probs = 1 / (1 + np.exp(-margins))
            fitted_trees.append(
                _grow_tree(
                    features,
                    counts * (labels - probs),
                    counts * probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(fitted_trees[-1], features)
        return cls(tuple(fitted_trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the margin from the given feature expressions."""

        def compile_node(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"if({feature_exprs[node.feature]} <= {node.limit}, {compile_node(node.left)}, {compile_node(node.right)})"

        def compile_sum(trees: Sequence[Split | float]) -> str:
            mid = len(trees) // 2
            return (
                f"({compile_sum(trees[:mid])} + {compile_sum(trees[mid:])})"
                if mid
                else compile_node(trees[0])
            )

        return compile_sum(self.trees or (0.0,))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    """Grow a tree greedily by split gain. L2 regularization (+1 on each Hessian sum) shrinks small leaves toward zero."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if depth:
        n_features = features.shape[1]
        n_bins = int(features.max()) + 1
        bin_indices = (features + n_bins * np.arange(n_features)).ravel()
        left_residual, left_hessian = (
            np.bincount(
                bin_indices, np.repeat(weights, n_features), n_features * n_bins
            )
            .reshape(n_features, n_bins)
            .cumsum(axis=1)
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + 1) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + 1)
        feature, threshold = divmod(int(gains.argmax()), n_bins)
        if gains[feature, threshold] > residual_sum**2 / (hessian_sum + 1) + 0.5:
            masks = features[:, feature] <= threshold, features[:, feature] > threshold
            return Split(
                feature,
                threshold,
                *(
                    _grow_tree(
                        features[m], residuals[m], hessians[m], depth - 1, learning_rate
                    )
                    for m in masks
                ),
            )
    return round(float(learning_rate * residual_sum / (hessian_sum + 1)), 4)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    left_mask = features[:, node.feature] <= node.limit
    return np.where(
        left_mask,
        _predict_tree(node.left, features),
        _predict_tree(node.right, features),
    )
