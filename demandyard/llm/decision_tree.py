"""A binary decision tree for small datasets, trained using Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``verdict``, or a node that splits into two subtrees on ``feature`` <= ``threshold``."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    branches: tuple[DecisionTree, ...] = ()

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_leaf_rows: int,
    ) -> DecisionTree:
        """Fit a tree to a feature matrix and boolean labels. Empty or tied leaves predict True."""
        leaf = cls(bool(2 * labels.sum() >= len(labels)))
        if max_depth == 0 or labels.all() or not labels.any():
            return leaf
        impurity, feature, threshold = min(
            _find_best_split(values, labels, min_leaf_rows, feature)
            for feature, values in enumerate(features.T)
        )
        if impurity == np.inf:
            return leaf
        left = features[:, feature] <= threshold
        branches = tuple(
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf_rows)
            for mask in (left, ~left)
        )
        return (
            leaf
            if branches == (leaf, leaf)
            else cls(leaf.verdict, feature, threshold, branches)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label of each row."""
        predictions = np.full(len(features), self.verdict)
        if self.branches and len(features):
            left = features[:, self.feature] <= self.threshold
            for branch, mask in zip(self.branches, (left, ~left)):
                predictions[mask] = branch.predict(features[mask])
        return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int, feature: int
) -> tuple[float, int, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_positives = labels[order].cumsum()[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < min_leaf_rows)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), feature, float(values[best] + values[best + 1]) / 2
