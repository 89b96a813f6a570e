"""Gradient-boosted trees for binary classification, fitted on a small sample and scored in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """A split node. Feature values <= ``limit`` go to ``low``. Leaves add to the log-odds."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss and histogram-based splits over ``bins`` quantiles."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.2
    ridge: float = 5.0
    bins: int = 32

    def fit(self, features: np.ndarray, labels: np.ndarray) -> list[Tree]:
        """Fit trees whose outputs sum to the log-odds of label 1. The first is the intercept."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(set(labels)) < 2:
            return [intercept]
        quantiles = np.linspace(0, 1, self.bins + 1)
        bin_edges = list(
            map(np.unique, np.quantile(features, quantiles, axis=0, method="lower").T)
        )
        binned = np.column_stack(list(map(np.searchsorted, bin_edges, features.T)))
        margins = np.full(len(labels), intercept)

        def grow_tree(rows: np.ndarray, depth: int) -> Tree:
            probs = 1 / (1 + np.exp(-margins[rows]))
            residuals = labels[rows] - probs
            hessians = probs * (1 - probs)
            if depth and (
                best_split := self._best_split(binned[rows], residuals, hessians)
            ):
                feature, split_bin = best_split
                is_low = binned[rows, feature] <= split_bin
                low = grow_tree(rows[is_low], depth - 1)
                high = grow_tree(rows[~is_low], depth - 1)
                return Split(feature, float(bin_edges[feature][split_bin]), low, high)
            leaf_value = (
                self.learning_rate * residuals.sum() / (hessians.sum() + self.ridge)
            )
            margins[rows] += leaf_value
            return float(leaf_value)

        return [
            intercept,
            *(grow_tree(np.arange(len(labels)), self.depth) for _ in range(self.trees)),
        ]

    def _best_split(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the best split's feature and last low-side bin, or None if there is no gain."""

        def cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histograms = [np.bincount(bins, values, self.bins + 1) for bins in binned.T]
            return np.cumsum(histograms, axis=1)

        def score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return residual**2 / (hessian + self.ridge)

        residual = cumulative_histogram(residuals)
        hessian = cumulative_histogram(hessians)
        totals = residual[:, -1:], hessian[:, -1:]
        split_scores = score(residual, hessian) + score(
            totals[0] - residual, totals[1] - hessian
        )
        gains = split_scores - score(*totals)
        return (
            divmod(int(gains.argmax()), self.bins + 1) if gains.max() > 1e-9 else None
        )


def log_odds(trees: Sequence[Tree], feature_cols: Sequence[str]) -> Column:
    """Compile the trees to nested SQL conditionals on the feature columns and sum their outputs."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"`{feature_cols[tree.feature]}` <= {tree.limit!r}D"
        return f"if({condition}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return F.expr(" + ".join(map(to_sql, trees)))
