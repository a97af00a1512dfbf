"""Random forests and boosted trees, trained on a bounded sample and evaluated in SQL or NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from dimsync.llm.logistic import sigmoid

_NUM_BINS = 64


class Split(NamedTuple):
    """An internal decision tree node. Leaves are represented as plain floats."""

    feature: int
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of decision trees."""

    trees: tuple[Split | float, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the tree predictions for each row of features."""

        def predict_node(node: Split | float) -> np.ndarray | float:
            if isinstance(node, float):
                return node
            feature, threshold, left, right = node
            return np.where(
                features[:, feature] <= threshold,
                predict_node(left),
                predict_node(right),
            )

        return sum(map(predict_node, self.trees), np.zeros(len(features)))

    def as_sql(self, feature_cols: Sequence[str]) -> list[str]:
        """Return one SQL expression per tree over the given feature columns."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, float):
                return f"{node!r}D"
            feature, threshold, left, right = node
            return f"IF({feature_cols[feature]} <= {threshold!r}D, {to_sql(left)}, {to_sql(right)})"

        return list(map(to_sql, self.trees))


def fit_random_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int = 0,
) -> TreeEnsemble:
    """Fit trees on bootstrap samples, subsampling features per split. Predictions are probabilities."""
    rng = np.random.default_rng(seed)
    builder = _TreeBuilder(
        features, rng, tried=int(np.sqrt(features.shape[1])) + 1, ridge=1e-9
    )
    sample_weights = rng.multinomial(
        len(labels), np.full(len(labels), 1 / len(labels)), n_trees
    )
    return TreeEnsemble(
        tuple(
            builder.grow(w * labels, w, max_depth, 1 / n_trees) for w in sample_weights
        )
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.2,
) -> TreeEnsemble:
    """Fit boosted trees using Newton steps on the logistic loss. Predictions are log odds."""
    builder = _TreeBuilder(
        features, np.random.default_rng(0), tried=features.shape[1], ridge=1.0
    )
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        trees.append(
            builder.grow(labels - probs, probs * (1 - probs), max_depth, learning_rate)
        )
        log_odds += TreeEnsemble((trees[-1],)).predict(features)
    return TreeEnsemble(tuple(trees))


class _TreeBuilder:
    """Builds weighted least-squares trees on binned features (equivalent to Gini for 0/1 labels)."""

    def __init__(
        self, features: np.ndarray, rng: np.random.Generator, tried: int, ridge: float
    ):
        quantiles = np.linspace(0, 1, _NUM_BINS)
        quantile_values = (
            np.unique(np.quantile(col, quantiles, method="nearest"))
            for col in features.T
        )
        self._cuts = [(values[:-1] + values[1:]) / 2 for values in quantile_values]
        self._bins = [
            np.searchsorted(edges, col) for edges, col in zip(self._cuts, features.T)
        ]
        self._rng = rng
        self._tried = tried
        self._ridge = ridge

    def grow(
        self, targets: np.ndarray, weights: np.ndarray, max_depth: int, scale: float
    ) -> Split | float:
        """Build a single tree. ``targets`` must already be multiplied by their weights."""

        def build_node(rows: np.ndarray, remaining_depth: int) -> Split | float:
            best_split = remaining_depth and self._best_split(
                rows, targets[rows], weights[rows]
            )
            if not best_split:
                return float(
                    scale * targets[rows].sum() / (weights[rows].sum() + self._ridge)
                )
            feature, split_bin = best_split
            left_mask = self._bins[feature][rows] <= split_bin
            children = (
                build_node(rows[mask], remaining_depth - 1)
                for mask in (left_mask, ~left_mask)
            )
            return Split(feature, float(self._cuts[feature][split_bin]), *children)

        return build_node(np.flatnonzero(weights), max_depth)

    def _best_split(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int] | None:
        def score(target_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
            return target_sum**2 / (weight_sum + self._ridge)

        best_split, best_gain = None, 1e-6
        for feature in self._rng.permutation(len(self._cuts))[: self._tried].tolist():
            bins = self._bins[feature][rows]
            cum_target, cum_weight = (
                np.bincount(bins, values).cumsum() for values in (targets, weights)
            )
            scores = score(cum_target, cum_weight) + score(
                cum_target[-1] - cum_target, cum_weight[-1] - cum_weight
            )
            if scores.max() - scores[-1] > best_gain:
                best_split = (feature, int(scores.argmax()))
                best_gain = scores.max() - scores[-1]
        return best_split
