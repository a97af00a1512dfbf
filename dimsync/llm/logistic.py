"""Sparse logistic regression and score calibration for samples that fit in memory."""

from collections.abc import Sequence

import numpy as np

from dimsync.llm.descent import minimize_adam


class SparseBinaryMatrix:
    """A binary matrix built from the nonzero column indices of each row."""

    def __init__(self, indices_by_row: Sequence[Sequence[int]], width: int):
        self.height = len(indices_by_row)
        self.width = width
        self._rows = np.repeat(
            np.arange(self.height), [len(indices) for indices in indices_by_row]
        )
        self._columns = np.array(
            [column for indices in indices_by_row for column in indices], np.intp
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        sums = [
            np.bincount(self._rows, column[self._columns], self.height)
            for column in dense.T
        ]
        return np.transpose(sums)

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by a dense matrix."""
        sums = [
            np.bincount(self._columns, column[self._rows], self.width)
            for column in dense.T
        ]
        return np.transpose(sums)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_softmax(
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    num_classes: int,
    l2_penalty: float = 1e-4,
    steps: int = 150,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression and return its feature-by-class weights and bias."""
    weights = np.zeros((features.width, num_classes))
    bias = np.zeros(num_classes)
    targets = np.eye(num_classes)[labels]

    def compute_gradients() -> list[np.ndarray]:
        error = (softmax(features.times(weights) + bias) - targets) / len(labels)
        return [
            features.transposed_times(error) + l2_penalty * weights,
            error.sum(axis=0),
        ]

    minimize_adam([weights, bias], compute_gradients, steps, rate=0.2)
    return weights, bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the softmax temperature that minimizes log loss on held-out data."""

    def log_loss(temperature: float) -> float:
        return -np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    return min(np.geomspace(0.25, 4, 41).tolist(), key=log_loss)


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept mapping held-out scores to log odds."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.array([1.0, 0.0])
    minimize_adam(
        [coefs],
        lambda: [(sigmoid(inputs @ coefs) - targets) @ inputs],
        steps=300,
        rate=0.05,
    )
    return float(coefs[0]), float(coefs[1])
