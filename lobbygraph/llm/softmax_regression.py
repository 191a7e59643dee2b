"""Sparse multinomial logistic regression: FTRL-Proximal training and temperature calibration.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), and Guo et al., "On
Calibration of Modern Neural Networks" (2017).
"""

from bisect import bisect
from dataclasses import dataclass

import numpy as np

from lobbygraph.llm.ngram_features import SparseRows

TEMPERATURES = np.geomspace(0.02, 50, 321)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-weight learning rates and an elastic-net penalty."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on the rows at ``train_indices`` and return weights by feature and class. Most are exactly 0."""
        linear_terms = np.zeros(shape, np.float32)
        squared_grads = np.zeros(shape, np.float32)
        self.descend(linear_terms, squared_grads, rows, labels, train_indices)
        return self.weights(linear_terms, squared_grads)

    def descend(
        self,
        linear_terms: np.ndarray,
        squared_grads: np.ndarray,
        rows: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
    ) -> None:
        """Continue training on the rows at ``train_indices``, updating ``linear_terms`` and ``squared_grads`` in place."""
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row_index in rng.permutation(train_indices):
                features, values = rows.row(row_index)
                active_linear_terms = linear_terms.take(features, axis=0)
                active_squared_grads = squared_grads.take(features, axis=0)
                weights = self.weights(active_linear_terms, active_squared_grads)
                errors = softmax(values @ weights)
                errors[labels[row_index]] -= 1
                gradient = np.outer(values, errors)
                new_squared_grads = active_squared_grads + gradient * gradient
                sigma = (
                    np.sqrt(new_squared_grads) - np.sqrt(active_squared_grads)
                ) / self.alpha
                linear_terms[features], squared_grads[features] = (
                    active_linear_terms + gradient - sigma * weights,
                    new_squared_grads,
                )

    def weights(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = linear_terms - np.clip(linear_terms, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(logits))


def temperature_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the total log loss against the labels and against uniform targets for each of ``TEMPERATURES``."""
    log_probs_by_temperature = (
        log_softmax(logits / temperature) for temperature in TEMPERATURES
    )
    return -np.array(
        [
            (
                log_probs[np.arange(len(labels)), labels].sum(),
                log_probs.mean(axis=1).sum(),
            )
            for log_probs in log_probs_by_temperature
        ]
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed as if there were one extra example of unknown class. Otherwise a perfectly
    classified set would push every predicted class's probability to 1.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    targets = (
        num_examples * (labels[:, None] == np.arange(num_classes)) + 1 / num_classes
    ) / (num_examples + 1)

    def loss(index: int) -> float:
        return -(targets * log_softmax(logits / TEMPERATURES[index])).sum()

    # The loss is unimodal, so binary search for the first index at which it stops decreasing.
    return float(
        TEMPERATURES[
            bisect(
                range(len(TEMPERATURES) - 1),
                False,
                key=lambda i: loss(i + 1) >= loss(i),
            )
        ]
    )
