"""Sparse multinomial logistic regression, trained by FTRL-Proximal (McMahan et al., "Ad click prediction", 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The (feature indices, feature values) of one example.
SparseVector = tuple[np.ndarray, np.ndarray]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates and an elastic-net penalty.

    A weight is exactly 0 until the magnitude of its linear accumulator (``z`` in the paper) exceeds ``l1``.
    """

    rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.05
    l2: float = 0.05
    epochs: int = 2

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.smoothing + grad_norms) / self.rate + self.l2)

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on the examples in the order given and return weights of shape (features, classes)."""
        z = np.zeros(shape, np.float32)
        grad_norms = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(examples, labels, strict=True):
                prev_z = z.take(features, axis=0)
                prev_norms = grad_norms.take(features, axis=0)
                weights = self._weights(prev_z, prev_norms)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_norms[features] = new_norms = np.sqrt(prev_norms**2 + gradient**2)
                z[features] = (
                    prev_z + gradient - (new_norms - prev_norms) / self.rate * weights
                )
        return self._weights(z, grad_norms)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the softmax temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Targets are smoothed by one pseudo-example, as in Platt scaling. Otherwise a perfect model would get temperature 0.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    return float(
        min(
            np.geomspace(0.05, 20, 241),
            key=lambda temperature: -np.sum(
                targets * log_softmax(logits / temperature)
            ),
        )
    )
