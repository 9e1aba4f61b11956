"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Chains are concatenated, and ``offsets`` holds the start of each. With two labels, each forward-backward message
reduces to a scalar: the log odds of label 1.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _forward(emissions: np.ndarray, offsets: np.ndarray, coupling: float) -> np.ndarray:
    """Compute the log odds at each position given the chain up to that position, vectorised across chains."""
    log_odds = emissions.copy()
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
        positions += 1
    return log_odds


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights`` for each label 1 and ``coupling`` for each pair of equal adjacent labels.

    With a bias feature and start- and end-of-chain features, this is as expressive as a full transition matrix.
    """

    weights: np.ndarray
    coupling: float

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emissions = features @ self.weights
        backward = _forward(
            emissions[::-1], offsets[-1] - offsets[::-1], self.coupling
        )[::-1]
        return emissions, _forward(emissions, offsets, self.coupling), backward

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its entire chain."""
        emissions, forward, backward = self._messages(features, offsets)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient with respect to [*weights, coupling]."""
        emissions, forward, backward = self._messages(features, offsets)
        is_last = np.isin(np.arange(len(labels)) + 1, offsets)
        left_indices = np.flatnonzero(~is_last)
        left = forward[left_indices]
        right = backward[left_indices + 1]
        log_partition = (
            np.logaddexp(left, self.coupling).sum()
            + np.logaddexp(forward[is_last], 0).sum()
        )
        agreements = np.count_nonzero(labels[left_indices] == labels[left_indices + 1])
        expected = _sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()
        gradient = np.append(
            (_sigmoid(forward + backward - emissions) - labels) @ features,
            expected - agreements,
        )
        return (
            log_partition - emissions[labels].sum() - self.coupling * agreements,
            gradient,
        )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth, strictly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if value - trial[0] <= 1e-5 * value:
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial


def fit_chain_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float
) -> ChainCrf:
    """Fit a CRF to boolean labels by maximum likelihood, with the L2 term ``penalty * ||params||^2 / 2``."""
    scale = max(len(labels), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = ChainCrf(params[:-1], params[-1]).loss(
            features, offsets, labels
        )
        return (loss + penalty * params @ params / 2) / scale, (
            gradient + penalty * params
        ) / scale

    params = _minimise(objective, np.zeros(features.shape[1] + 1))
    return ChainCrf(params[:-1], float(params[-1]))
