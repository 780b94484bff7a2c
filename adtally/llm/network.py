"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS, _BATCH, _LEARNING_RATE = 1200, 256, 0.01
_FOLDS = 3
_TEMPERATURE_GRID = np.geomspace(1 / 4, 8, 101)

# Precision of the Gaussian prior on the weights (L2 regularization). Its effect shrinks as the training set grows.
_PRIOR = 4.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one hidden ReLU layer and a logit divided by ``temperature``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of the positive class."""
        return (
            _forward(self.weights, (features - self.mean) / self.scale)[1]
            / self.temperature
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.logits(features))


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train on all examples and fit the temperature on out-of-fold logits from cross-validation.

    If either class is missing, the network always predicts the Laplace-smoothed positive rate.
    """
    network = _train(features, labels)
    if min(labels.sum(), len(labels) - labels.sum()) < _FOLDS:
        return network
    oof_logits = np.empty(len(labels))
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    for fold in range(_FOLDS):
        held_out = folds == fold
        oof_logits[held_out] = _train(features[~held_out], labels[~held_out]).logits(
            features[held_out]
        )
    return replace(network, temperature=fit_temperature(oof_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss.

    Labels are smoothed as in Platt scaling to avoid overconfidence on separable data.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, decay: float
) -> list[np.ndarray]:
    w1, _, w2, _ = weights
    hidden, logits = _forward(weights, inputs)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, w2) * (hidden > 0)
    return [
        inputs.T @ d_hidden + decay * w1,
        d_hidden.sum(axis=0),
        d_logits @ hidden + decay * w2,
        d_logits.sum(),
    ]


def _train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Minimize the log loss with Adam, using a fixed seed."""
    (n_samples, n_features), rng = features.shape, np.random.default_rng(0)
    prior_odds = (labels.sum() + 1) / (n_samples - labels.sum() + 1)
    w1 = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    weights = [
        w1,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.log([prior_odds]),
    ]
    if labels.sum() in (0, n_samples):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    network = Network(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    inputs = (features - network.mean) / network.scale
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(n_samples, size=_BATCH)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(
            weights, inputs[batch], labels[batch], _PRIOR / n_samples
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
