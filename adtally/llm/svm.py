"""One-vs-one multiclass classification with linear support vector machines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from adtally.llm.network import sigmoid

_COST, _MAX_EPOCHS, _TOLERANCE = 1.0, 30, 0.01

# Sigmoid scale that maps a margin to a confidence: 0.5 at the decision boundary and 0.98 at the edge of the margin.
_SHARPNESS = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear SVM with one ``weights`` column per pair of ``classes``. A positive margin favors the pair's first."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, train_rows: np.ndarray
    ) -> OneVsOneClassifier:
        """Fit on the rows of ``features`` and ``labels`` indexed by ``train_rows``."""
        classes = np.unique(labels[train_rows])
        weights = []
        for positive, negative in combinations(classes, 2):
            pair_rows = train_rows[
                (labels[train_rows] == positive) | (labels[train_rows] == negative)
            ]
            # Use a slice when the pair covers every row, since fancy indexing would copy the whole matrix.
            pair_rows = slice(None) if len(pair_rows) == len(features) else pair_rows
            weights.append(
                _fit_binary_svm(
                    features[pair_rows],
                    np.where(labels[pair_rows] == positive, 1.0, -1.0),
                )
            )
        return cls(classes, np.reshape(weights, (-1, features.shape[1])).T)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its confidence, the minimum over that class's pairwise comparisons.

        The class with the most votes is chosen. Ties are broken by confidence, then by class order.
        """
        margins = features @ self.weights
        votes = np.zeros((len(self.classes), len(features)))
        confidence = np.ones_like(votes)
        for pair, margin in zip(combinations(range(len(self.classes)), 2), margins.T):
            for class_index, signed_margin in zip(pair, (margin, -margin)):
                votes[class_index] += signed_margin > 0
                confidence[class_index] = np.minimum(
                    confidence[class_index], sigmoid(_SHARPNESS * signed_margin)
                )
        predicted = np.argmax(votes + confidence / 2, axis=0)
        return self.classes[predicted], confidence[predicted, np.arange(len(features))]


def _fit_binary_svm(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    upper_bounds = _COST * len(signs) / (len(signs) + signs * signs.sum())
    squared_norms = np.einsum("ij,ij->i", features, features)
    weights = np.zeros(features.shape[1])
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        gradients = signs * (features @ weights.astype(features.dtype)) - 1
        active_set = np.flatnonzero(
            np.abs(np.clip(duals - gradients, 0, upper_bounds) - duals) > _TOLERANCE
        )
        if not len(active_set):
            break
        for i in rng.permutation(active_set):
            example = signs[i] * features[i]
            new_dual = min(
                max(duals[i] - (example @ weights - 1) / squared_norms[i], 0),
                upper_bounds[i],
            )
            weights += (new_dual - duals[i]) * example
            duals[i] = new_dual
    return weights
