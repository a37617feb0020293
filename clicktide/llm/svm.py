"""Linear support vector machines with one-vs-one multiclass classification."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from clicktide.llm.fitting import fit_temperature, softmax

_NEWTON_STEPS = 12
_CONJUGATE_GRADIENT_STEPS = 25
_TOLERANCE = 1e-3


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a class-balanced linear SVM to labels of +1 and -1, and return its weights.

    Minimises ``|w|^2 / 2 + cost * sum(hinge^2)`` using Newton's method in the primal (Keerthi and
    DeCoste, 2005). There is no intercept, so one feature should be constant.
    """
    labels = labels.astype(features.dtype)
    class_frequency = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    sample_costs = (cost / class_frequency).astype(features.dtype)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(_NEWTON_STEPS):
        hinge_losses = np.maximum(1 - labels * (features @ weights), 0)
        neg_gradient = (sample_costs * labels * hinge_losses) @ features - weights
        step = _newton_step(features, sample_costs * (hinge_losses > 0), neg_gradient)
        prev_loss = objective(weights)
        while (new_loss := objective(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if new_loss >= (1 - _TOLERANCE) * prev_loss:
            break
    return weights


def _newton_step(
    features: np.ndarray, sample_costs: np.ndarray, neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve ``(I + X' diag(sample_costs) X) step = neg_gradient`` by conjugate gradients."""
    step = np.zeros_like(neg_gradient)
    residual = neg_gradient
    direction = neg_gradient
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (squared_error := residual @ residual) <= _TOLERANCE**2 * (
            neg_gradient @ neg_gradient
        ):
            break
        hessian_product = direction + (sample_costs * (features @ direction)) @ features
        step_size = squared_error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / squared_error * direction
    return step


@dataclass
class OneVersusOne:
    """Multiclass classifier with one binary SVM per pair of classes, in ``combinations`` order."""

    classes: int
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_holdout: np.ndarray,
        cost: float,
    ) -> "OneVersusOne":
        """Fit to zero-based labels, ignoring -1. Holdout examples are used only for calibration."""
        num_classes = int(labels.max()) + 1
        pair_weights = []
        for pos_class, neg_class in combinations(range(num_classes), 2):
            mask = ~is_holdout & ((labels == pos_class) | (labels == neg_class))
            pair_weights.append(
                fit_svm(
                    features[mask], np.where(labels[mask] == pos_class, 1, -1), cost
                )
            )
        model = cls(
            num_classes,
            np.reshape(pair_weights, (-1, features.shape[1])).astype(np.float64),
        )
        mask = is_holdout & (labels >= 0)
        model.temperature = fit_temperature(
            model._duels(features[mask])[1], labels[mask]
        )
        return model

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its probability. Margins break ties."""
        votes, margins = self._duels(features)
        probabilities = softmax(margins / self.temperature)
        predictions = (2 * votes + probabilities).argmax(axis=1)
        return predictions, probabilities[np.arange(len(features)), predictions]

    def _duels(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote count and minimum pairwise margin (capped at 0) per example and class."""
        pos_class, neg_class = np.triu_indices(self.classes, 1)
        margins = np.zeros((len(features), self.classes, self.classes))
        margins[:, pos_class, neg_class] = features @ self.weights.T
        margins[:, neg_class, pos_class] = -margins[:, pos_class, neg_class]
        return (margins > 0).sum(axis=2), margins.min(axis=2)
