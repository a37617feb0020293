"""A two-layer neural network for binary classification, with calibrated probabilities."""

from dataclasses import dataclass

import numpy as np

from clicktide.llm.fitting import fit_temperature, select_calibration_rows, softmax

HIDDEN_UNITS = 64

_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999

# Clip inputs to this many standard deviations so that one outlier feature cannot dominate a score.
_INPUT_LIMIT = 6


@dataclass
class Network:
    """Multilayer perceptron with standardised inputs, one ReLU hidden layer and two logits."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = HIDDEN_UNITS,
        seed: int = 0,
    ) -> "Network":
        """Train the network and calibrate its temperature on a holdout set.

        With no examples, the network always predicts a probability of 0.5.
        """
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
        parameters = [
            hidden_weights,
            np.zeros(hidden_units),
            np.zeros((hidden_units, 2)),
            np.zeros(2),
        ]
        if not len(features):
            return cls(np.zeros(num_features), np.ones(num_features), parameters)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, parameters)
        is_holdout = select_calibration_rows(labels)
        network._train(network._inputs(features[~is_holdout]), labels[~is_holdout], rng)
        _, logits = network._forward(network._inputs(features[is_holdout]))
        network.temperature = fit_temperature(logits, labels[is_holdout])
        return network

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class (label 1) for each example."""
        return softmax(self._forward(self._inputs(features))[1] / self.temperature)[
            :, 1
        ]

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale).clip(-_INPUT_LIMIT, _INPUT_LIMIT)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of mean cross-entropy plus weight decay for each parameter."""
        hidden_weights, _, output_weights, _ = self.parameters
        hidden, logits = self._forward(inputs)
        logits_grad = (softmax(logits) - np.eye(2)[labels]) / len(labels)
        hidden_grad = (logits_grad @ output_weights.T) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logits_grad + _WEIGHT_DECAY * output_weights,
            logits_grad.sum(axis=0),
        ]

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
        moments = [np.zeros((2, *param.shape)) for param in self.parameters]
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(inputs), size=_BATCH_SIZE)
            gradients = self._gradients(inputs[batch].astype(np.float64), labels[batch])
            bias_correction = (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            step_size = _LEARNING_RATE * bias_correction * (1 - step / _STEPS)
            for param, gradient, (first_moment, second_moment) in zip(
                self.parameters, gradients, moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
