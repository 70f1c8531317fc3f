"""A two-layer classifier with temperature-scaled probabilities (Guo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from watchweir.llm.training import sigmoid

_HIDDEN_UNITS = 32
_STEPS, _BATCH_ROWS = 3_000, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001
# Gaussian noise added to the standardised inputs to prevent overfitting on small samples.
_INPUT_NOISE = 0.5
# Every nth row of each class is held out from training to calibrate the temperature.
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


class MLPClassifier(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logistic output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward((inputs - self.center) / self.scale)[1] / self.temperature

    def _forward(self, standardised: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(standardised @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> MLPClassifier:
    """Train the network and calibrate it on a holdout split. Deterministic for the same rows in the same order."""
    is_calibration = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_calibration[
            np.flatnonzero(labels == label)[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ]
        ] = True
    network = _train_with_adam(inputs[~is_calibration], labels[~is_calibration])
    temperature = fit_temperature(
        network.logits(inputs[is_calibration]), labels[is_calibration]
    )
    return network._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of ``logits``, or 1 for empty input.

    Platt's smoothed targets prevent overconfidence on a small, perfectly separable sample.
    """
    if not len(labels):
        return 1.0
    targets = np.where(
        labels == 1, 1 - 1 / (np.sum(labels == 1) + 2), 1 / (np.sum(labels == 0) + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(inputs: np.ndarray, labels: np.ndarray) -> MLPClassifier:
    """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    num_features = inputs.shape[1]
    parameters = [
        rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = MLPClassifier(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, *parameters)
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = (inputs[batch_indices] - network.center) / network.scale + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, num_features)
        )
        hidden, logits = network._forward(batch)
        output_errors = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_errors = np.outer(output_errors, network.output_weights) * (hidden > 0)
        gradients = [
            batch.T @ hidden_errors + _WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ output_errors + _WEIGHT_DECAY * network.output_weights,
            output_errors.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
