"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_MAX_Z_SCORE = 4
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        group_sizes: Sequence[int],
        seed: int = 42,
    ) -> Network:
        """Train on a stratified 80% split and calibrate the temperature on the remaining 20%.

        If either class is missing, the model always predicts the smoothed positive rate.

        Args:
            group_sizes: the sizes of consecutive feature groups. Each group is scaled to the same
                total variance, so that a large group does not dominate one informative feature.
        """
        num_features = features.shape[1]
        if len(np.unique(labels)) < 2:
            prior_logit = np.log(
                [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]
            )
            zero_params = np.zeros((num_features, 1)), np.zeros(1), np.zeros(1)
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                *zero_params,
                output_bias=prior_logit,
            )

        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            is_holdout[
                class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
            ] = True
        variances = np.add.reduceat(
            features.var(axis=0), np.cumsum([0, *group_sizes[:-1]])
        )
        centre = features.mean(axis=0)
        scale = np.repeat(np.sqrt(variances) + 1e-3, group_sizes)
        inputs = _standardise(features[~is_holdout], centre, scale)
        network = cls(centre, scale, *_train(inputs, labels[~is_holdout], seed))
        logits = network.logits(features[is_holdout])
        return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = _standardise(features, self.centre, self.scale)
        hidden = inputs @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed as in Platt scaling. Otherwise a small, perfectly classified sample would
    push the probabilities to 0 and 1.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _standardise(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return z-scores, clipped so one outlier (e.g. an empty text) cannot skew the temperature."""
    return np.clip((features - centre) / scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)


def _train(inputs: np.ndarray, labels: np.ndarray, seed: int) -> list[np.ndarray]:
    """Minimise log loss using mini-batch Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    w1 = rng.normal(0, 0.1, (inputs.shape[1], _HIDDEN_UNITS))
    w2 = rng.normal(0, 0.1, _HIDDEN_UNITS)
    parameters = [w1, b1 := np.zeros(_HIDDEN_UNITS), w2, b2 := np.zeros(1)]
    first_moments, second_moments = (
        [np.zeros_like(x) for x in parameters] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
        batch = inputs[batch_indices]
        hidden = np.maximum(batch @ w1 + b1, 0)
        errors = (sigmoid(hidden @ w2 + b2) - labels[batch_indices]) / _BATCH_SIZE
        hidden_errors = np.outer(errors, w2) * (hidden > 0)
        gradients = (
            batch.T @ hidden_errors + _WEIGHT_DECAY * w1,
            hidden_errors.sum(axis=0),
            errors @ hidden + _WEIGHT_DECAY * w2,
            errors.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
    return parameters
