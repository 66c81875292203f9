"""Gradient descent utilities shared by the classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). ``learning_rate`` may be an array."""

    def __init__(self, weights: np.ndarray, learning_rate: float | np.ndarray):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update to the weights."""
        gradient = gradient.astype(self._weights.dtype, copy=False)
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.05 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-8
        self._weights -= self._rate / (1 - 0.9**self._steps) * self._mean / denominator
