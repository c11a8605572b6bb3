"""Follow-the-regularised-leader (FTRL-proximal) training of sparse linear models."""

from __future__ import annotations

import numpy as np


class FtrlModel:
    """Softmax (or, with one output, logistic) regression with per-coordinate rates.

    ``l1`` keeps weights of uninformative features at exactly zero, ``l2``
    shrinks the others.  Feature 0 to ``width - 1``; the last column is the
    intercept.
    """

    def __init__(self, width: int, outputs: int, rate: float = 0.3, smoothing: float = 1.0,
                 l1: float = 0.5, l2: float = 1.0) -> None:
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.sums = np.zeros((outputs, width + 1))
        self.squares = np.zeros((outputs, width + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[:, at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[:, at])) / self.rate + self.l2)

    def learn(self, features: np.ndarray, values: np.ndarray, target: np.ndarray) -> None:
        """One step on one example: distinct features, their values, one target per output."""
        at = np.append(features, self.sums.shape[1] - 1)
        x = np.append(values, 1.0)
        weights = self.weights(at)
        errors = probabilities(weights @ x) - target
        gradient = errors[:, None] * x
        squares = self.squares[:, at]
        grown = squares + gradient ** 2
        self.sums[:, at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[:, at] = grown


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis; with one output, the logistic function."""
    if scores.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -60, 60)))
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)
