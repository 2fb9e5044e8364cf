"""Follow-the-regularised-leader (FTRL-proximal) training of sparse linear models.

Every coordinate has its own learning rate, which falls with the squared
gradients it has seen. The L1 penalty keeps a weight at exactly zero until
its evidence outweighs the penalty, so trained models are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Rates:
    """alpha, beta: learning rate alpha / (beta + root of summed squared gradients); l1, l2: elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, classes: int,
    rates: Rates, passes: int, seed: int = 7,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (size x classes) and biases of a softmax model over sparse rows.

    A row is its feature numbers, each once, and their values. Two classes
    give the usual logistic regression: the difference of the two columns.
    """
    z, n = np.zeros((size, classes)), np.zeros((size, classes))
    bias, bias_n = np.zeros(classes), np.ones(classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * rates.l1 - z
        return np.where(np.abs(z) > rates.l1, shrunk / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            error = softmax(x @ w + bias)
            error[labels[i]] -= 1
            g = x[:, None] * error
            grown = ni + g * g
            z[at] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / rates.alpha * w
            n[at] = grown
            bias_n += error * error
            bias -= rates.alpha * error / (rates.beta + np.sqrt(bias_n))
    return weights(z, n), bias
