"""Sparse linear classifiers trained with follow-the-regularised-leader (FTRL-proximal).

Every coordinate has its own learning rate and the elastic-net penalty is applied when a
weight is read, so weights that carry no information stay exactly zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Penalty(NamedTuple):
    """Learning rate (``alpha``, ``beta``) and elastic-net strengths of a fit."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 1e-3


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def _weights(z: np.ndarray, n: np.ndarray, penalty: Penalty) -> np.ndarray:
    shrunk = np.sign(z) * penalty.l1 - z
    weights = shrunk / ((penalty.beta + np.sqrt(n)) / penalty.alpha + penalty.l2)
    return np.where(np.abs(z) > penalty.l1, weights, 0)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    slots: int,
    classes: int,
    penalty: Penalty = Penalty(),
    epochs: int = 3,
) -> np.ndarray:
    """Multinomial weights, one row for each feature slot and one column for each class.

    ``rows`` holds the distinct feature slots and values of each example. Slot 0 is the
    intercept and is added here; callers leave it free.
    """
    z = np.zeros((slots, classes), np.float32)
    n = np.zeros((slots, classes), np.float32)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slot, value = np.append(rows[i][0], 0), np.append(rows[i][1], 1).astype(np.float32)
            zs, ns = z[slot], n[slot]
            weights = _weights(zs, ns, penalty)
            error = softmax(value @ weights)
            error[targets[i]] -= 1
            gradient = value[:, None] * error[None, :]
            square = ns + gradient * gradient
            z[slot] = zs + gradient - (np.sqrt(square) - np.sqrt(ns)) / penalty.alpha * weights
            n[slot] = square
    return _weights(z, n, penalty).astype(np.float32)


def logits(rows: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """Class scores of examples in the form that ``fit`` takes."""
    scores = [value.astype(np.float32) @ weights[slot] + weights[0] for slot, value in rows]
    return np.array(scores, np.float32).reshape(len(rows), weights.shape[1])


def temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the scores that gives held-out examples the highest likelihood."""
    if not len(targets):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(targets)), targets] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
