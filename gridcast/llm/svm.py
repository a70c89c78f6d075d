"""A linear support vector machine for small training sets."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 30, seed: int = 0) -> np.ndarray:
    """Weights of the rows' columns, then the bias, by dual coordinate descent on the squared hinge loss.

    Classes count equally, however many rows each has.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, max(1, positive.sum()), max(1, (~positive).sum())) * 2 / len(x)
    ridge = share / (2 * cost)
    size = np.einsum("ij,ij->i", x, x) + ridge
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            old = alpha[i]
            alpha[i] = max(0.0, old - (y[i] * (x[i] @ weights) - 1 + ridge[i] * old) / size[i])
            if alpha[i] != old:
                weights += (alpha[i] - old) * y[i] * x[i]
    return weights
