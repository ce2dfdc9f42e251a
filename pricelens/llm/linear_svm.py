"""A linear support vector machine for a bounded training sample."""

from __future__ import annotations

import numpy as np


def fit_linear_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None,
                   penalty: float = 1e-2) -> np.ndarray:
    """Coefficients that separate rows with ``y`` 1 from those with -1 by the squared hinge loss.

    Each pass solves the least-squares problem of the rows inside the margin and
    goes towards its solution as far as the loss falls. Add a column of ones to
    ``x`` for an intercept.
    """
    weight = np.ones(len(y)) if weight is None else weight
    weight = weight / weight.sum()

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.maximum(0, 1 - y * (x @ w)) ** 2 + penalty * w @ w)

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(50):
        inside = y * (x @ w) < 1
        near = x[inside] * weight[inside, None]
        step = np.linalg.solve(near.T @ x[inside] + penalty * np.eye(x.shape[1]), near.T @ y[inside]) - w
        length = 1.0
        while length > 1e-3 and loss(w + length * step) >= now:
            length /= 2
        then = loss(w + length * step)
        if then > now * (1 - 1e-4):
            break
        w, now = w + length * step, then
    return w
