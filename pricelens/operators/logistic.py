"""Regularised multinomial logistic regression by Newton's method.

Each step is one pass over the rows: every task adds up the loss, its gradient and its
curvature, and the driver solves for the next coefficients. A handful of passes reaches the
optimum, and only sums travel, a few thousand numbers for each task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import DesignMatrix
from .networks import NetworkModel, layer_weights
from .training import design_stages

# The functions that run in tasks travel by value, so executors need NumPy and
# Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "(intercept)"


def summed_loss(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The summed loss of rows (features, class), its gradient and its second derivatives.

    ``weights`` has a line for each class, its intercept last. Rows with a gap are left out.
    """
    classes, width = weights.shape

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature = 0.0, np.zeros((classes, width)), np.zeros((classes, width, classes, width))
        for part in parts:
            x = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            complete = ~np.isnan(x).any(axis=1)
            x = np.column_stack([x, np.ones(len(x))])[complete]
            y = part.column(1).to_numpy(zero_copy_only=False)[complete]
            scores = x @ weights.T
            scores -= scores.max(axis=1, keepdims=True)
            p = np.exp(scores)
            total = p.sum(axis=1, keepdims=True)
            p /= total
            true = np.arange(classes) == y[:, None]
            loss += float(np.log(total).sum() - scores[true].sum())
            gradient += (p - true).T @ x
            for a in range(classes):
                for b in range(a + 1):
                    block = (x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
                    curvature[a, :, b] += block
                    if a != b:
                        curvature[b, :, a] += block
        yield pa.RecordBatch.from_arrays([pa.array([[loss, *gradient.ravel(), *curvature.ravel()]])], ["sums"])

    parts = rows.mapInArrow(add_up, "sums array<double>").toArrow()["sums"]
    sums, n = np.sum([s.values.to_numpy() for s in parts], axis=0), weights.size
    return float(sums[0]), sums[1:n + 1], sums[n + 1:].reshape(n, n)


def fit_logistic(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                 C: float = 0.5, max_iter: int = 1000, tol: float = 1e-10) -> tuple[PipelineModel, list[str]]:
    """L2-regularised multinomial logistic regression minimising ``C * sum(loss) + 0.5 * |W|^2``.

    Intercepts are not penalised and sum to 0. Features are the design matrix (scaled
    numerics, then one-hot blocks) fitted on ``rows``, which are read in every step; rows
    without a value in each are not fitted. Returns the pipeline and the design names.
    """
    design = DesignMatrix.fit(rows, numeric, categorical)
    columns, names = design.sql_columns(), design.names()
    classes = max(2, 1 + int(rows.agg(F.max(label)).first()[0] or 0))
    data = rows.where(F.col(label).isNotNull()).select(
        F.array(*[F.coalesce(F.expr(c).cast("double"), F.lit(float("nan"))) for c in columns]).alias("x"),
        F.col(label).cast("int").alias("y"))
    weights, step = np.zeros((classes, len(names) + 1)), None
    penalised = np.ones_like(weights)
    penalised[:, -1] = 0
    # all intercepts can move together without any effect; this keeps their sum at 0
    together = np.outer(1 - penalised.ravel(), 1 - penalised.ravel())
    value = np.inf
    for _ in range(max_iter):
        loss, gradient, curvature = summed_loss(data, weights)
        now = C * loss + 0.5 * float((penalised * weights ** 2).sum())
        if now > value + 1e-9 * abs(value):
            step = step / 2
            weights = weights - step
            continue
        value = now
        gradient = C * gradient + (penalised * weights).ravel()
        step = -np.linalg.solve(C * curvature + np.diag(penalised.ravel()) + together, gradient).reshape(weights.shape)
        weights = weights + step
        if -gradient @ step.ravel() <= tol * max(1.0, value):
            break
    model = NetworkModel(sizes=[len(names), classes], weights=[*weights[:, :-1].T.ravel().tolist(), *weights[:, -1].tolist()])
    return PipelineModel(stages=[*design_stages(columns), model]), names


def logistic_coefficients(model: PipelineModel, names: Sequence[str]) -> list[tuple[int, str, float]]:
    """(class, feature, weight) rows of a fitted logistic pipeline, intercepts included."""
    fitted = model.stages[-1]
    [(matrix, intercepts)] = layer_weights(np.array(fitted.getOrDefault("weights")), fitted.getOrDefault("sizes"))
    return [(c, name, float(weight)) for c in range(len(intercepts))
            for name, weight in zip([INTERCEPT, *names], [intercepts[c], *matrix[:, c]])]
