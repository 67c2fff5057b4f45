"""Unpenalised binomial logistic regression by Newton's method on aggregates.

Every Newton step is one Spark aggregate over the (cached) training rows: it
computes the gradient and the Hessian of the log-likelihood at the current
coefficients, which enter the plan as literals.  Features are standardised
inside the expressions for conditioning, and the result is mapped back to
the original units.  With a handful of features the driver only solves a
small linear system per step; convergence is quadratic, so a few passes reach
the likelihood maximiser to near machine precision.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfit.operators.linear import INTERCEPT, Coefficients, linear_predictor


def _softplus(m: Column) -> Column:
    return F.when(m > 30, m).otherwise(F.log1p(F.exp(m)))


def _newton_sums(data: DataFrame, design: list[Column], margin: Column) -> dict:
    """One pass: log-likelihood, gradient and Hessian (upper triangle) at ``margin``."""
    y = F.col("_y")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    w = p * (F.lit(1.0) - p)
    r = y - p
    n = len(design)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("pos"),
            F.sum(y * margin - _softplus(margin)).alias("ll")]
    aggs += [F.sum(r * design[a]).alias(f"g{a}") for a in range(n)]
    aggs += [F.sum(w * design[a] * design[b]).alias(f"h{a}_{b}") for a in range(n) for b in range(a, n)]
    return data.agg(*aggs).first().asDict()


def _unpack(row: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    grad = np.array([row[f"g{a}"] for a in range(n)], dtype=float)
    hess = np.zeros((n, n))
    for a in range(n):
        for b in range(a, n):
            hess[a, b] = hess[b, a] = row[f"h{a}_{b}"]
    return grad, hess


def fit_logistic(df: DataFrame, label: str, features: Sequence[str],
                 max_iter: int = 100, tol: float = 1e-4) -> Coefficients:
    """Maximum-likelihood coefficients ``[("intercept", b), (feature, w), ...]``.

    Label 1.0 is the positive class.  Raises ValueError when there are no rows
    or only one class, where the maximiser does not exist, and when the steps don't
    settle within ``max_iter`` passes, as with classes that the features separate.

    Newton converges quadratically, so iteration stops once a step (in
    standardised units) is below ``tol``: the step just taken leaves an error
    of order tol² (1e-8 by default).  The first pass is taken at all coefficients zero, where
    every row has the same weight: its Hessian gives the feature means and
    deviations used to standardise the later passes, and, mapped into those
    units, its gradient and Hessian give the first Newton step.
    """
    k = len(features)
    data = df.select(F.when(F.col(label) == 1.0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("_y"),
                     *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Pass 1: probability 1/2 everywhere, weights 1/4, raw features.
        raw = [F.lit(1.0)] + [F.col(f"_x{i}") for i in range(k)]
        first = _newton_sums(data, raw, F.lit(0.0))
        n, pos = first["n"], first["pos"] or 0.0
        if n == 0:
            raise ValueError("logistic fit needs at least one row; the input is empty")
        if pos == 0 or pos == n:
            raise ValueError("logistic fit needs both classes; the labels hold only one")
        g_raw, h_raw = _unpack(first, k + 1)
        moments = h_raw / 0.25 / n                      # E[1], E[x_j], E[x_j x_k]
        mean = moments[0, 1:].copy()
        var = np.maximum(np.diag(moments)[1:] - mean ** 2, 0.0)
        scale = np.sqrt(var)
        scale[scale == 0.0] = 1.0
        z = [(F.col(f"_x{i}") - F.lit(float(mean[i]))) / F.lit(float(scale[i])) for i in range(k)]
        design = [F.lit(1.0)] + z
        # The same pass, seen in standardised units (z = A x), is the first Newton
        # step from zero: gradient A g and Hessian A H A'.
        a = np.eye(k + 1)
        a[1:, 0] = -mean / scale
        a[1:, 1:] = np.diag(1.0 / scale)
        step = np.linalg.lstsq(a @ h_raw @ a.T, a @ g_raw, rcond=None)[0]
        beta = step.copy()
        last_ll = first["ll"]
        for _ in range(max_iter):
            margin = F.lit(float(beta[0]))
            for i in range(k):
                margin = margin + F.lit(float(beta[i + 1])) * z[i]
            row = _newton_sums(data, design, margin)
            ll = row["ll"]
            if ll < last_ll - 1e-12 * abs(last_ll) and np.any(step):
                # The full step overshot: retreat halfway and evaluate again.
                step = step / 2.0
                beta = beta - step
                continue
            last_ll = ll
            grad, hess = _unpack(row, k + 1)
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            beta = beta + step
            if np.max(np.abs(step)) < tol:
                break
        else:
            raise ValueError(f"logistic fit didn't converge in {max_iter} passes; do the features separate the classes?")
    finally:
        data.unpersist()
    weights = beta[1:] / scale
    intercept = beta[0] - float(np.sum(beta[1:] * mean / scale))
    return [(INTERCEPT, float(intercept))] + [(f, float(v)) for f, v in zip(features, weights)]


def logistic_columns(coefficients: Coefficients) -> tuple[Column, Column, Column]:
    """margin, probability and predicted class (1.0 when probability > 0.5)."""
    margin = linear_predictor(coefficients)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    prediction = F.when(probability > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return margin, probability, prediction


def logistic_scores(coefficients: Coefficients) -> list[Column]:
    """The columns of ``logistic_columns`` named margin, probability, prediction."""
    margin, probability, prediction = logistic_columns(coefficients)
    return [margin.alias("margin"), probability.alias("probability"), prediction.alias("prediction")]
