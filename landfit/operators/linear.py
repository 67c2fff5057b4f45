"""Least-squares regression from one pass of sufficient statistics.

The fit reads the data once: one aggregate computes the count, the means and
the population covariances of every feature pair and of each feature with
the label.  Spark merges those moments across partitions with numerically
stable updates, and only the small covariance matrix reaches the driver,
where the normal equations are solved.  No row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = "term string, coefficient double"

Coefficients = list[tuple[str, float]]


def fit_least_squares(df: DataFrame, label: str, features: Sequence[str]) -> Coefficients:
    """Ordinary least squares with an intercept and no penalty.

    Returns ``[("intercept", b), (feature, w), ...]`` in feature order.
    Repeated rows each count.  Raises ValueError when there are no rows.  When
    features are collinear the minimum-norm solution is returned.
    """
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my")]
    aggs += [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}")
             for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(f, label).alias(f"cy{i}") for i, f in enumerate(features)]
    row = df.agg(*aggs).first()
    if row is None or row["n"] == 0:
        raise ValueError("least-squares fit needs at least one row; the input is empty")
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    cxy = np.array([row[f"cy{i}"] for i in range(k)])
    means = np.array([row[f"m{i}"] for i in range(k)])
    w = np.linalg.lstsq(cov, cxy, rcond=None)[0]
    b = row["my"] - float(w @ means)
    return [(INTERCEPT, float(b))] + [(f, float(v)) for f, v in zip(features, w)]


def cross_validated_r2(df: DataFrame, label: str, features: Sequence[str], fold: Column) -> list[tuple[tuple[str, ...], float | None]]:
    """Cross-validated R² of the least-squares fit for every non-empty subset of the features.

    One aggregate takes the moments of each fold.  Moments add up, so the fits
    on the other folds and the squared errors on this one all follow from them
    and the data are read once, however many subsets there are.  R² is around
    the mean of all rows, and None when the label is constant.
    """
    columns = [*features, label]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    rows = df.groupBy(fold.alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()
    if not rows:
        raise ValueError("cross-validation needs at least one row; the input is empty")
    n = np.array([row["n"] for row in rows], float)
    means = np.array([[row[f"m{i}"] for i in range(len(columns))] for row in rows])
    means -= n @ means / n.sum()
    # Sums of products of (1, features, label), the latter around their means over all rows.
    sums = np.empty((len(rows), len(columns) + 1, len(columns) + 1))
    for row, count, mean, out in zip(rows, n, means, sums):
        one = np.array([1.0, *mean])
        out[:] = count * np.outer(one, one)
        for i, j in pairs:
            out[i + 1, j + 1] += count * row[f"c{i}_{j}"]
            out[j + 1, i + 1] = out[i + 1, j + 1]
    total = sums.sum(0)
    found = []
    for size in range(1, len(features) + 1):
        for subset in combinations(range(len(features)), size):
            x, error = [0, *(i + 1 for i in subset)], 0.0
            for own in sums:
                rest = total - own
                scale = np.sqrt(np.diag(rest)[x])
                scale[scale == 0] = 1.0
                fit = np.linalg.lstsq(rest[np.ix_(x, x)] / np.outer(scale, scale), rest[x, -1] / scale, rcond=None)[0] / scale
                error += own[-1, -1] - 2 * fit @ own[x, -1] + fit @ own[np.ix_(x, x)] @ fit
            found.append((tuple(features[i] for i in subset), float(1 - error / total[-1, -1]) if total[-1, -1] > 0 else None))
    return found


def coefficient_table(spark: SparkSession, coefficients: Coefficients) -> DataFrame:
    """The coefficient list as a (term, coefficient) DataFrame."""
    return spark.createDataFrame(coefficients, COEFFICIENT_SCHEMA)


def linear_predictor(coefficients: Coefficients) -> Column:
    """intercept + Σ coefficient × column, added in term order."""
    terms = dict(coefficients)
    expr = F.lit(float(terms[INTERCEPT]))
    for term, value in coefficients:
        if term != INTERCEPT:
            expr = expr + F.lit(float(value)) * F.col(term)
    return expr


def r2(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """n and 1 - SSE/SST around the mean of the same rows (null if undefined)."""
    resid = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.try_divide(F.sum(resid * resid),
                                    F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
    )
