"""Least squares as they stood at the end of each day, from sums that later deliveries correct.

A delivered line counts from the day it lands until the day another delivery of
it lands.  So each day adds the products of its new cars and takes away those of
the cars they replace, and the sums of all days before give the fit.  No day is
ever read twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfit.operators.current import LINE_KEY


def versions_by_day(lines: DataFrame, day: str = "day") -> DataFrame:
    """The last delivery of each line on each day, and ``until``, the next day on which the line was delivered (null: none)."""
    last = lines.groupBy(*LINE_KEY, day).agg(F.max(F.struct("landed_at", "line"))["line"].alias("line"))
    return last.withColumn("until", F.lead(day).over(Window.partitionBy(*LINE_KEY).orderBy(day)))


def daily_sums(rows: DataFrame, columns: Sequence[str], around: Sequence[float], since: dt.date | None = None) -> DataFrame:
    """Per day from ``since`` on: ``n`` rows gained, and the gain in the sums of values and of their products.

    ``rows`` have ``day`` and ``until``.  Values are taken around the given
    numbers, which should lie near their means to lose no digits.
    """
    changes = F.array(F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    values = [(F.col(c) - F.lit(float(x))).alias(f"v{k}") for k, (c, x) in enumerate(zip(columns, around))]
    changed = rows.select(*values, F.inline(changes)).where("day is not null")
    if since is not None:
        changed = changed.where(F.col("day") >= F.lit(since))
    pairs = combinations_with_replacement(range(len(columns)), 2)
    return changed.groupBy("day").agg(
        F.sum("sign").alias("n"),
        F.array(*[F.sum(F.col("sign") * F.col(f"v{k}")) for k in range(len(columns))],
                *[F.sum(F.col("sign") * F.col(f"v{a}") * F.col(f"v{b}")) for a, b in pairs]).alias("sums"))


def fit_from_sums(n: int, sums: np.ndarray, around: Sequence[float]) -> tuple[list[float], float | None] | None:
    """Intercept and weights of the last column on the others, and their R² (None for a constant label).

    None with fewer rows than coefficients.
    """
    k = len(around)
    if n < k:
        return None
    mean, products = sums[:k] / n, np.zeros((k, k))
    for value, (a, b) in zip(sums[k:], combinations_with_replacement(range(k), 2)):
        products[a, b] = products[b, a] = value / n - mean[a] * mean[b]
    scale = np.sqrt(np.maximum(np.diag(products), 0))
    scale[scale == 0] = 1.0
    products /= np.outer(scale, scale)
    w = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]
    error = products[-1, -1] - 2 * w @ products[:-1, -1] + w @ products[:-1, :-1] @ w
    r2 = float(1 - error / products[-1, -1]) if products[-1, -1] > 0 else None
    w = w * scale[-1] / scale[:-1]
    mean = mean + np.array(around)
    return [float(mean[-1] - w @ mean[:-1]), *w.tolist()], r2
