"""Chart data as counts: features binned on an equal-width grid.

Instead of sending every point to a plotting library, the table is reduced to
counts per cell.  Feature values are unpivoted to (feature, x, y) rows, each
feature's bounds come from one aggregate (a table with one row per feature,
joined by broadcast), and cells are counted with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 20


def bin_index(v: Column, lo: Column, hi: Column, bins: int = BINS) -> Column:
    """0 when hi = lo, else min(bins - 1, floor(bins·(v - lo)/(hi - lo)))."""
    scaled = F.floor(F.try_divide(F.lit(float(bins)) * (v - lo), hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.lit(bins - 1), scaled)).cast("int")


def _pairs(df: DataFrame, features: Sequence[str], y: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"),
                              F.col(y).cast("double").alias("y")) for f in features])
    return (df.select(F.inline(rows))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def joint_grid(df: DataFrame, features: Sequence[str], y: str, bins: int = BINS) -> DataFrame:
    """feature, x_bin, y_bin, n: joint counts of each feature against ``y``.

    For each feature only rows where both values are present are used, and the
    bounds of both axes are taken over those rows.
    """
    pairs = _pairs(df, features, y)
    bounds = pairs.groupBy("feature").agg(
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"), F.max("y").alias("y_hi"))
    cells = pairs.join(F.broadcast(bounds), "feature").select(
        "feature",
        bin_index(F.col("x"), F.col("x_lo"), F.col("x_hi"), bins).alias("x_bin"),
        bin_index(F.col("y"), F.col("y_lo"), F.col("y_hi"), bins).alias("y_bin"))
    return cells.groupBy("feature", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def class_grid(df: DataFrame, features: Sequence[str], label: str, bins: int = BINS) -> DataFrame:
    """feature, x_bin, label, n: counts per binned feature value and class."""
    pairs = _pairs(df, features, label)
    bounds = pairs.groupBy("feature").agg(F.min("x").alias("x_lo"), F.max("x").alias("x_hi"))
    cells = pairs.join(F.broadcast(bounds), "feature").select(
        "feature",
        bin_index(F.col("x"), F.col("x_lo"), F.col("x_hi"), bins).alias("x_bin"),
        F.col("y").alias("label"))
    return cells.groupBy("feature", "x_bin", "label").agg(F.count(F.lit(1)).alias("n"))
