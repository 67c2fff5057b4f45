"""Quantile sketches that are stored once and merged for any period.

A sketch of a day's values never changes, so summaries of a month or a year read
a few kilobytes for each day and not the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size parameter: quantiles of a sketch, merged or not, are off by less than 0.5% of the rows in 99% of cases.
SIZE = 1024


def column_sketches(rows: DataFrame, columns: Sequence[str], by: Sequence[str | Column]) -> DataFrame:
    """``by``, column_name, n (values) and sketch.  Null values are left out, and columns without any value in a group."""
    values = rows.select(*by, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    names = values.columns[:-1]
    return values.where("value is not null").groupBy(*names).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SIZE).alias("sketch"))


def merged_quantiles(sketches: DataFrame, by: Sequence[str | Column], quantiles: dict[str, float]) -> DataFrame:
    """``by``, n and one column for each named quantile, from all sketches of a group."""
    merged = sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("*", *[F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(name) for name, q in quantiles.items()]).drop("sketch")
