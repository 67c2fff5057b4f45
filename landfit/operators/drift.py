"""Months in which a feature's values are spread differently than before."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfit.operators.roc import running_sums

#: Times the square root of 1/n + 1/m, the distance that samples of equal origin exceed in 5% of cases.
LEVEL = 1.36


def drift_by_month(rows: DataFrame, features: Sequence[str], month: str = "month") -> DataFrame:
    """feature, month, n, n_before, distance and drifted, for every month that has rows.

    ``distance`` is Kolmogorov and Smirnov's: the greatest gap between the share
    of the month's rows up to a value and that share among all earlier rows.
    Rows are counted by value and month first; each month then compares its
    counts with those before it, which takes work in proportion to the distinct
    values and the square of the number of months.  Null values are left out.
    The first month has no distance and hasn't drifted.
    """
    values = rows.select(F.col(month).alias("of"), F.inline(F.array(*[F.struct(F.lit(x).alias("feature"), F.col(x).cast("double").alias("score")) for x in features])))
    counts = values.where(F.col("score").isNotNull()).groupBy("feature", "score", "of").agg(F.count("*").alias("n"))
    by_value = counts.groupBy("feature", "score").agg(F.collect_list(F.struct("of", "n")).alias("months"))  # one entry a month
    months = [x[0] for x in counts.select("of").distinct().orderBy("of").collect()]
    by_value = by_value.withColumn("month", F.explode(F.lit(months) if months else F.array().cast("array<date>")))

    def total(which: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("months", which), F.lit(0).cast("long"), lambda n, x: n + x["n"])

    counts = by_value.select("feature", "month", "score", total(lambda x: x["of"] == F.col("month")).alias("pos"), total(lambda x: x["of"] < F.col("month")).alias("neg"))
    running = running_sums(counts.where("pos + neg > 0"), groups=["feature", "month"])
    gap = F.abs(F.try_divide(F.col("cum_pos"), F.col("n_pos")) - F.try_divide(F.col("cum_neg"), F.col("n_neg")))
    found = running.where("n_pos > 0").groupBy("feature", "month").agg(F.max("n_pos").alias("n"), F.max("n_neg").alias("n_before"), F.max(gap).alias("distance"))
    level = LEVEL * F.sqrt(F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.lit(1.0), F.col("n_before")))
    return found.withColumn("drifted", F.coalesce(F.col("distance") > level, F.lit(False)))
