"""Column profiles: numeric columns, target correlations and summaries.

Every profile is a single aggregate over the table, so all columns are
summarised in one scan with partial (map-side) aggregation; the one-row
result is turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfit.operators.roc import running_sums
from landfit.sources.workspace import ensure_checkpoint_dir

KEY_COLUMNS = ("file_name", "line_no")
QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: the rank error is at most n / accuracy.
APPROX_ACCURACY = 1000


def numeric_columns(df: DataFrame, exclude: Sequence[str] = KEY_COLUMNS) -> list[str]:
    """Names of numeric columns in schema order, leaving out the key columns."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def select_numeric(df: DataFrame, exclude: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """column_name and zero-based ordinal of each numeric column (schema only, no job)."""
    names = numeric_columns(df, exclude)
    return df.sparkSession.createDataFrame(
        [(name, i) for i, name in enumerate(names)], "column_name string, ordinal int")


def _pearson(y: str, x: str) -> Column:
    # Over complete pairs; null when fewer than two pairs or a constant column.
    value = F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                         F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))
    if x == y:
        return F.when(value.isNotNull(), F.lit(1.0))
    # Rounding can push |r| a hair above 1; greatest/least skip nulls, so guard them.
    return F.when(value.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), value)))


def target_correlation(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """feature, correlation: Pearson correlation of ``target`` with each column."""
    structs = [F.struct(F.lit(c).alias("feature"), _pearson(target, c).alias("correlation"))
               for c in columns]
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def target_rank_correlation(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """feature, correlation: Spearman's rank correlation of ``target`` with each column.

    Over the rows that have both values; equal values share their mean rank.
    Rows are counted by distinct pair of values, and ranks by distinct value, so
    no task orders a column.  Null with a constant column or fewer than two rows.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"), F.col(target).cast("double").alias("y")) for c in columns])))
    pairs = pairs.where("x is not null and y is not null").groupBy("feature", "x", "y").agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(df.sparkSession)
    pairs = pairs.checkpoint()
    values = pairs.select("feature", "n", F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("score")) for side in "xy"])))
    counts = values.groupBy("feature", "side", "score").agg(F.sum("n").alias("pos")).withColumn("neg", F.lit(0))
    running = running_sums(counts, groups=["feature", "side"])
    # Around the mean rank, which keeps the sums small.
    rank = (F.col("n_pos") - 2 * F.col("cum_pos") + F.col("pos")) / 2.0
    for side in "xy":
        pairs = pairs.join(running.where(F.col("side") == side).select("feature", F.col("score").alias(side), rank.alias(f"{side}_rank")), ["feature", side])
    x, y, n = F.col("x_rank"), F.col("y_rank"), F.col("n")
    sums = pairs.groupBy("feature").agg(F.try_divide(F.sum(n * x * y), F.sqrt(F.sum(n * x * x)) * F.sqrt(F.sum(n * y * y))).alias("correlation"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return every.join(sums, "feature", "left")


def _summary(df: DataFrame, columns: Sequence[str], quartiles) -> DataFrame:
    structs = []
    for c in columns:
        x = F.col(c).cast("double")
        q = quartiles(x)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(x).cast("bigint").alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"),
            F.max(x).alias("max"),
        ))
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def column_summary(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                   buckets: int | None = None) -> DataFrame:
    """Per column with values: column_name, n, mean, stddev (sample), min, max and
    one exact interpolated quantile ``q<i>`` per probability.

    The value at probability q is at position h = q·(n - 1) of the sorted
    non-null values, interpolated between the neighbours at floor(h) and
    ceil(h).  The data are read once: rows are counted per (column, distinct
    value) and checkpointed; everything else works on those counts, so nothing
    holds a whole column in one task.  Each column's distinct values are cut
    into buckets at approximate quantiles (a bounded list of cut points);
    cumulative counts are taken inside each bucket and offset by the counts of
    lower buckets (a small table joined by broadcast); the values at the
    wanted ranks, and the moments, come from one partially aggregated pass.
    Moments use sums shifted by a middle cut point, which keeps the variance
    free of cancellation when the mean is large against the spread.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    k = max(2, buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    counts = (pairs.where(F.col("v").isNotNull())
              .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("m"))
              .checkpoint(eager=True))
    # Cut points per column over its distinct values: at most k - 1 per column.
    probes = [i / k for i in range(1, k)]
    cut_rows = counts.groupBy("column_name").agg(F.percentile_approx("v", probes, 4 * k).alias("cuts")).collect()
    cuts = {r["column_name"]: sorted(set(r["cuts"])) for r in cut_rows}
    shift = {r["column_name"]: float(r["cuts"][len(r["cuts"]) // 2]) for r in cut_rows}
    parts = []
    for c in columns:
        if c not in cuts:
            continue
        one = counts.where(F.col("column_name") == F.lit(c)).withColumn("shift", F.lit(shift[c]))
        splits = [float("-inf")] + cuts[c] + [float("inf")]
        one = Bucketizer(splits=splits, inputCol="v", outputCol="_b").transform(one)
        parts.append(one.withColumn("bucket", F.col("_b").cast("int")).drop("_b"))
    if not parts:
        empty = "column_name string, n bigint, mean double, stddev double, min double, max double"
        return spark.createDataFrame([], empty + "".join(f", q{i} double" for i in range(len(probs))))
    bucketed = reduce(DataFrame.unionByName, parts)
    per_bucket = bucketed.groupBy("column_name", "bucket").agg(F.sum("m").alias("bm"))
    lower = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "column_name", "bucket",
        F.coalesce(F.sum("bm").over(lower), F.lit(0)).alias("offset"),
        F.sum("bm").over(Window.partitionBy("column_name")).alias("n"))
    within = Window.partitionBy("column_name", "bucket").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("offset") + F.sum("m").over(within)
    ranked = bucketed.join(F.broadcast(offsets), ["column_name", "bucket"]).select(
        "column_name", "v", "m", "n", "shift", (end - F.col("m")).alias("start"), end.alias("end"))
    # A distinct value covers the zero-based ranks [start, end) of its column.
    picks = []
    for i, q in enumerate(probs):
        h = F.lit(float(q)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("start") <= rank) & (rank < F.col("end"))
            picks.append(F.max(F.when(hit, F.col("v"))).alias(f"_{side}{i}"))
    d = F.col("v") - F.col("shift")
    chosen = ranked.groupBy("column_name").agg(
        F.max("n").alias("n"), F.max("shift").alias("shift"),
        F.sum(F.col("m") * d).alias("_s1"), F.sum(F.col("m") * d * d).alias("_s2"),
        F.min("v").alias("min"), F.max("v").alias("max"), *picks)
    n = F.col("n").cast("double")
    out = [
        "column_name", F.col("n").cast("bigint").alias("n"),
        (F.col("shift") + F.col("_s1") / n).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(
            F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1)))).alias("stddev"),
        "min", "max",
    ]
    for i, q in enumerate(probs):
        h = F.lit(float(q)) * (F.col("n") - 1)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(f"q{i}"))
    return chosen.select(*out)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                    buckets: int | None = None) -> DataFrame:
    """column_name and one exact interpolated quantile ``q<i>`` per probability."""
    summary = column_summary(df, columns, probs, buckets)
    return summary.select("column_name", *[f"q{i}" for i in range(len(probs))])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    One read of the data (see :func:`column_summary`); a column without
    values gets n = 0 and nulls.
    """
    summary = column_summary(df, columns, QUARTILES)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(summary), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "stddev", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def approx_describe(df: DataFrame, columns: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``describe``, with quartiles from bounded-memory quantile sketches.

    Each quartile is a value of the column whose rank is within n/accuracy of
    the exact one; the other statistics are exact.
    """
    def sketch(x: Column) -> list[Column]:
        p = F.percentile_approx(x, [float(q) for q in QUARTILES], accuracy)
        return [p[i] for i in range(len(QUARTILES))]
    return _summary(df, columns, sketch)
