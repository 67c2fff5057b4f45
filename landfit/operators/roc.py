"""Exact ROC curves and areas under them, computed without a global sort.

The scored rows are first reduced to one row per distinct score with its
positive and negative counts (a partial aggregation, so a score held by a
third of all rows is still one row).  Distinct scores are then cut into
buckets at approximate quantiles (a bounded list of cut points on the
driver), running sums are taken inside each bucket by a partitioned window,
and each bucket adds the totals of the buckets with higher scores, which are
a table of at most ``buckets`` rows joined by broadcast.  The result equals a
running sum over one global descending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfit.sources.workspace import ensure_checkpoint_dir

ROC_COLUMNS = ("threshold", "fpr", "tpr")


def score_counts(scored: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Positive and negative counts per group and distinct score (label 1.0 is positive)."""
    positive = F.col(label) == F.lit(1.0)
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(*groups, F.col(score).alias("score"))
        .agg(F.sum(positive.cast("long")).alias("pos"), F.sum((~positive).cast("long")).alias("neg"))
    )


def _bucket_count(counts: DataFrame) -> int:
    spark = counts.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def running_counts(scored: DataFrame, score: str, label: str, buckets: int | None = None,
                   groups: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score, descending: counts, cumulative counts and class totals.

    Columns: the group columns, score, pos, neg, cum_pos, cum_neg (counts at
    scores >= this one in the group), n_pos, n_neg (the group's totals).  With
    a few groups (such as train and test) one set of jobs serves them all; the
    broadcast offsets table has one row per group and bucket, so groups are
    meant to be few.
    """
    return running_sums(score_counts(scored, score, label, groups), buckets, groups)


def running_sums(counts: DataFrame, buckets: int | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """``running_counts`` from a table of ``score_counts``."""
    ensure_checkpoint_dir(counts.sparkSession)
    groups = tuple(groups)
    counts = counts.checkpoint(eager=True)
    k = buckets or _bucket_count(counts)
    cuts: list[float] = []
    if k > 1:
        probes = [i / k for i in range(1, k)]
        cuts = sorted(set(v for v in counts.approxQuantile("score", probes, 1.0 / (4 * k))))
    if cuts:
        splits = [float("-inf")] + cuts + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_b").transform(counts)
        bucketed = bucketed.withColumn("bucket", F.lit(len(cuts)) - F.col("_b").cast("int")).drop("_b")
    else:
        bucketed = counts.withColumn("bucket", F.lit(0))
    # Totals per bucket (a bounded table) and the counts of all higher-score buckets.
    per_bucket = bucketed.groupBy(*groups, "bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    before = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, "bucket",
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("off_neg"),
        F.sum("b_pos").over(Window.partitionBy(*groups)).alias("n_pos"),
        F.sum("b_neg").over(Window.partitionBy(*groups)).alias("n_neg"),
    )
    within = Window.partitionBy(*groups, "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        bucketed.join(F.broadcast(offsets), [*groups, "bucket"])
        .select(
            *groups, "score", "pos", "neg",
            (F.col("off_pos") + F.sum("pos").over(within)).alias("cum_pos"),
            (F.col("off_neg") + F.sum("neg").over(within)).alias("cum_neg"),
            "n_pos", "n_neg",
        )
    )


def _class_totals(running: DataFrame) -> DataFrame:
    """One row with n_pos and n_neg (none when there are no scored rows)."""
    return running.select("n_pos", "n_neg").limit(1)


def roc_points(running: DataFrame) -> DataFrame:
    """Exact ROC points with the origin; empty when a class is missing.

    Columns: threshold, fpr, tpr and ``rank`` (cum_pos + cum_neg, which grows
    strictly along the curve, 0 at the origin).
    """
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    origin = _class_totals(running).where(both).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"), F.lit(0).cast("long").alias("rank"))
    points = running.where(both).select(
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("n_neg").cast("double")).alias("fpr"),
        (F.col("cum_pos") / F.col("n_pos").cast("double")).alias("tpr"),
        (F.col("cum_pos") + F.col("cum_neg")).alias("rank"),
    )
    return origin.unionByName(points)


def roc_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """threshold, fpr, tpr: the origin plus one point per distinct score."""
    return roc_points(running_counts(scored, score, label)).select(*ROC_COLUMNS)


def thin_points(points: DataFrame, cells: int) -> DataFrame:
    """Keep the first and last exact point of each cell of a cells x cells grid.

    Consecutive kept points are then either in the same cell (each rate rises
    by less than 1/cells) or adjacent on the exact curve.  A monotone curve
    visits at most 2·cells + 1 cells, so at most 4·cells + 2 points remain.
    """
    cell = [F.floor(F.col("fpr") * cells).alias("cx"), F.floor(F.col("tpr") * cells).alias("cy")]
    ends = points.groupBy(*cell).agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    keep = ends.select(F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    return points.join(F.broadcast(keep), "rank")


def thinned_roc_curve(scored: DataFrame, score: str, label: str, step: float = 0.01) -> DataFrame:
    """A subset of the exact curve in which both rates rise by at most ``step``
    between kept points unless no exact point lies between them."""
    cells = int(round(1.0 / step))
    return thin_points(roc_points(running_counts(scored, score, label)), cells).select(*ROC_COLUMNS)


def _auc_term() -> Column:
    # Each negative at this score beats the positives above it and ties half of those at it.
    return F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)


def auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """n_pos, n_neg and the exact tie-aware AUC (null when a class is missing)."""
    return auc_from_running(running_counts(scored, score, label))


def _finish_auc(agg: DataFrame, area: str, groups: Sequence[str] = ()) -> DataFrame:
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    value = F.when((n_pos > 0) & (n_neg > 0), F.col(area))
    return agg.select(*groups, n_pos.alias("n_pos"), n_neg.alias("n_neg"), value.alias("auc"))


def auc_from_running(running: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUC from ``running_counts``: one aggregate over the distinct scores
    (one row per group; a group with no scored rows has no row)."""
    agg = running.groupBy(*groups).agg(
        F.try_divide(F.sum(_auc_term()),
                     F.max("n_pos").cast("double") * F.max("n_neg").cast("double")).alias("area"),
        F.max("n_pos").alias("n_pos"),
        F.max("n_neg").alias("n_neg"),
    )
    return _finish_auc(agg, "area", groups)


def grouped_auc(scored: DataFrame, score: str, label: str, groups: Sequence[str]) -> DataFrame:
    """Exact tie-aware AUC per group: group columns, n_pos, n_neg, auc."""
    groups = tuple(groups)
    return auc_from_running(running_counts(scored, score, label, groups=groups), groups)


def binned_auc(scored: DataFrame, score: str, label: str, cells: int = 250) -> DataFrame:
    """n_pos, n_neg and the trapezoid area under the curve thinned by
    ``thin_points`` (at most about 4·cells points).

    Its error against the exact area is at most 1/(2·cells), 0.002 by default.
    """
    running = running_counts(scored, score, label)
    pts = thin_points(roc_points(running), cells)
    order = Window.orderBy("rank")
    # The thinned curve is bounded (at most 4·cells + 2 rows), so one ordered window is fine.
    pieces = pts.select(
        F.lit(None).cast("long").alias("n_pos"), F.lit(None).cast("long").alias("n_neg"),
        ((F.col("fpr") - F.lag("fpr").over(order)) * (F.col("tpr") + F.lag("tpr").over(order)) / 2.0)
        .alias("piece"),
    )
    totals = running.select("n_pos", "n_neg", F.lit(None).cast("double").alias("piece")).limit(1)
    agg = totals.unionByName(pieces).agg(
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"), F.sum("piece").alias("area"))
    return _finish_auc(agg, "area")


def compare_auc(scored: DataFrame, old: str, new: str, label: str) -> DataFrame:
    """Both scores' AUC on the same rows, with a standard error for their difference (DeLong's).

    A positive's rank is the share of negatives below it, a negative's the share
    of positives above it, ties counting half; the AUC is the mean rank of
    either class.  The error follows from how much the two scores' ranks differ
    from row to row.  Ranks are joined to distinct pairs of scores, so rows that
    share both count as one.

    Returns one row: n_pos, n_neg, old_auc, new_auc, difference, std_error.  The
    areas are null when a class is missing, the error below two rows of a class.
    """
    rows = scored.where(F.col(old).isNotNull() & F.col(new).isNotNull()).select(
        F.col(old).alias("old"), F.col(new).alias("new"), F.when(F.col(label) == 1.0, 1.0).otherwise(0.0).alias("label"))
    each = rows.select("label", F.inline(F.array(*[F.struct(F.lit(x).alias("model"), F.col(x).alias("score")) for x in ("old", "new")])))
    running = running_counts(each, "score", "label", groups=["model"])
    rank = {
        1.0: F.lit(1.0) - F.try_divide(F.col("cum_neg") - F.col("neg") / 2.0, F.col("n_neg").cast("double")),
        0.0: F.try_divide(F.col("cum_pos") - F.col("pos") / 2.0, F.col("n_pos").cast("double")),
    }
    pairs = rows.groupBy("old", "new", "label").agg(F.count("*").alias("n"))
    for model in ("old", "new"):
        ranks = running.where(F.col("model") == model).select(
            F.col("score").alias(model), F.inline(F.array(*[F.struct(F.lit(x).alias("label"), r.alias(f"{model}_rank")) for x, r in rank.items()])))
        pairs = pairs.join(ranks, [model, "label"])
    d = F.col("new_rank") - F.col("old_rank")

    def total(value: Column, of: float) -> Column:
        return F.sum(F.when(F.col("label") == of, F.col("n") * value))

    sums = pairs.agg(*[F.coalesce(total(F.lit(1), x), F.lit(0)).cast("bigint").alias(f"n_{name}") for name, x in (("pos", 1.0), ("neg", 0.0))],
                     *[total(v, x).alias(f"{part}_{name}") for name, x in (("pos", 1.0), ("neg", 0.0)) for part, v in (("d", d), ("dd", d * d))],
                     *[total(F.col(f"{x}_rank"), 1.0).alias(f"{x}_sum") for x in ("old", "new")])

    def variance_of_mean(name: str) -> Column:
        n = F.col(f"n_{name}")
        spread = F.greatest(F.col(f"dd_{name}") - F.try_divide(F.col(f"d_{name}") ** 2, n), F.lit(0.0))
        return F.when(n > 1, F.try_divide(spread, (n - 1) * n.cast("double")))

    old_auc, new_auc = (F.try_divide(F.col(f"{x}_sum"), F.col("n_pos")) for x in ("old", "new"))
    return sums.select("n_pos", "n_neg", old_auc.alias("old_auc"), new_auc.alias("new_auc"), (new_auc - old_auc).alias("difference"),
                       F.sqrt(variance_of_mean("pos") + variance_of_mean("neg")).alias("std_error"))
