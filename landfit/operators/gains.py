"""Gains tables: how many positives a ranking finds in its first tenth, second tenth and so on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfit.sources.workspace import ensure_checkpoint_dir

#: Row numbers of ``monotonically_increasing_id`` start at this multiple of the partition's number.
PARTITION_ROWS = 1 << 33


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``rank`` (from 0, in ``order``, without ties) and ``total``, the number of rows.

    Rows are sorted by range, so no task sorts them all; a row's rank is its
    place in its partition plus the rows of earlier partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.floor(F.col("_row") / PARTITION_ROWS)).checkpoint()
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"))  # a row per partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy()).alias("total"))
    return placed.join(F.broadcast(parts), "_part").withColumn(
        "rank", F.col("_before") + F.col("_row") - F.col("_part") * PARTITION_ROWS).drop("_part", "_row", "_before")


def gains(scored: DataFrame, order: Sequence[Column], probability: str, label: str, groups: int = 10) -> DataFrame:
    """Equal groups of the ranked rows, best first, with their share of positives (label 1.0).

    Returns ``group_no``, ``n``, ``positives``, ``mean_probability``,
    ``response_rate``, ``lift`` (response against that of all rows) and
    ``captured`` (share of all positives found up to this group).  The last two
    are null when there are no positives; groups without rows are absent.
    """
    group = F.expr(f"({groups} * rank) div total + 1").cast("int")
    table = ranked(scored, order).groupBy(group.alias("group_no")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1.0).alias("positives"), F.avg(probability).alias("mean_probability"))
    every = Window.partitionBy()
    so_far = Window.orderBy("group_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found, rate = F.sum("positives").over(every), F.col("positives") / F.col("n")
    return table.select("group_no", "n", "positives", "mean_probability", rate.alias("response_rate"),
                        F.try_divide(rate, found / F.sum("n").over(every)).alias("lift"),
                        F.try_divide(F.sum("positives").over(so_far), found).alias("captured"))
