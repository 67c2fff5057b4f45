"""Current versions of landed lines, and delivery monitoring.

A file line may land several times: exact repeats (same file, line number and
landing time) are one delivery, and a later delivery replaces an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ("file_name", "line_no")
# Latest landing first; equal landing times are copies, the text only breaks ties
# so that the choice never depends on row order.
LATEST_FIRST = ("landed_at", "line")


def latest_per_key(rows: DataFrame, key: Sequence[str] = LINE_KEY,
                   order: Sequence[str] = LATEST_FIRST, greatest: bool = True) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (least when not ``greatest``).

    A ``row_number`` window per key, filtered to the first row.  Spark plans it
    as a partial top-1 per key inside every input task, a hash shuffle on the
    key, and a final top-1: a line delivered millions of times, or a group of
    identical copies holding a large share of the rows, is reduced to one row
    per task before the shuffle, and hashing on (file, line number) spreads a
    very large file over all partitions.  Remaining ties in ``order`` are
    broken by the other columns, so the result never depends on row order.
    """
    others = [c for c in rows.columns if c not in key and c not in order]
    ranking = [*order, *others]
    w = Window.partitionBy(*key).orderBy(
        *[F.col(c).desc_nulls_last() if greatest else F.col(c).asc_nulls_last() for c in ranking])
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def current_lines(lines: DataFrame) -> DataFrame:
    """The current version of each (file_name, line_no): its latest delivery."""
    return latest_per_key(lines.select("file_name", "line_no", "line", "landed_at"))


def redelivery_report(tagged_lines: DataFrame) -> DataFrame:
    """Every file line delivered more than once, per source.

    ``tagged_lines`` carries a ``source`` column (see ``with_source``).  Text
    versions are compared byte for byte; the current text is that of the
    latest delivery.

    Distinct counts multiply their input, texts included, so the lines with more
    than one landing time are found first, without their text, and only those
    are counted.
    """
    key = ["source", "file_name", "line_no"]
    times = tagged_lines.groupBy(*key).agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    again = times.where(F.col("first") < F.col("last")).select(*[F.col(c).alias(f"_{c}") for c in key])
    same_line = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    latest = F.max(F.struct("landed_at", "line"))
    return (
        tagged_lines.join(again, same_line, "left_semi")
        .groupBy(*key)
        .agg(
            F.count_distinct("landed_at").alias("deliveries"),
            F.count_distinct("line").alias("versions"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            latest.getField("line").alias("current_line"),
        )
        .where(F.col("deliveries") >= 2)
        .withColumn("changed", F.col("versions") > 1)
        .select(*key, "deliveries", "versions", "first_landed", "last_landed",
                "current_line", "changed")
    )


def landing_day(ts: Column | str) -> Column:
    """UTC calendar day of a landing time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")))


def landing_volume_by_day(tagged_lines: DataFrame) -> DataFrame:
    """Rows, files, newly seen lines and bytes landed per source and UTC day.

    Two partial aggregations: one per (source, day) over all rows, one per
    file line for its first landing day; the small results are joined.
    """
    day = landing_day("landed_at")
    volume = (
        tagged_lines.groupBy("source", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("file_name").alias("files"),
            F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
        )
    )
    first_seen = (
        tagged_lines.groupBy("source", "file_name", "line_no")
        .agg(F.min("landed_at").alias("first_landed"))
        .groupBy("source", landing_day("first_landed").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_lines"))
    )
    return (
        volume.join(first_seen, ["source", "day"], "left")
        .select("source", "day", "rows", "files",
                F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"), "bytes")
    )
