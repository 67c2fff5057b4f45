"""Monitoring of the landing feeds and of the published model terms.

Functions take ``(spark, tables_dir)``; the feed reports read all three
landing tables whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.operators import current as current_ops
from landfit.operators.cleaning import PARSERS
from landfit.operators.lines import is_header
from landfit.operators.model_terms import validate_model_terms as validate_terms
from landfit.sources.landing import read_landing, read_model_terms, with_source
from landfit.sources.layouts import CARS, CLIENTS, PRICES, LineLayout

FEEDS = (CLIENTS, CARS, PRICES)


def _all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = [with_source(read_landing(spark, tables_dir, layout.table), layout.table) for layout in FEEDS]
    return reduce(DataFrame.unionByName, tagged)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file line delivered more than once, with versions and current text."""
    return current_ops.redelivery_report(_all_lines(spark, tables_dir))


def landing_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files, newly seen lines and bytes landed per source and UTC day."""
    return current_ops.landing_volume_by_day(_all_lines(spark, tables_dir))


def file_audit(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Per landed file of one layout: deliveries, header copies, re-deliveries,
    corrections, rejected current lines and first and last arrival.

    Two aggregations: per file line (spread over all partitions by the line
    key), then per file with partial aggregation, so one very large file does
    not land in one task.
    """
    latest = F.max(F.struct("landed_at", "line")).getField("line")
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.min("line") < F.max("line")).alias("corrected"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        latest.alias("line"),
    )
    parsed = PARSERS[layout.table](
        per_line, extra=("rows", "corrected", "first_landed", "last_landed"))
    header = is_header(F.col("line"), layout)
    bad = ~header & F.col("reason").isNotNull()
    per_line = parsed.select(
        "file_name", "rows", "first_landed", "last_landed",
        header.cast("long").alias("header"),
        (F.col("first_landed") < F.col("last_landed")).cast("long").alias("redelivered"),
        F.col("corrected").cast("long").alias("corrected"),
        bad.cast("long").alias("bad"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("line_numbers"),
        F.sum("header").alias("header_lines"),
        F.sum("redelivered").alias("redelivered"),
        F.sum("corrected").alias("corrected"),
        F.sum("bad").alias("bad_lines"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    ).select(F.lit(layout.table).alias("source"), "*")


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file audit of all three landing tables."""
    audits = [file_audit(read_landing(spark, tables_dir, layout.table), layout) for layout in FEEDS]
    return reduce(DataFrame.unionByName, audits).select(
        "source", "file_name",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("rows", "line_numbers", "header_lines", "redelivered", "corrected", "bad_lines")],
        "first_landed", "last_landed")


def validate_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each published model carries exactly the terms its scoring job expects."""
    return validate_terms(read_model_terms(spark, tables_dir))
