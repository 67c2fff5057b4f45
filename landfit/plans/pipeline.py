"""Shared steps of the line-level jobs, for any of the three layouts.

landing table -> current lines -> data lines (no header copies) -> parsed
lines (reason + typed columns) -> clean table / quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfit.operators import cleaning, features
from landfit.operators.current import current_lines
from landfit.operators.lines import drop_header, split_fields
from landfit.sources.keyed_table import KeyedTable
from landfit.sources.landing import read_landing
from landfit.sources.layouts import LineLayout
from landfit.sources.versions import latest_version, read_latest, write_version
from landfit.sources.workspace import job_dir

CURRENT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def landing(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    return read_landing(spark, tables_dir, layout.table)


def current(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    return current_lines(landing(spark, tables_dir, layout))


def data_lines(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    return drop_header(current(spark, tables_dir, layout), layout)


def fields(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    return split_fields(data_lines(spark, tables_dir, layout), layout)


def parsed(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    """Current data lines with ``reason`` and the typed columns."""
    return parsed_lines(landing(spark, tables_dir, layout), layout)


def parsed_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """The same for any DataFrame in the landing layout, such as lines read
    from CSV files with :func:`landfit.sources.text_files.read_text_lines`."""
    return cleaning.parse(drop_header(current_lines(lines), layout), layout)


def clean(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    return cleaning.clean_rows(parsed(spark, tables_dir, layout), layout)


def current_lines_table(spark: SparkSession, tables_dir: str, layout: LineLayout, job: str) -> KeyedTable:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return KeyedTable(job_dir(spark, tables_dir, job), CURRENT_LINES_SCHEMA, buckets=max(1, buckets))


def upsert_current_lines(spark: SparkSession, tables_dir: str, layout: LineLayout, job: str) -> DataFrame:
    """Merge the landing table into the job's current-lines table and return it.

    Deliveries are upserted by (file_name, line_no), latest landing winning;
    a rerun over the same input leaves the table unchanged.
    """
    table = current_lines_table(spark, tables_dir, layout, job)
    table.upsert(spark, landing(spark, tables_dir, layout))
    return table.read(spark)


def quarantine(spark: SparkSession, tables_dir: str, layout: LineLayout, job: str) -> DataFrame:
    """Write the rejected data lines with their reason and return the written table."""
    bad = cleaning.bad_rows(parsed(spark, tables_dir, layout))
    return write_version(bad, job_dir(spark, tables_dir, job))


def split_rows(spark: SparkSession, tables_dir: str, layout: LineLayout, job: str, train_share: float) -> DataFrame:
    """The clean table with each row's set in ``split``, written once per state of the landing table.

    Every job that fits on one set and tests on the other reads this table, so
    all of them see the same split and only the first derives the clean rows.
    """
    file = "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    files = landing(spark, tables_dir, layout).select(*file).distinct()
    state = files.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(*))").alias("hash")).first()
    path = f"{job_dir(spark, tables_dir, job)}/files-{state['n']}-{(state['hash'] or 0) % 2**64:016x}"
    if latest_version(spark, path) is None:
        split = features.split_label(train_share, features.DEFAULT_SEED, features.LINE_SPLIT_KEY)
        write_version(clean(spark, tables_dir, layout).withColumn("split", split), path)
    return read_latest(spark, path)


def key_order(df: DataFrame) -> DataFrame:
    """Rows in (file_name by UTF-8 bytes, line_no) order."""
    return df.orderBy(F.col("file_name").asc(), F.col("line_no").asc())
