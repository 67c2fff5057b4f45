"""Reading the landing tables with their declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# One row per delivered line: the file it came from, its one-based line number,
# its text without the newline, and when this copy landed (UTC).
LANDING_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"

# Published model coefficients, one row per (model_name, term).
MODEL_TERMS_SCHEMA = (
    "model_name string, term string, position int, coefficient double, published_at timestamp"
)


def table_path(tables_dir: str, table: str) -> str:
    """Path of a table stored as ``<tables_dir>/<table>.parquet``."""
    return os.path.join(tables_dir, f"{table}.parquet")


def stream_path(tables_dir: str, table: str) -> str:
    """The same table for a file stream, whether it is one file or a folder of part files.

    A file stream takes a folder or a pattern, not a single file, so the path is
    written as a pattern that only the table's own name matches.
    """
    return os.path.join(tables_dir, f"{table}.parque[t]")


def read_if_present(reader: DataFrameReader, kind: str, path: str) -> DataFrame | None:
    """What ``reader`` finds at ``path``, or None if nothing is there; other failures are raised."""
    try:
        return reader.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one parquet table of the folder as it is."""
    return spark.read.parquet(table_path(tables_dir, table))


def read_landing(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read a landing table (mpg_lines, bank_lines, price_lines) with its schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(tables_dir, table))


def read_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MODEL_TERMS_SCHEMA).parquet(table_path(tables_dir, "model_terms"))


def with_source(lines: DataFrame, source: str) -> DataFrame:
    """Tag landing rows with the name of the table they came from."""
    return lines.select(F.lit(source).alias("source"), *lines.columns)
