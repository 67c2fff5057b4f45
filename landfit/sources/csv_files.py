"""CSV folders with a header line, written and read back without loss.

Quotes inside values are doubled (RFC 4180 style), white space is kept, an
empty text is written as "" so it reads back as empty text, and a missing
value is written as an empty field so it reads back as null.  Reading declares
the schema; nothing is inferred.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLEAN_CARS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "modelyear")]
    + [T.StructField("name", T.StringType())]
)

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def new_folder(parent: str) -> str:
    """A fresh folder name below ``parent`` for one write."""
    return f"{parent}/run-{uuid.uuid4().hex}"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV text files with a header line into a new folder."""
    df.write.mode("errorifexists").options(**_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with the declared schema."""
    # An unquoted empty field reads as the parser's null marker (a NUL character,
    # which never occurs in text), so only quoted "" comes back as empty text.
    options = dict(_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true", mode="FAILFAST")
    return spark.read.schema(schema).options(**options).csv(folder)
