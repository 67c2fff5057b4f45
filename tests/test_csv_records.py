"""Multi-line CSV records against Python's csv module, with files cut into many blocks.  All texts are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import types as T

from landfit.sources.csv_records import read_csv_records

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
ODD = ["", None, "plain", ' "quoted" ', "two\nlines", "\n", "\n\n\r\n", "a,b,,", '""', '"', "\\", "\\\"\n", "end\r", "ñ 言語 😀", "x" * 5000, "line\n" * 400, '",\n"' * 50, "#", "\t "]


def field(value) -> str:
    return "" if value is None else str(value) if isinstance(value, int) else '"' + value.replace('"', '""') + '"'


@pytest.fixture()
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    yield lambda size: [spark.conf.set(k, v) for k, v in zip(before, (size, 1))]
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("size", [97, 1000, 40_000, 10_000_000])
def test_records_come_back_wherever_files_are_cut(spark, scratch, small_blocks, size):
    draw = random.Random(size)
    rows = [(k, draw.choice(ODD), draw.choice(ODD)) for k in range(30 if size < 100 else 300)]
    text = "id,a,b\n" + "".join(",".join(map(field, row)) + "\n" for row in rows)
    assert [[x or "" for x in map(str, (k, a or "", b or ""))] for k, a, b in rows] == list(csv.reader(io.StringIO(text, newline="")))[1:]
    for part, (lo, hi) in enumerate(((0, len(rows) // 3), (len(rows) // 3, len(rows)))):
        with open(f"{scratch}/{part}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("id,a,b\n" + "".join(",".join(map(field, row)) + "\n" for row in rows[lo:hi]))
    small_blocks(size)
    df = read_csv_records(spark, f"{scratch}/*.csv", SCHEMA)
    assert sorted(map(tuple, df.collect()), key=lambda row: row[0]) == rows


def test_line_endings_with_carriage_returns_and_empty_files(spark, scratch):
    for name, text in (("a", 'id,a,b\r\n1,x,"y\r\nz"\r\n\r\n2,,""\r\n'), ("b", ""), ("c", "id,a,b"), ("d", "id,a,b\n3,last,line")):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write(text)
    assert sorted(map(tuple, read_csv_records(spark, f"{scratch}/*.csv", SCHEMA).collect())) == [(1, "x", "y\r\nz"), (2, None, ""), (3, "last", "line")]
