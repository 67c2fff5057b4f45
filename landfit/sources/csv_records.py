"""CSV files whose quoted values hold line breaks, each file read by many tasks.

Whether a line break ends a record depends on all quotes before it.  So the
quotes of each block of a file are counted first.  The running number then tells
whether a block starts inside a quoted value, and every task can put its own
lines together to records.  Only the record at either end of a block, which its
neighbours hold the rest of, is put together from pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Doubled quotes inside values; empty fields are null unless quoted (a NUL character stands for null in the parser).
OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}

_PIECES = "file string, block long, place int, starts boolean, header boolean, record string"


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in order, with their file, block and whether the block starts inside quotes, to records.

    Whole records have no ``place``.  Of torn ones, the piece at the start of a
    block has place 0 and that at the end place 1; ``starts`` marks the first.
    """
    file, block, inside, lines, starts, header = None, None, False, [], True, False
    for batch in batches:
        out = []
        for new_file, new_block, open_, line in zip(*(batch.column(x).to_pylist() for x in ("file", "block", "inside", "line"))):
            if (new_file, new_block) != (file, block):
                if lines:
                    out.append((file, block, int(starts), starts, header, "\n".join(lines)))
                file, block, inside, lines, starts, header = new_file, new_block, open_, [], not open_, new_block == 0
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                out.append((file, block, None if starts else 0, starts, header, "\n".join(lines)))
                lines, starts, header = [], True, False
        yield _batch(out)
    if lines:
        yield _batch([(file, block, int(starts), starts, header, "\n".join(lines))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"file": pa.string(), "block": pa.int64(), "place": pa.int32(), "starts": pa.bool_(), "header": pa.bool_(), "record": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 6, kinds.values())], list(kinds))


def read_record_texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``record``: the text of every CSV record of the files but their first, the header.

    The table of blocks that goes to all tasks has a row for each
    ``spark.sql.files.maxPartitionBytes`` of the files.  The files are read
    three times: for quotes, for whole records and for torn ones.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "inside", "line").mapInArrow(join_lines, _PIECES)

    torn = pieces.where("place is not null")  # at most two for a block
    number = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("block", "place"))
    torn = torn.withColumn("number", number).groupBy("file", "number").agg(
        F.max("header").alias("header"), F.array_sort(F.collect_list(F.struct("block", "place", "record"))).alias("pieces"))
    torn = torn.select("header", F.array_join("pieces.record", "\n").alias("record"))
    return pieces.where("place is null").select("header", "record").unionByName(torn).where("not header").select("record")


def read_csv_records(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """The records of CSV files with a header, with the declared columns.

    Values come back as they were written, line breaks and white space included.
    A carriage return at the very end of a record belongs to its line ending.
    Empty lines between records are skipped.  A value that doesn't fit its column
    fails the job.
    """
    records = read_record_texts(spark, paths).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
    return records.select(F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), OPTIONS).alias("row")).select("row.*")
