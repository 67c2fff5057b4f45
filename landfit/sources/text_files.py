"""Raw CSV text files read into the landing layout, with line numbers.

``spark.read.text`` splits large files into blocks read by different tasks,
so the line number of a row is: the number of lines in the earlier blocks of
its file, plus its position inside its own block.  The per-block line counts
form a small table (one row per block); a window over it gives each block's
offset and a join puts the offsets back on the rows.  No file is ever read
by a single task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str], landed_at: str | None = None) -> DataFrame:
    """file_name, line_no (one-based), line and landed_at for every line of the files.

    Lines are split at ``\\n`` only, so a trailing ``\\r`` stays in the text, as
    in the landing tables; a byte-order mark at the very start of a file is
    dropped by the reader.  ``landed_at`` is the given timestamp text (with a
    zone, e.g. ``2026-06-01T00:00:00Z``, or in the session time zone), or else
    the file's modification time.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        # Increases along each block: a block is read in order by one task.
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    stamp = F.lit(landed_at).cast("timestamp") if landed_at else F.col("_modified")
    return rows.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
        stamp.cast("timestamp").alias("landed_at"),
    )
