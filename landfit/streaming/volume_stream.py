"""The daily landing volume report, maintained by streams over the landing feeds.

Each micro-batch of a feed leaves two things behind:

- its partial counts per (source, day, file_name): rows and bytes.  They are
  written to a partition named after the batch, replacing it, so a batch that
  runs again after a failure replaces its own partial instead of adding to it;
- the first landing time of every file line it holds, merged into a keyed
  table that keeps the earliest time per (source, file_name, line_no).

The report is then a small aggregation over both: rows and bytes add up,
files are counted distinct per day, and new lines are counted on the day of
their earliest landing.  However rows are batched, and however late they
come, the report equals the one computed over the whole tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfit.operators.current import landing_day
from landfit.sources.keyed_table import KeyedTable
from landfit.sources.landing import LANDING_SCHEMA, read_if_present, stream_path
from landfit.sources.layouts import CARS, CLIENTS, PRICES
from landfit.sources.workspace import ensure_checkpoint_dir, job_dir

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])


class VolumeStream:
    """Streams of landing feeds feeding the daily volume report under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root
        n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        self.first_seen = KeyedTable(f"{root}/first_seen", FIRST_SEEN_SCHEMA,
                                     key=("source", "file_name", "line_no"), order=("landed_at",),
                                     buckets=n, greatest=False)
        self.partials = f"{root}/partials"

    def _merge(self, source: str):
        def merge(batch: DataFrame, batch_id: int) -> None:
            rows = batch.select(F.lit(source).alias("source"), "file_name", "line_no", "line", "landed_at")
            partial = rows.groupBy("source", landing_day("landed_at").alias("day"), "file_name").agg(
                F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("line")).cast("bigint").alias("bytes"))
            (partial.withColumn("batch", F.lit(f"{source}-{batch_id}"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(self.partials))
            self.first_seen.upsert(self.spark, rows.select("source", "file_name", "line_no", "landed_at"))
        return merge

    def run(self, source: str, table: str, file_glob: str | None = None, available_now: bool = True,
            max_files_per_trigger: int | None = None):
        """Stream one landing feed, reported under the source name ``table``: the files in
        ``source``, a folder or path pattern, or those whose names match ``file_glob``."""
        ensure_checkpoint_dir(self.spark)
        reader = self.spark.readStream.schema(LANDING_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(source).writeStream.foreachBatch(self._merge(table))
                  .option("checkpointLocation", f"{self.root}/checkpoint/{table}"))
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.start()

    def report(self) -> DataFrame:
        """source, day, rows, files, new_lines, bytes, from what has been merged so far."""
        partial_schema = "source string, day date, file_name string, rows bigint, bytes bigint, batch string"
        partials = read_if_present(self.spark.read.schema(partial_schema), "parquet", self.partials)
        if partials is None:
            partials = self.spark.createDataFrame([], partial_schema)
        volume = partials.groupBy("source", "day").agg(
            F.sum("rows").alias("rows"), F.count_distinct("file_name").alias("files"),
            F.sum("bytes").alias("bytes"))
        seen = self.first_seen.read(self.spark)
        if seen is None:
            seen = self.spark.createDataFrame([], FIRST_SEEN_SCHEMA)
        new = seen.groupBy("source", landing_day("landed_at").alias("day")).agg(
            F.count(F.lit(1)).alias("new_lines"))
        return volume.join(new, ["source", "day"], "left").select(
            "source", "day", F.col("rows").cast("bigint").alias("rows"), "files",
            F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"),
            F.col("bytes").cast("bigint").alias("bytes"))


def landing_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily landing volume of all three feeds, computed by streams."""
    stream = VolumeStream(spark, job_dir(spark, tables_dir, "landing_volume_stream"))
    for layout in (CLIENTS, CARS, PRICES):
        stream.run(stream_path(tables_dir, layout.table), layout.table)
    return stream.report()
