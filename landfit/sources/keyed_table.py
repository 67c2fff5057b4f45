"""Parquet tables with one row per key, maintained by upserts.

Rows are stored by a hash bucket.  For line tables the bucket hashes the file
name and the block of 65,536 line numbers a line falls in, so lines that land
together (a new file, or the next lines of a continuous feed) share a few
buckets, while a very large file still spreads over many.  An upsert:

1. keeps the latest incoming row per key and checkpoints it (lineage cut, the
   rows are read twice);
2. lists the buckets those rows fall into (at most ``buckets`` small values);
3. reads only those buckets of the table and keeps the latest row per key over
   old and new rows;
4. writes them as a new version of the table (see ``versions``), which takes
   all other buckets from the versions that hold them.

Merging the same rows again leaves the table's rows as they were, and merging an
older copy of a row changes nothing.  An upsert that stops half-way changes
nothing either, so it can be repeated.  Its work grows with the touched buckets,
not with the whole table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfit.operators.current import LATEST_FIRST, LINE_KEY, latest_per_key
from landfit.sources.versions import VERSION, latest_version, next_version, version_path
from landfit.sources.workspace import ensure_checkpoint_dir

BUCKET = "_bucket"
LINE_BLOCK = 65536


class KeyedTable:
    """One row per key, stored under ``path`` in ``buckets`` hash buckets."""

    def __init__(self, path: str, schema: T.StructType, key: Sequence[str] = LINE_KEY,
                 order: Sequence[str] = LATEST_FIRST, buckets: int = 32, greatest: bool = True):
        if buckets < 1:
            raise ValueError("buckets must be positive")
        self.path = path
        self.schema = schema
        self.key = tuple(key)
        self.order = tuple(order)
        self.buckets = buckets
        self.greatest = greatest

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(BUCKET, T.IntegerType())])

    def bucket_of(self) -> F.Column:
        """Hash bucket of a row: line keys hash (other key columns, line block)."""
        parts = [F.floor(F.col(c) / LINE_BLOCK) if c == "line_no" else F.col(c) for c in self.key]
        return F.pmod(F.xxhash64(*parts), F.lit(self.buckets)).cast("int")

    def _layout_path(self, number: int) -> str:
        return f"{self.path}/layouts/{number}"

    def _latest_layout(self, spark: SparkSession) -> dict | None:
        """Of the latest version: the number of buckets, and the version that holds each stored one."""
        number = latest_version(spark, self.path)
        return None if number is None else json.loads(spark.read.text(self._layout_path(number)).first()[0])

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The stored rows (without the bucket column), or None before the first upsert."""
        layout = self._latest_layout(spark)
        return None if layout is None else self._read_buckets(spark, layout["versions"]).drop(BUCKET)

    def _read_buckets(self, spark: SparkSession, versions: dict[str, int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self._stored_schema())
        folders = [f"{version_path(self.path, number)}/{BUCKET}={bucket}" for bucket, number in versions.items()]
        rows = spark.read.schema(self._stored_schema()).option("basePath", self.path).parquet(*folders)
        return rows.drop(VERSION)

    def upsert(self, spark: SparkSession, rows: DataFrame) -> None:
        """Merge ``rows`` into the table, the greatest (or least) row per key winning."""
        ensure_checkpoint_dir(spark)
        # The bucket count is part of the table: a table keeps the count it was
        # created with, whatever the session asks for, or keys would be split
        # between buckets.
        layout = self._latest_layout(spark) or {"buckets": self.buckets, "versions": {}}
        self.buckets = layout["buckets"]
        names = [f.name for f in self.schema.fields]
        incoming = latest_per_key(rows.select(*names), self.key, self.order, self.greatest)
        staged = incoming.withColumn(BUCKET, self.bucket_of()).checkpoint(eager=True)
        touched = [str(r[0]) for r in staged.select(BUCKET).distinct().collect()]
        stored = {bucket: layout["versions"][bucket] for bucket in touched if bucket in layout["versions"]}
        merged = staged
        if stored:
            merged = latest_per_key(self._read_buckets(spark, stored).unionByName(staged), self.key, self.order, self.greatest)
        number = next_version(spark, self.path)
        layout["versions"].update(dict.fromkeys(touched, number))
        # The layout comes first: it counts only when the version is finished.
        spark.createDataFrame([(json.dumps(layout),)], "value string").coalesce(1).write.mode("overwrite").text(self._layout_path(number))
        # Rebalancing splits a large bucket over several tasks and puts small ones together.
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(version_path(self.path, number))
