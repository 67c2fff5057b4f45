"""Tables and files that a job keeps in the folder its executors share."""

from __future__ import annotations

import os
import re
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


class Scratch:
    """A fresh folder of one job below ``spark.checkpoint.dir``.

    Intermediate results are written here as Parquet and read back: that cuts
    the lineage, so a lost executor costs a re-read and not a recomputation.
    """

    def __init__(self, spark: SparkSession):
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from the written table."""
        path = self.path()
        df.write.parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def path(self) -> str:
        """A new, unused path in the folder."""
        return f"{self.folder}/{uuid.uuid4().hex[:12]}"

    def mark(self) -> int:
        """The number of tables saved so far, for ``drop``."""
        return len(self._made)

    def drop(self, start: int, end: int) -> None:
        """Delete the tables saved between two marks; nothing may read them any more."""
        jvm = self.spark._jvm
        for path in self._made[start:end]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it, for tasks that read or write binary files."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    uri = re.sub(r"^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(uri if "://" in uri else f"file://{os.path.abspath(uri)}")
