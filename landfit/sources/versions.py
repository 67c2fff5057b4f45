"""Tables that are replaced by a new version beside the old one, never in place.

Version ``n`` of the table at ``path`` is the folder ``path/_version=n``.  It
counts once Spark has put the success marker into it, the last step of a write.
So a write that stops half-way leaves the table as it was, and DataFrames
handed out earlier go on reading their version.  One writer at a time is
assumed.  Old versions stay until whoever looks after the storage deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION = "_version"


def version_path(path: str, number: int) -> str:
    return f"{path}/{VERSION}={number}"


def next_version(spark: SparkSession, path: str) -> int:
    """A number above those of all versions, finished or not."""
    return max(_numbers(spark, path), default=0) + 1


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest finished version, or None if there is none."""
    for number in sorted(_numbers(spark, path), reverse=True):
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{version_path(path, number)}/_SUCCESS")
        if marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
            return number
    return None


def write_version(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Make ``df`` the newest version of the table at ``path`` and read it back."""
    spark = df.sparkSession
    folder = version_path(path, next_version(spark, path))
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.parquet(folder)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at ``path``."""
    number = latest_version(spark, path)
    if number is None:
        raise FileNotFoundError(f"no finished version of a table in {path}")
    return spark.read.parquet(version_path(path, number))


def _numbers(spark: SparkSession, path: str) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [found.getPath().getName() for found in files.listStatus(folder)] if files.exists(folder) else []
    return [int(name.removeprefix(f"{VERSION}=")) for name in names if name.startswith(f"{VERSION}=")]
