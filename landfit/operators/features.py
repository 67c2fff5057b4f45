"""Model inputs: labelled feature arrays and repeatable train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Feature order fixes coefficient order.
CAR_LABEL, CAR_FEATURES = "mpg", ("acceleration", "displacement", "weight")
CLIENT_LABEL, CLIENT_FEATURES = "outcome", ("age", "balance", "in_default", "education", "loan", "married")


def required(column: str) -> Column:
    """The column's value, failing the job when it is null."""
    return F.coalesce(F.col(column), F.raise_error(F.lit(f"null value in feature column {column}")))


def assemble(df: DataFrame, key: Sequence[str], label: str, features: Sequence[str]) -> DataFrame:
    """key columns, ``label`` and ``features`` (an array<double> in the given order).

    Values are copied unchanged; a null feature fails the job rather than
    being dropped.
    """
    return df.select(
        *key,
        F.col(label).cast("double").alias("label"),
        F.array(*[required(c).cast("double") for c in features]).alias("features"),
    )


def split_unit(seed: int, key: Sequence[str]) -> Column:
    """A number in [0, 1) that depends only on the key values and the seed.

    The text ``seed:key1:key2...`` is hashed with MD5 and its first 32 bits are
    read as an unsigned integer over 2^32.  Row order and partitioning play no
    part, so reruns and repartitioning never move a row.
    """
    text_ = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key])
    head = F.substring(F.md5(text_), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_label(train_share: float, seed: int, key: Sequence[str]) -> Column:
    """'train' when the key's unit number is below ``train_share``, else 'test'."""
    return F.when(split_unit(seed, key) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


# Lines are keyed by (file_name, line_no); the number comes first in the hashed
# text so that the text identifies the key unambiguously.
LINE_SPLIT_KEY = ("line_no", "file_name")


def assign_split(df: DataFrame, train_share: float, seed: int = DEFAULT_SEED,
                 key: Sequence[str] = LINE_SPLIT_KEY) -> DataFrame:
    """file_name, line_no, split: the repeatable assignment of each row."""
    return df.select("file_name", "line_no", split_label(train_share, seed, key).alias("split"))


def exact_split(df: DataFrame, group: str, train_share: float, seed: int = DEFAULT_SEED, key: Sequence[str] = LINE_SPLIT_KEY) -> DataFrame:
    """Add ``split`` so that the train set has the share, to the row, in every group.

    Of n rows in a group, the ``train_share * n`` (rounded) with the smallest
    hashes of their key are in train.  That hash is found by counting hashes by
    their highest 16 bits, then by the next 16 among those that match, and so on;
    no rows are sorted.  The result depends on keys and groups alone, not on
    partitions.  Rows that repeat a key share a set, which may then overrun its
    share.  Groups are meant to be few; null is one of them.
    """
    digits = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key])), 1, 12)
    hashed = df.withColumn("_hash", F.conv(digits, 16, 10).cast("bigint"))
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    wanted: dict[str, int] = {}
    found: dict[str, int] = {}
    for shift in (32, 16, 0):
        part = F.shiftright("_hash", shift)
        rows = hashed.select(name.alias("group"), part.alias("part"))
        if found:
            rows = rows.where(F.create_map(*[F.lit(x) for pair in found.items() for x in pair])[F.col("group")] == F.shiftright("part", 16))
        counts = rows.groupBy("group", "part").agg(F.count("*").alias("n"))  # at most 65,536 rows a group
        if not found:
            wanted = {r.group: int(train_share * r.n + 0.5) for r in counts.groupBy("group").agg(F.sum("n").alias("n")).collect()}
            found = {k: -1 for k in wanted}
        targets = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair]) if wanted else F.create_map().cast("map<string,int>")
        so_far = F.sum("n").over(Window.partitionBy("group").orderBy("part"))
        cut = counts.withColumn("so_far", so_far).where(F.col("so_far") >= targets[F.col("group")]).groupBy("group").agg(F.min(F.struct("part", "so_far", "n")).alias("cut"))
        for r in cut.collect():
            found[r.group], wanted[r.group] = r.cut.part, wanted[r.group] - (r.cut.so_far - r.cut.n)
    none = [k for k, n in wanted.items() if n == 0]
    last = F.create_map(*[F.lit(x) for k, v in found.items() for x in (k, -1 if k in none else v)]) if found else F.create_map().cast("map<string,bigint>")
    return hashed.withColumn("split", F.when(F.col("_hash") <= last[name], "train").otherwise("test")).drop("_hash")


def split_counts(assignment: DataFrame) -> DataFrame:
    """Row count per set that holds at least one row."""
    return assignment.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
