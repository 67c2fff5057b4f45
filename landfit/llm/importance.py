"""Drawing documents whose wording is like that of a target, by importance resampling.

A text's features are its runs of one to three words, hashed into buckets.  What
a bucket gains is the logarithm of its share of the target over its share of the
corpus; a document weighs the sum of its gains.  Adding Gumbel noise to the
weights and taking the highest draws without replacement.

Line breaks separate words, so texts are counted by line: each distinct line of
many texts once, times its occurrences, and then the runs that cross lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from landfit.llm.contamination import words
from landfit.llm.shared import Scratch

#: Bytes of text whose lines are counted together.
TOGETHER = 2 << 20
LONGEST = 3


def features(text: list[bytes], part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one to three words in a row, where they start and the CRC-32 of the run; none crosses from one part to the next.

    A checksum goes on from that of the run without its last word.
    """
    spaced = [b" " + word for word in text]
    sums = list(map(crc32, text))
    for n in range(1, LONGEST + 1):
        start = np.flatnonzero(part[n - 1:] == part[:len(part) - n + 1]) if n > 1 else np.arange(len(part))
        yield start, np.array(sums, np.uint32)[start]
        sums = list(map(crc32, spaced[n:], sums))


class Lines:
    """The lines of some texts, each distinct one once."""

    def __init__(self, texts: list[str | None], buckets: int):
        self.buckets = buckets
        numbers: dict[str, int] = {}
        lines = [[numbers.setdefault(line, len(numbers)) for line in (text or "").split("\n")] for text in texts]
        self.line = np.fromiter(chain.from_iterable(lines), np.int64)
        self.doc = np.repeat(np.arange(len(texts)), [len(x) for x in lines])
        split = [words(line) for line in numbers]
        size = np.array([len(x) for x in split], np.int64)
        self.text, self.end = list(chain.from_iterable(split)), np.cumsum(size)
        self.size, self.part = size, np.repeat(np.arange(len(size)), size)

    def inside(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct line and bucket of each run within a line."""
        for start, sums in features(self.text, self.part):
            yield self.part[start], sums % self.buckets

    def across(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Document and bucket of each run that crosses lines; such runs lie in the first and last two words of a line."""
        reach = LONGEST - 1
        size, end = self.size[self.line], self.end[self.line]
        kept = np.minimum(size, 2 * reach)
        occurrence = np.repeat(np.arange(len(kept)), kept)
        place = np.arange(len(occurrence)) - np.repeat(np.cumsum(kept) - kept, kept)
        skipped = np.where(place >= reach, (size - kept)[occurrence], 0)
        at = (end - size)[occurrence] + place + skipped
        doc = self.doc[occurrence]
        for n, (start, sums) in enumerate(features([self.text[x] for x in at.tolist()], doc)):
            crossing = occurrence[start] != occurrence[start + n]
            yield doc[start[crossing]], sums[crossing] % self.buckets


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``TOGETHER`` bytes of text, or one text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(size // TOGETHER)) + 1).tolist(), len(batch)]
        yield from (batch.slice(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]))


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in _groups(batches):
            lines = Lines(batch.column("text").to_pylist(), buckets)
            times = np.bincount(lines.line, minlength=len(lines.size))
            for line, bucket in lines.inside():
                total += np.bincount(bucket, times[line], buckets).astype(np.int64)
            for _, bucket in lines.across():
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket int, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        out[row.bucket] = row.n
    return out


def gains(docs: DataFrame, target: DataFrame, text_column: str = "text", target_column: str = "text", buckets: int = 10_000) -> np.ndarray:
    """What each bucket adds to a weight, in thousandths: the logarithm of its smoothed shares' ratio, rounded down."""
    s, t = bucket_counts(docs, text_column, buckets).tolist(), bucket_counts(target, target_column, buckets).tolist()
    all_s, all_t = sum(s) + buckets, sum(t) + buckets
    return np.array([floor(1000 * log((y + 1) * all_s / ((x + 1) * all_t))) for x, y in zip(s, t)], np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_features`` and ``weight``, the sum of their gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            lines = Lines(batch.column("text").to_pylist(), len(gain))
            by_line, by_doc = np.zeros((3, len(lines.size)), np.int64), np.zeros((3, len(batch)), np.int64)
            by_line[0] = lines.size
            for out, found in ((by_line, lines.inside()), (by_doc, lines.across())):
                for row, bucket in found:
                    out[1] += np.bincount(row, minlength=out.shape[1])
                    out[2] += np.bincount(row, gain[bucket], out.shape[1]).astype(np.int64)
            for total, part in zip(by_doc, by_line):
                total += np.bincount(lines.doc, part[lines.line], len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, by_doc)], ["id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    weighed = docs.mapInArrow(weigh, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    return weighed.withColumnRenamed("id", id_column)


def resample(docs: DataFrame, target: DataFrame, share: float = 0.05, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
             min_words: int = 20, buckets: int = 10_000, seed: int = 42, scratch: Scratch | None = None) -> DataFrame:
    """Draw ``share`` of the documents of at least ``min_words`` words, likelier the more they are like the target.

    Per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` (the
    weight and Gumbel noise made from the seed and the id, in thousandths) and
    ``rank``: 1 for the highest score and so on, null for those not drawn.  Equal
    scores go by id; of rows that repeat an id, any order may result, and those
    without an id come last.

    Texts aren't shuffled, only scores are.  Null and blank texts have no
    features and weigh 0.  Without a target all words count as rare in it.
    Other columns are ignored.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    weighed = with_weights(docs, gains(docs, target, text_column, target_column, buckets), id_column, text_column)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    # Written first, as dealing out ranges reads its input twice.
    scored = scratch.save(weighed.withColumn("score", F.col("weight") + noise).withColumn("long", F.col("n_words") >= min_words))

    # Ranges of scores are ordered on their own and follow each other; the numbers of rows before them add up.
    order = [F.col("long").desc(), F.col("score").desc(), F.col(id_column).asc_nulls_last()]
    ranged = scratch.save(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = {x.range: x.n for x in ranged.where("long").groupBy("range").agg(F.count("*").alias("n")).collect()}  # a row for each partition
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[k] for k in sorted(sizes))]).tolist()))
    n_drawn = floor(round(share * sum(sizes.values()), 9))
    offset = F.get(F.lit([before.get(k, 0) for k in range(max(before, default=0) + 1)]), F.col("range"))
    rank = F.row_number().over(W.partitionBy("range").orderBy(*order)) + offset
    ranked = ranged.withColumn("rank", F.when(F.col("long"), rank).cast("long"))
    return ranked.select(id_column, "n_features", "weight", "score", F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
