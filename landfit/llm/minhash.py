"""Near-duplicate documents: banded MinHash, sequential Bayesian verification, exact confirmation.

Documents are compared as sets of word shingles.  Equal sets are one class from
the start.  Classes that agree in a band of MinHash values are candidates; their
signatures are compared batch by batch, and a pair is dropped as soon as its
similarity reaches the threshold only with a negligible posterior probability.
What survives is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfit.llm.components import connected_components
from landfit.llm.shared import Scratch

#: At a similarity of 0.8, a pair shares none of the bands with probability 3e-6.
BANDS, ROWS = 32, 5
#: MinHash values of which the signature keeps two bits each, in words of 64: first bits, then second bits.
VALUES = 1024
WORDS = VALUES // 64
#: Signature values that have been compared at each decision on a pair.
DECISIONS = 256, VALUES
#: Bits of the map of documents whose texts are looked at again.
MARKS = 1 << 27
#: Highest posterior probability of reaching the threshold at which a pair is dropped.
MISS = 1e-4

_RANDOM = np.random.default_rng(20).integers(0, 2**32, (2, VALUES), dtype=np.uint32)
_FLIP, _FACTOR = _RANDOM[0], _RANDOM[1] | np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text of fewer words is one shingle, a text without any has none.
    """
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    size = min(words, len(word))
    run = np.full(len(word) - size + 1, size, np.uint64)
    for k in range(size):
        run = (run ^ word[k:len(word) - size + 1 + k]) * _MIX
        run ^= run >> np.uint64(29)
    return np.unique(run)


def signature(shingle: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that isn't empty; the bands are made of the first ones."""
    low = np.full(VALUES, 2**32 - 1, np.uint32)
    half = (shingle >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(half), 256):
        low = np.minimum(low, ((half[start:start + 256, None] ^ _FLIP) * _FACTOR).min(0))
    return low


def bits(low: np.ndarray) -> np.ndarray:
    """Two bits of each MinHash value: both agree for two sets with probability (1 + 3 * similarity) / 4."""
    return np.packbits([np.bitwise_count(low) & 1, np.bitwise_count(low & np.uint32(0x55555555)) & 1]).view(np.int64)


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """For each decision, the matching values under which a pair is dropped.

    With a uniform prior, the posterior of the chance p that values match, after m
    matches in n, is Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    out, p = [], (1 + 3 * threshold) / 4
    for n in DECISIONS:
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m) + m * log(p) + (n + 1 - m) * log(1 - p))
        out.append(m)
    return out


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Compare two signature columns batch by batch, and stop where a pair can be dropped."""
    differ = lambda word: F.get(a, F.lit(word)).bitwiseXOR(F.get(b, F.lit(word)))
    matches, out, done = F.lit(0), F.lit(True), 0
    for values, fewest in zip(DECISIONS, least_matches(threshold)):
        for word in range(done // 64, values // 64):
            matches = matches + 64 - F.bit_count(differ(word).bitwiseOR(differ(WORDS + word)))
        out, done = out & (matches >= fewest), values
    return out


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                sets = [shingles(text, words) for text in batch.column(1).to_pylist()]
                low = [signature(one) if len(one) else None for one in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(one) if len(one) else None for one in sets], pa.binary()),
                    pa.array([None if one is None else bits(one) for one in low], pa.list_(pa.int64())),
                    pa.array([None if one is None else [
                        xxhash.xxh3_64_intdigest(one[b * ROWS:(b + 1) * ROWS], seed=b) - 2**63 for b in range(BANDS)
                    ] for one in low], pa.list_(pa.int64())),
                ], ["id", "n_shingles", "digest", "signature", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                sets = [shingles(text, words).view(np.int64) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80, scratch: Scratch | None = None) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (true for that document).
    Texts without words (null, empty, blank) have no shingles and link with
    nothing.  Rows that repeat an id are compared like others, and rows with a
    null id are documents of their own: null component, kept.  Other columns
    don't matter.

    A band that many documents share isn't paired up at once: first each
    document meets the one that has most in common with the band's others, and
    only documents that this leaves in different components are then compared
    with each other.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = scratch.save(texts.mapInArrow(
        _sketch(words), "id long, n_shingles long, digest binary, signature array<long>, bands array<long>"))

    copies = sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    classes = sketches.select("id", "n_shingles", "digest").join(copies.where("n > 1").drop("n"), "digest", "left")
    classes = scratch.save(classes.select("id", "n_shingles", F.coalesce("first", "id").alias("class")))
    single = sketches.where("digest is not null and id is not null").join(
        classes.where("id != class").select("id").distinct(), "id", "left_anti").dropDuplicates(["id"])
    single = scratch.save(single.select("id", "n_shingles", "signature", "bands"))

    bands = single.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = scratch.save(bands.join(shared, "band"))
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    centre = shared.join(company, "id").groupBy("band").agg(F.min(F.struct(-F.col("company"), "id", "n_shingles")).alias("centre"))
    shared = scratch.save(shared.join(centre.select("band", F.col("centre.id").alias("centre"), F.col("centre.n_shingles").alias("size")), "band"))
    ends = F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")
    pairs = shared.where("id != centre").where(_sizes_fit("n_shingles", "size", percent)).select(*ends).distinct()
    side = single.select("id", "signature")
    pairs = pairs.join(side.toDF("b", "signature_b"), "b").join(side.toDF("a", "signature_a"), "a")
    likely = pairs.where(may_be_similar("signature_a", "signature_b", percent / 100)).select("a", "b")
    component = scratch.save(connected_components(_confirmed(likely, texts, words, percent, scratch), scratch))

    # Bands whose members are still in different components: their other pairs.
    member = shared.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = member.where("n > 2").groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    member = member.join(apart.where("low != high").select("band"), "band").join(single.select("id", "signature", "bands"), "id")
    member = scratch.save(member.select("band", "id", "centre", "n_shingles", "component", "signature", "bands"))
    a, b = member.alias("a"), member.alias("b")
    rest = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.id") < F.col("b.id"))
                  & (F.col("a.component") != F.col("b.component")) & (F.col("a.id") != F.col("a.centre")) & (F.col("b.id") != F.col("b.centre"))
                  & _sizes_fit("a.n_shingles", "b.n_shingles", percent)
                  & may_be_similar("a.signature", "b.signature", percent / 100)
                  & (F.col("a.band") == F.array_min(F.array_intersect("a.bands", "b.bands"))))  # once for all common bands
    rest = rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    more = scratch.save(_confirmed(rest, texts, words, percent, scratch))
    found = classes.join(component.withColumnRenamed("id", "class"), "class", "left")
    found = found.select("id", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    if not more.isEmpty():  # these links join whole components, so only those are searched
        for end in ("a", "b"):
            known = component.select(F.col("id").alias(end), "component")
            more = more.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        joined = connected_components(more, scratch).toDF("component_id", "joined")
        found = found.join(joined, "component_id", "left").withColumn("component_id", F.coalesce("joined", "component_id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    """Sets of these sizes can be as similar as asked for."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are as similar as asked for."""
    pairs = scratch.save(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    # No join with the ids themselves: Spark would move it below the bitmap, and shuffle all texts.
    sets = scratch.save(_marked(texts, ids).dropDuplicates(["id"]).mapInArrow(_sets(words), "id long, shingles array<long>"))
    both = pairs.join(sets.toDF("b", "shingles_b"), "b").join(sets.toDF("a", "shingles_a"), "a")
    common = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose hashed id is in a bitmap of ``ids``: all wanted ones and few others.

    The bitmap has ``MARKS`` bits (16 MB) however many ids there are, so it can
    go to every task, and most texts needn't be shuffled to find the wanted ones.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    bitmap = ids.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bitmap"))
    place = F.bitmap_bit_position("mark").cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("mark", mark).withColumn("bucket", F.bitmap_bucket_number("mark"))
    marked = marked.join(F.broadcast(bitmap), "bucket")
    return marked.where(F.getbit(byte, place % 8) == 1).select(*texts.columns)
