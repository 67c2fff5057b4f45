"""Fingerprints that tell apart what was reordered: order MinHash on runs of words.

Every run of words is numbered by its occurrence in the text, so repeats count.
Each slot of a fingerprint selects the runs with the smallest hashes in an order
of its own, puts them back in text order and hashes them together.  Two texts
agree in a slot when they share these runs in the same order, which falls with
their edit distance.  All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Lowest bits of a packed value, which hold a position; longer texts reuse positions after 2^24 words.
PLACE = (1 << 24) - 1
#: Documents of a block of neighbouring ids, about, and how many blocks there are at most.
BLOCK, BLOCKS = 1024, 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(ascending: Column, value: Column, steps: Column) -> Column:
    """How many elements of a sorted array are under ``value``, by binary search."""
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(ascending, n + step - 1) < value, n + step).otherwise(n))


def fingerprint(text: Column | str, words: int = 3, runs: int = 2, slots: int = 64) -> Column:
    """``array<int>`` of ``slots`` values, each made of ``runs`` runs of ``words`` words.

    Words stand between ASCII white space.  Runs at the end of a text are
    shorter.  Null and blank texts share one fingerprint, which agrees with that
    of no other text but by chance.
    """
    text = text if isinstance(text, Column) else F.col(text)
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def packed(hash_: Column, place: Column) -> Column:
        return hash_.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.bitwiseAND(F.lit(PLACE)).cast("long"))

    def hashed(word: Column) -> Column:
        return F.sort_array(F.transform(word, lambda w, i: packed(F.xxhash64(w, *(F.get(word, i + k) for k in range(1, words))), i)))

    def numbered(run: Column, steps: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            start = x.bitwiseAND(F.lit(~PLACE))
            first = (i == 0) | (F.get(run, i - 1) < start)
            return packed(F.xxhash64(start, F.when(first, F.lit(0)).otherwise(i - _before(run, start, steps))), x)
        return F.sort_array(F.transform(run, one))

    def slot(run: Column, steps: Column, start: Column) -> Column:
        def at(n: Column) -> Column:
            chosen = F.array(*(F.get(run, (n + k) % F.greatest(F.size(run), F.lit(1))) for k in range(runs)))
            in_order = F.sort_array(F.transform(chosen, lambda x: F.shiftleft(x.bitwiseAND(F.lit(PLACE)), 40).bitwiseOR(F.shiftrightunsigned(x, 24))))
            return F.xxhash64(F.transform(in_order, lambda x: x.bitwiseAND(F.lit((1 << 40) - 1)))).bitwiseAND(F.lit(2**31 - 1)).cast("int")
        return _let(_before(run, start, steps), at)

    def sketch(run: Column, steps: Column) -> Column:
        starts = F.array(*(F.lit(-(2**63) + k * (2**64 // slots)) for k in range(slots)))
        return F.transform(starts, lambda start: slot(run, steps, start))

    # Powers of two, from the largest that isn't over the array's size, down to 1.
    all_steps = F.array(*(F.lit(1 << k) for k in range(30, -1, -1)))
    steps_of = lambda array: F.filter(all_steps, lambda step: step <= F.size(array))
    return _let(split, lambda word: _let(hashed(word), lambda run: _let(steps_of(run), lambda steps: _let(
        numbered(run, steps), lambda again: sketch(again, steps)))))


def as_text(sketch: Column | str) -> Column:
    """A fingerprint in hexadecimal, 8 digits a slot."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the slots in which two fingerprints agree."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(a)


def with_next(docs: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next smaller id; the smallest is followed by the largest.

    Neighbouring ids are blocks, each ordered on its own.  They are cut at
    approximate quantiles of the ids, so they hold about as many documents each
    however the ids are spread.  The largest document of a block also goes to the
    block above, where it follows the smallest.  Null ids come after all others;
    of rows that repeat an id, any order may result.  Columns that already have
    the name of a new one are replaced.
    """
    count = docs.agg(F.count(id_column)).first()[0]
    blocks = min(BLOCKS, count // BLOCK + 1)
    shares = [k / blocks for k in range(1, blocks)]
    cuts = sorted(set(docs.agg(F.percentile_approx(id_column, shares, 10 * BLOCKS)).first()[0] or [])) if shares else []
    steps = F.array(*(F.lit(1 << k) for k in range(len(cuts).bit_length() - 1, -1, -1)))
    block = _before(F.lit(cuts), F.col("id"), steps) if cuts else F.lit(0)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id")).withColumn("block", block)

    tops = rows.groupBy("block").agg(F.max("id").alias("id"))
    above = F.coalesce(F.lead("block").over(W.orderBy("block")), F.first("block").over(W.orderBy("block")))
    guests = tops.select("id", above.alias("above"))  # at most BLOCKS rows
    rows = rows.join(F.broadcast(guests), "id", "left")
    rows = rows.withColumn("guest", F.explode(F.when(F.col("above").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    rows = rows.withColumn("block", F.when(F.col("guest"), F.col("above")).otherwise(F.col("block")))
    order = W.partitionBy("block").orderBy("guest", F.col("id").desc_nulls_last())
    new = {f"next_{name}": F.lead(F.col("row")[name]).over(order) for name in columns}
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in new]
    found = rows.withColumns({f"new_{k}": value for k, value in enumerate(new.values())}).where("not guest")
    return found.select(*kept, *(F.col(f"new_{k}").alias(name) for k, name in enumerate(new)))
