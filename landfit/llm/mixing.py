"""Mixing the sources of a corpus to target weights.

The weight of a source is its share of all tokens to the power of an exponent:
1 keeps the shares, 0 makes all sources equal.  The exponent is found by
bisection, so that the weights reach an entropy or no source repeats too often.
Each source then fills its part of the budget with passes over its documents,
every pass in an order of its own that keeps blocks of neighbouring documents
together, and stops within a pass where the budget ends.  All of it is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from landfit.llm.shared import Scratch

#: Ids of a block that stays together in the order of a pass.
BLOCK = 1024
#: Exponents tried in one pass over the sources' token counts; each pass narrows the range as much.
TRIED = 32
#: Ranges of a source's order that are summed up before the one in which a pass ends is searched.
RANGES = 4096


def words(text: Column | str) -> Column:
    """Number of words, the measure of tokens before a tokenizer has run; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def exponent(sources: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent closest to 1 that gives at least ``entropy``, or the flattest one within ``repeats``.

    ``sources`` has a row per source with its ``tokens``, none of them 0.
    ``entropy`` is a share (0 to 1) of the highest possible one.  ``repeats`` is
    how often the most repeated source may be passed over, in a budget that uses
    every document once at least.  If both are given, the repeats limit wins.
    An entropy out of reach gives 0, a limit that even 1 can't hold gives 1.
    """
    def search(too_low: Column) -> float:
        """Bisect 0 to 1 for where ``too_low``, true under some exponent and false above, ends."""
        low, high = 0.0, 1.0
        while high - low > 1e-7:
            step = (high - low) / TRIED
            tried = sources.select("tokens", F.explode(F.array(*(F.lit(low + k * step) for k in range(TRIED + 1)))).alias("t"))
            part = F.pow("tokens", "t")
            sums = (tried.groupBy("t").agg(F.sum(part).alias("z"), F.sum(part * F.col("t") * F.ln("tokens")).alias("zl"),
                                           F.count("*").alias("n"), F.min("tokens").alias("least"), F.max("tokens").alias("most")))
            under = sums.where(too_low).agg(F.max("t")).first()[0]
            if under is None:
                return low
            if under >= high:
                return high
            low, high = under, under + step
        return (low + high) / 2

    found = 1.0
    if entropy is not None:
        flat_enough = F.ln("z") - F.col("zl") / F.col("z") >= entropy * F.ln("n")
        found = search(flat_enough)
    if repeats is not None:
        too_often = (1 - F.col("t")) * F.ln(F.col("most") / F.col("least")) > F.ln(F.lit(float(repeats)))
        limit = search(too_often)
        found = limit if entropy is None else max(found, limit)
    return found


def _reached(parts: DataFrame, limits: DataFrame) -> DataFrame:
    """The ``place`` at which each source's running sum of tokens reaches its limit.

    ``parts`` has ``mixed``, ``place`` (a hash) and ``tokens``; ``limits`` has
    ``mixed`` and ``left``, no more than the source's sum.  The result's ``left``
    is what the limit leaves for that place.  Sums of ``RANGES`` ranges of places
    come first, then those in the range where the limit lies, so that no task has
    to sort a whole source.
    """
    def step(sums: DataFrame, limits: DataFrame, place: str) -> DataFrame:
        before = F.sum("tokens").over(W.partitionBy("mixed").orderBy(place).rowsBetween(W.unboundedPreceding, -1))
        sums = sums.withColumn("before", F.coalesce(before, F.lit(0))).join(limits, "mixed")
        return sums.where("before < left and before + tokens >= left").select("mixed", place, (F.col("left") - F.col("before")).alias("left"))

    parts = parts.groupBy("mixed", "place").agg(F.sum("tokens").alias("tokens")).withColumn("range", F.floor(F.col("place") / (2.0**64 / RANGES)))
    ranges = step(parts.groupBy("mixed", "range").agg(F.sum("tokens").alias("tokens")), limits, "range")
    return step(parts.join(ranges.select("mixed", "range"), ["mixed", "range"]), ranges.select("mixed", "left"), "place")


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", tokens: Column | None = None,
        entropy: float | None = None, repeats: float | None = 2.0, budget: int | None = None, seed: int = 0,
        scratch: Scratch | None = None) -> DataFrame:
    """Repeat (or cut) each source's documents to its weight in the budget.

    Returns the rows of ``docs``, as often as they are used, with ``epoch`` (0
    for the first pass over the source) and ``position``.  Ordered by position,
    any stretch of the result holds the sources by their weights.  ``budget`` is
    in tokens; by default it is the smallest that uses every document.  A source
    overruns its part by less than a document.

    A null source is a source of its own.  Documents without tokens cost
    nothing and come with every full pass.  Rows that repeat an id in a source
    are taken or left together.  Columns named ``epoch`` or ``position`` are
    replaced.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    tokens = words("text") if tokens is None else tokens
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    block = F.floor(F.coalesce(F.col(id_column).cast("double"), F.lit(-1.0)) / BLOCK).cast("long")
    sizes = scratch.save(docs.select(source.alias("mixed"), F.col(id_column).alias("id"), block.alias("block"), tokens.alias("tokens")))
    blocks = scratch.save(sizes.groupBy("mixed", "block").agg(F.sum("tokens").alias("tokens")))
    sources = scratch.save(blocks.groupBy("mixed").agg(F.sum("tokens").alias("tokens")))

    power = exponent(sources.where("tokens > 0"), entropy, repeats)
    weight = F.pow("tokens", F.lit(power))
    whole = sources.where("tokens > 0").agg(F.sum(weight).alias("z"), F.max(F.col("tokens") / weight).alias("all")).first()
    each = (budget / whole.z if budget is not None else whole["all"]) if whole.z else 0.0
    # A source's part of the budget, in passes over it; those without tokens get one.
    passes = F.when(F.col("tokens") > 0, F.round(weight * each / F.col("tokens"), 9)).otherwise(1.0)
    sources = sources.withColumn("passes", passes).withColumn("full", F.floor("passes").cast("int"))
    sources = sources.withColumn("rest", (F.col("passes") - F.col("full")) * F.col("tokens"))

    # Where the last, partial pass ends: the block first, then the document in it.
    block_order = F.xxhash64(F.lit(seed), "full", "block")
    id_order = F.xxhash64(F.lit(seed + 1), "full", "id")
    partial = sources.where("rest > 0").select("mixed", "full", "rest")
    ordered = blocks.join(partial, "mixed").select("mixed", "block", block_order.alias("place"), "tokens")
    last = _reached(ordered, partial.select("mixed", F.col("rest").alias("left")))
    last = scratch.save(ordered.join(last, ["mixed", "place"]).join(partial, "mixed").select("mixed", "block", "full", "left", F.col("place").alias("end_b")))
    inside = sizes.join(last.select("mixed", "block", "full"), ["mixed", "block"]).select("mixed", id_order.alias("place"), "tokens")
    end = _reached(inside, last.select("mixed", "left")).select("mixed", F.col("place").alias("end_d"))
    end = last.select("mixed", "end_b").join(end, "mixed")
    plan = scratch.save(sources.join(end, "mixed", "left").select("mixed", "passes", "full", "end_b", "end_d"))

    kept = F.struct(*(docs[x] for x in docs.columns if x not in ("epoch", "position")))
    used = docs.select(kept.alias("row"), source.alias("mixed"), block.alias("block"), F.col(id_column).alias("id")).join(plan, "mixed")
    in_rest = (block_order < F.col("end_b")) | ((block_order == F.col("end_b")) & (id_order <= F.col("end_d")))
    times = F.col("full") + F.coalesce(in_rest.cast("int"), F.lit(0))
    used = used.withColumn("epoch", F.explode(F.sequence(F.lit(0), times))).where(F.col("epoch") < times)
    place = (F.xxhash64(F.lit(seed), "epoch", "block") / 2.0**64 + 0.5) + F.xxhash64(F.lit(seed + 1), "epoch", "id") / 2.0**96
    return used.withColumn("position", (F.col("epoch") + place) / F.col("passes")).select("row.*", "epoch", "position")
