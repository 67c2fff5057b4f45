"""Near-duplicate embeddings by sorted passes over random projections.

A pass hashes every vector to the signs of random projections, one after the
other in a long, sorts each label's vectors by it and compares every vector with
its neighbours in a window.  Where more vectors than a window holds share the
leading signs that the search relies on, they are compared all with all, in
pairs of blocks that are pieces of work of their own.  Verified pairs are joined
up over all passes.  Within the groups that result, all pairs are then counted
in blocks too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acos, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from landfit.llm.components import connected_components
from landfit.llm.shared import Scratch

#: Sign bits of a pass; 63 of them are a positive long.
BITS = 63
#: Chance that no pass brings a pair at the threshold together.
MISS = 1e-4
#: Vectors of a block.
BLOCK = 4096
#: Vectors that stand closer than this in the order of a pass are compared.
WINDOW = 1024
#: In place of a second block: all rows of the piece of work.
ALL = -1
#: Comparisons that take as long as to hash and move a vector in a pass.
MOVED = 1000
#: Passes of one job; each adds two copies of the vectors to what the job shuffles.
AT_ONCE = 4
#: More passes than these are worth their cost only if they save comparisons.
PASSES = 64
#: Vectors of a label, about, from which the number of leading bits is chosen.
SAMPLE = 4096


def passes_for(depth: np.ndarray, threshold: float) -> np.ndarray:
    """Passes that keep the chance to miss a pair at the threshold, if vectors meet that share ``depth`` leading bits."""
    with np.errstate(divide="ignore"):
        return np.maximum(1, np.ceil(log(MISS) / np.log1p(-((1 - acos(threshold) / pi) ** depth))))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _runs(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows that agree in the columns."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for column in columns:
        values = column.to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new).tolist()
    return zip(starts, [*starts[1:], n])


def _signs(rows: np.ndarray, number: int) -> np.ndarray:
    """Sign bits of pass ``number``, the first one highest."""
    planes = np.random.default_rng([number, rows.shape[1]]).standard_normal((rows.shape[1], BITS))
    return (rows @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _depth(threshold: float):
    """For sampled vectors of a label: the leading bits that two vectors must share to be sure to meet, and the passes.

    These are as few bits as leave no more vectors together than a window holds.
    Vectors that all point much the same way share so many bits that this would
    take too many passes; the depth with the least work is taken for them.
    Any depth finds the same links.
    """
    def run(sample: pa.Table) -> pa.Table:
        rows, vectors = _matrix(sample["vector"].combine_chunks()), sample["vectors"][0].as_py()
        depth, together = np.arange(BITS + 1), np.zeros(BITS + 1)
        for number in range(8):
            signs = _signs(rows, number)
            for k in range(BITS + 1):
                found = np.unique(signs >> (BITS - k), return_counts=True)[1]
                together[k] += (found * (found - 1)).sum() / max(1, len(rows) * (len(rows) - 1)) / 8
        passes, met = passes_for(depth, threshold), vectors * together
        fits = np.flatnonzero((met <= WINDOW / 2) & (passes <= PASSES))
        best = int(fits[0] if len(fits) else np.argmin(passes * (MOVED + np.maximum(WINDOW, met))))
        return pa.table({"label": sample["label"][:1], "size": sample["size"][:1], "depth": pa.array([best], pa.int32()), "passes": pa.array([int(passes[best])], pa.int32())})
    return run


def _keys(first: int):
    """Sign bits ``key`` of each pass from ``first`` on, and ``run``, as many leading ones as the row's ``depth`` says."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, passes, depth = (batch.column(name).to_numpy() for name in ("size", "passes", "depth"))
            for length in np.unique(size).tolist():
                own = np.flatnonzero(size == length)
                rows = _matrix(batch.column("vector").take(pa.array(own)))
                for number in range(first, min(first + AT_ONCE, int(passes[own].max()))):
                    used = passes[own] > number
                    some, keys = own[used], _signs(rows[used], number)
                    kept = batch.select(["label", "size", "id"]).take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.full(len(some), number, np.int32)), pa.array(keys),
                                                      pa.array(keys >> (BITS - depth[some].astype(np.int64)))], ["label", "size", "id", "number", "key", "run"])
    return run


def _in_order(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``keyed`` with ``place``, their position when all are sorted by pass, label and key."""
    order = ["number", "label", "size", "key", "id"]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = scratch.save(placed).withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND(F.lit((1 << 33) - 1))})
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))  # a row per task of the sort
    before = F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    placed = placed.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return placed.withColumn("place", F.col("before") + F.col("place")).drop("part", "before")


def _in_windows(placed: DataFrame) -> DataFrame:
    """Rows cut into tiles of a window's length, once for their ``own`` tile ``i`` and once for the one before it.

    A tile is compared with all rows that it gets, so all vectors meet that stand
    less than ``WINDOW`` apart, across the borders of tasks too.
    """
    rows = placed.withColumns({"own": F.floor(F.col("place") / WINDOW).cast("int"), "run": F.lit(-1).cast("long")}).drop("key", "place")
    return rows.withColumns({"i": F.explode(F.array(F.col("own"), F.col("own") - 1)), "j": F.lit(ALL)})


def _sorted_pairs(rows: DataFrame, group: list[str]) -> DataFrame:
    return rows.repartition(*group, "i", "j").sortWithinPartitions(*group, "i", "j")


def _in_blocks(rows: DataFrame, members: DataFrame, group: list[str], over: int = 0) -> DataFrame:
    """``rows`` once for each pair of blocks ``i``, ``j`` of their group that their ``own`` block is in.

    ``members`` has the columns of ``group`` for every row.  Groups of no more
    than ``over`` rows are left out.
    """
    large = members.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > (over or BLOCK))
    large = large.select(*group, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(large, group, "inner" if over else "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "blocks")


def _each(group: list[str], work: Callable[[pa.Table], pa.RecordBatch]):
    """Apply ``work`` to the rows of each pair of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            runs = list(_runs(*(held[k].combine_chunks() for k in (*group, "i", "j"))))
            for start, end in runs[:-1]:
                yield work(held.slice(start, end - start))
            held = held.slice(runs[-1][0]) if runs else None
        if held is not None and len(held):
            yield work(held)
    return run


def _near(group: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the first block, a few at a time, those of the second, and which of them link."""
    ids, own, rows = group["id"].to_numpy(), group["own"].to_numpy(), _matrix(group["vector"].combine_chunks())
    first, second = group["i"][0].as_py(), group["j"][0].as_py()
    left, right = np.flatnonzero(own == first), np.flatnonzero((own == second) | (second == ALL))
    others = rows[right].T
    for start in range(0, len(left), 256):
        part = left[start:start + 256]
        near = rows[part] @ others >= threshold
        yield part, right, near & (ids[part][:, None] != ids[right])


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest row that each row is joined with, after links between rows ``a`` and ``b``."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        group = group.copy()
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _link(threshold: float):
    """Links of two blocks, reduced to one per row."""
    def link(rows: pa.Table) -> pa.RecordBatch:
        ids, group = rows["id"].to_numpy(), np.arange(len(rows))
        for left, right, near in _near(rows, threshold):
            a, b = np.nonzero(near)
            group = _joined(group, left[a], right[b])
        linked = np.flatnonzero(group != np.arange(len(rows)))
        return pa.RecordBatch.from_arrays([pa.array(ids[group[linked]]), pa.array(ids[linked])], ["a", "b"])
    return link


def _count(threshold: float):
    """How many vectors of the other block each one links with."""
    def count(rows: pa.Table) -> pa.RecordBatch:
        ids, copies, found = rows["id"].to_numpy(), rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
        for left, right, near in _near(rows, threshold):
            found[left] += near @ copies[right]
            if rows["i"][0] != rows["j"][0]:
                found[right] += copies[left] @ near
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "links"])
    return count


def near_duplicate_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", threshold: float = 0.93, scratch: Scratch | None = None) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Returns one row per vector: its id, ``n_links`` (other vectors that it
    links with), ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that vector).  Vectors that are null, empty or zero, hold
    null or non-finite components, or have no label link with nothing; so do
    vectors of different lengths.  Rows that repeat an id count as copies.

    Equal vectors are compared once.  Each pair at the threshold is missed with a
    chance of ``MISS`` at most, wherever the other vectors point.  Where many of
    a label point much the same way, the comparisons grow with the square of
    their number.
    """
    scratch = scratch or Scratch(embeddings.sparkSession)
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    valid = valid.withColumn("label", F.xxhash64("label"))
    copies = valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    copies = scratch.save(copies.withColumn("size", F.size("vector")))
    repeated = copies.where("copies > 1").select("label", "vector", F.col("id").alias("first"))
    classes = scratch.save(valid.join(repeated, ["label", "vector"], "left").select("id", F.coalesce("first", "id").alias("class")))

    sizes = copies.groupBy("label", "size").agg(F.count("*").alias("vectors")).where("vectors > 1")
    sample = copies.join(sizes, ["label", "size"]).where(F.pmod(F.xxhash64("id"), F.ceil(F.col("vectors") / SAMPLE)) == 0)
    depths = sample.select("label", "size", "vector", "vectors").groupBy("label", "size").applyInArrow(_depth(threshold), "label long, size int, depth int, passes int")
    depths = sizes.join(depths, ["label", "size"], "left").select("label", "size", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("passes", F.lit(1)).alias("passes"))
    depths = scratch.save(depths)

    run, links = ["number", "label", "size", "run"], None
    for first in range(0, depths.agg(F.max("passes")).first()[0] or 0, AT_ONCE):
        start = scratch.mark()
        keyed = copies.join(depths.where(F.col("passes") > first), ["label", "size"]).select("label", "vector", "id", "size", "depth", "passes")
        placed = _in_order(keyed.mapInArrow(_keys(first), "label long, size int, id long, number int, key long, run long"), scratch)
        dense = _in_blocks(placed.drop("key", "place"), placed, run, WINDOW)
        met = _in_windows(placed).unionByName(dense).join(copies.select("id", "label", "size", "vector"), ["id", "label", "size"])
        found = _sorted_pairs(met, run).mapInArrow(_each(run, _link(threshold)), "a long, b long")
        links = scratch.save((found if links is None else links.unionByName(found)).distinct())
        scratch.drop(start - 1 if first else start, start + 1)
    if links is None:
        component = classes.select("id", F.col("id").alias("component")).limit(0)
    else:
        component = scratch.save(connected_components(links, scratch))

    counts = _sorted_pairs(_in_blocks(component.join(copies, "id"), component, ["component"]), ["component"]).mapInArrow(_each(["component"], _count(threshold)), "id long, links long")
    counts = counts.groupBy("id").agg(F.sum("links").alias("links"))

    found = copies.select("id", "copies").join(component, "id", "left").join(counts, "id", "left")
    found = found.select(F.col("id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component")
    found = classes.join(found, "class").select("id", "links", F.coalesce("component", "class").alias("component"))
    found = rows.select("id").join(found.dropDuplicates(["id"]), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
