"""Aligning the tokens of two tokenizers over a whole corpus.

Two tokens are linked where their bytes overlap.  How many documents hold a pair
of ids linked tells which id of one vocabulary stands for which of the other.
The pairs don't fit into memory, so they are counted outside of it: every block
of documents writes its sorted (pair, document) records as compressed runs, one
for each radix of the first id.  The runs of a radix are merged through a heap,
a bounded number at a time, and the counts then go past the same runs again to
reach the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heapreplace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfit.llm.shared import Scratch

#: Bytes of text that are encoded together, and links of a block; they bound a task's memory.
TOGETHER, BLOCK_LINKS = 1 << 20, 4 << 20
#: Runs that one task merges.
FAN_IN = 256
#: A record is one integer: 20 bits for each id and 23 for the document's place in its block.
ID_BITS, ROW_BITS = 20, 23
#: Lowest bits of the first id, which pick the radix: frequent ids are neighbours and so spread over all.
RADIX_BITS = 6

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass(frozen=True)
class Alignment:
    """``documents`` has a row per document, ``pairs`` one per linked pair of ids."""

    documents: DataFrame
    pairs: DataFrame


class TwoTokenizers:
    """A byte-level tokenizer (a) and a piece tokenizer (b) that encode the same bytes."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are text
        self.b = SentencePieceProcessor(model_file=b_path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [x for x in range(256) if x not in printable]
        byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
        a_bytes = [b""] * self.a.get_vocab_size()
        for token, id_ in self.a.get_vocab().items():
            a_bytes[id_] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        pieces = [(self.b.id_to_piece(k), self.b.is_byte(k)) for k in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(x[3:5], 16)]) if byte else x.replace("▁", " ").encode() for x, byte in pieces]
        self.bytes = [pa.array(x, pa.binary()) for x in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(x) for x in table]) for table in (a_bytes, b_bytes)]
        # An id in a group, and the last one of its side in the group.
        self.names = pa.array([b"%d%s" % (k, end) for table, ends in ((a_bytes, b",|"), (b_bytes, b",;"))
                               for k in range(len(table)) for end in (ends[:1], ends[1:])], pa.binary())

    def aligned(self, texts: list[str]) -> tuple[list[np.ndarray], list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its ``COUNTS`` and its groups in writing; for each link the text's number and both ids."""
        spaced = [" " + text for text in texts]
        found = [[x.ids for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)], self.b.encode(texts, num_threads=1)]
        ids, n = [], []
        for each in found:
            n.append(np.array([len(x) for x in each], np.int64))
            ids.append(np.fromiter(chain.from_iterable(each), np.int32, n[-1].sum()))
        same = np.array([len(text) > 0 for text in texts], bool)
        for side in range(2):
            data, offsets = _joined(self.bytes[side], ids[side])
            cuts = offsets[np.concatenate([[0], np.cumsum(n[side])])].tolist()
            same &= np.array([data[lo:hi] == text.encode() for lo, hi, text in zip(cuts, cuts[1:], spaced)], bool)
        ids = [x[np.repeat(same, k)] for x, k in zip(ids, n)]
        n = [k * same for k in n]

        # Both sides now spell the same bytes, so their tokens' ends are places on one line.
        doc = [np.repeat(np.arange(len(texts)), k) for k in n]
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids)]
        ending = [np.zeros(ends[0][-1] + 1 if len(ends[0]) else 0, bool) for _ in range(2)]
        for mark, end in zip(ending, ends):
            mark[end] = True
        cut = np.flatnonzero(ending[0] | ending[1])  # a link ends wherever a token does
        link = [np.searchsorted(end, cut) for end in ends]
        common = np.flatnonzero(ending[0] & ending[1])
        until = [np.searchsorted(end, common, "right") for end in ends]
        counts = [*n, np.bincount(doc[0][until[0] - 1], minlength=len(texts)), np.bincount(doc[0][link[0]], minlength=len(texts))]

        # In writing, a group's tokens of a come before those of b.
        group = [np.searchsorted(common, end) for end in ends]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        order[np.arange(len(ids[0])) + np.concatenate([[0], until[1]])[group[0]]] = 2 * ids[0].astype(np.int64) + ending[1][ends[0]]
        order[np.arange(len(ids[1])) + until[0][group[1]]] = 2 * (ids[1].astype(np.int64) + len(self.sizes[0])) + ending[0][ends[1]]
        data, offsets = _joined(self.names, order)
        cuts = offsets[np.concatenate([[0], np.cumsum(n[0] + n[1])])].tolist()
        groups = [data[lo:max(lo, hi - 1)] for lo, hi in zip(cuts, cuts[1:])]
        return counts, groups, doc[0][link[0]], ids[0][link[0]], ids[1][link[1]]


def _joined(table: pa.BinaryArray, rows: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The table's values at the rows, one after the other, and where each starts and ends."""
    if not len(rows):
        return b"", np.zeros(1, np.int32)
    _, offsets, data = table.take(pa.array(rows)).buffers()
    return data.to_pybytes(), np.frombuffer(offsets, np.int32, len(rows) + 1)


@lru_cache(maxsize=1)
def _tokenizers(a_path: str, b_path: str) -> TwoTokenizers:
    return TwoTokenizers(a_path, b_path)


def _pack(values: np.ndarray, kind: type) -> bytes:
    """Compress integers; bytes of equal weight stand together, as most are zero."""
    return zstandard.compress(values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


def _runs(block: int, keys: list[np.ndarray]) -> pa.RecordBatch:
    """The sorted records of a block, cut by radix: distinct pairs, their numbers of documents, and these with the number of links."""
    keys = np.sort(np.concatenate(keys))
    start = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(start, append=len(keys)), keys[start]
    pair, row = keys >> ROW_BITS, keys & (1 << ROW_BITS) - 1
    cuts = np.searchsorted(pair, np.arange(1, 1 << RADIX_BITS) << 2 * ID_BITS - RADIX_BITS)
    out = []
    for radix, (p, r, t) in enumerate(zip(*(np.split(x, cuts) for x in (pair, row, times)))):
        if len(p):
            first = np.flatnonzero(np.diff(p, prepend=-1))
            out.append({"block": block, "radix": radix, "pairs": _pack(np.diff(p[first], prepend=0), np.int64),
                        "sizes": _pack(np.diff(first, append=len(p)), np.int64), "rows": _pack(r, np.uint32), "times": _pack(t, np.uint32)})
    return pa.RecordBatch.from_pylist(out, RUN)


RUN = pa.schema([("block", pa.int64()), ("radix", pa.int32()), ("pairs", pa.binary()), ("sizes", pa.binary()), ("rows", pa.binary()), ("times", pa.binary())])


def _texts_and_runs(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str, digest: bool) -> Iterator[pa.RecordBatch]:
    """A row for every document, and one for every run of records."""
    both = _tokenizers(a_path, b_path)
    block = TaskContext.get().partitionId() << 32
    keys, rows, links = [], 0, 0
    for batch in batches:
        texts = batch.column("text")
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), len(texts)]
        for lo, hi in zip(cuts, cuts[1:]):
            counts, groups, doc, a, b = both.aligned([x or "" for x in texts[lo:hi].to_pylist()])
            place = np.arange(rows, rows + hi - lo)
            groups = [hashlib.sha256(x).hexdigest() if x else "" for x in groups] if digest else [x.decode() for x in groups]
            columns = {"id": batch.column("id")[lo:hi], "groups": pa.array(groups, pa.string()), "row": pa.array(place, pa.int32()),
                       "block": pa.array(np.full(hi - lo, block))} | {name: pa.array(x, pa.int64()) for name, x in zip(COUNTS, counts)}
            yield _filled(pa.RecordBatch.from_pydict(columns), batch.schema.field("id").type)
            low = a & (1 << RADIX_BITS) - 1
            side = (low.astype(np.int64) << ID_BITS - RADIX_BITS) + (a >> RADIX_BITS)
            keys.append(((side << ID_BITS) + b << ROW_BITS) + place[doc])
            rows, links = rows + hi - lo, links + len(doc)
            if links >= BLOCK_LINKS or rows >= (1 << ROW_BITS) - (1 << 17):
                yield _filled(_runs(block, keys), batch.schema.field("id").type)
                block, keys, rows, links = block + 1, [], 0, 0
    if links:
        yield _filled(_runs(block, keys), batch.schema.field("id").type)


def _filled(batch: pa.RecordBatch, id_type: pa.DataType) -> pa.RecordBatch:
    """The columns of documents and of runs, null where the other kind has them."""
    schema = [pa.field("id", id_type), pa.field("row", pa.int32()), *(pa.field(x, pa.int64()) for x in COUNTS), pa.field("groups", pa.string()), *RUN]
    return pa.RecordBatch.from_arrays([batch.column(f.name) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in schema], schema=pa.schema(schema))


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum the counts of equal pairs over sorted runs: one first id after the other, through a heap of the runs' next ids."""
    cuts = []
    for pairs, _ in runs:
        first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1)).tolist()
        cuts.append([*first, len(pairs)])
    heap = [(int(pairs[0] >> ID_BITS), k, 0) for k, (pairs, _) in enumerate(runs) if len(pairs)]
    heapify(heap)
    while heap:
        side, parts = heap[0][0], []
        while heap and heap[0][0] == side:
            _, k, at = heap[0]
            pairs, counts = runs[k]
            parts.append((pairs[cuts[k][at]:cuts[k][at + 1]], counts[cuts[k][at]:cuts[k][at + 1]]))
            if cuts[k][at + 1] < len(pairs):
                heapreplace(heap, (int(pairs[cuts[k][at + 1]] >> ID_BITS), k, at + 1))
            else:
                heappop(heap)
        if len(parts) == 1:
            yield parts[0]
            continue
        pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.concatenate([c for _, c in parts]))
        yield pairs, total


def _merge_runs(table: pa.Table) -> pa.Table:
    runs = [(np.cumsum(_unpack(x["pairs"], np.int64)), _unpack(x["sizes"], np.int64)) for x in table.select(["pairs", "sizes"]).to_pylist()]
    pairs, counts = map(np.concatenate, zip(*merged(runs)))
    return pa.table({"radix": table["radix"][:1], "part": table["part"][:1], "pairs": pa.array([_pack(np.diff(pairs, prepend=0), np.int64)], pa.binary()),
                     "sizes": pa.array([_pack(counts, np.int64)], pa.binary())})


def _count_pairs(runs: DataFrame, parts: int, scratch: Scratch) -> DataFrame:
    """Merge runs, ``FAN_IN`` of them in a task, until one is left for each radix."""
    runs = runs.select("radix", "part", "pairs", "sizes")
    while True:
        runs = scratch.save(runs.groupBy("radix", "part").applyInArrow(_merge_runs, "radix int, part int, pairs binary, sizes binary"))
        if parts <= 1:
            return runs
        runs, parts = runs.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")), -(-parts // FAN_IN)


def _highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair's count is the highest of its first id, whose pairs follow each other."""
    first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))


def _back(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """What the pairs of a radix add to each document of some blocks."""
    schema = pa.schema([("block", pa.int64()), ("best", pa.binary()), ("total", pa.binary())])
    if not len(runs):
        return schema.empty_table()
    pairs, counts = np.cumsum(_unpack(counted["pairs"][0].as_py(), np.int64)), _unpack(counted["sizes"][0].as_py(), np.int64)
    highest, out = _highest(pairs, counts), []
    for run in runs.select(["block", "pairs", "sizes", "rows", "times"]).to_pylist():
        at = np.repeat(np.searchsorted(pairs, np.cumsum(_unpack(run["pairs"], np.int64))), _unpack(run["sizes"], np.int64))
        rows, times = _unpack(run["rows"], np.uint32), _unpack(run["times"], np.uint32).astype(np.int64)
        best, total = np.zeros((2, rows.max() + 1), np.int64)
        np.add.at(best, rows, times * highest[at])
        np.add.at(total, rows, times * counts[at])
        out.append({"block": run["block"], "best": _pack(best, np.int64), "total": _pack(total, np.int64)})
    return pa.Table.from_pylist(out, schema)


def _add_up(docs: pa.Table, added: pa.Table) -> pa.Table:
    """Sum what all radices add to the documents of one block."""
    rows = docs["row"].to_numpy()
    sums = np.zeros((2, rows.max() + 1), np.int64)
    for x in added.to_pylist():
        for k, name in enumerate(("best", "total")):
            part = _unpack(x[name], np.int64)
            sums[k, :len(part)] += part
    out = docs.select(["id", *COUNTS])
    return out.append_column("n_best", pa.array(sums[0, rows])).append_column("count_sum", pa.array(sums[1, rows])).append_column("groups", docs["groups"])


def align(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text",
          digest: bool = False, scratch: Scratch | None = None) -> Alignment:
    """Align the tokens of two tokenizers in every text and count linked ids over all texts.

    ``a_path`` is a byte-level tokenizer's JSON file, which encodes a space and
    the text; ``b_path`` is a SentencePiece model, which adds that space itself.

    ``documents`` has, for each row of ``docs``, its id, the numbers of tokens
    (``n_a``, ``n_b``), of groups between common ends (``n_groups``) and of
    links (``n_links``); of these links those whose pair is in as many documents
    as any of the same a id (``n_best``); the sum over links of their pair's
    documents (``count_sum``); and the ``groups`` as ``a1,a2|b1;a3|b2,b3``, or
    with ``digest`` their SHA-256 in hexadecimal.  ``pairs`` has ``a, b,
    documents, highest``.

    Null and empty texts, and texts that a tokenizer doesn't spell byte for
    byte, have no tokens: all numbers are 0 and ``groups`` is empty.  Ids may be
    null or repeat; each row counts as a document.  Other columns are ignored.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    kinds = f"id {id_type}, row int, {' '.join(f'{x} long,' for x in COUNTS)} groups string, block long, radix int, pairs binary, sizes binary, rows binary, times binary"
    both = scratch.save(docs.mapInArrow(lambda batches: _texts_and_runs(batches, a_path, b_path, digest), kinds))
    texts, runs = both.where("radix is null"), both.where("radix is not null")

    parts = max(1, -(-runs.select("block").distinct().count() // FAN_IN))
    runs = runs.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    counted = _count_pairs(runs, parts, scratch)
    for_each = counted.select("radix", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "pairs", "sizes")
    added = (runs.select("radix", "part", "block", "pairs", "sizes", "rows", "times").groupBy("radix", "part")
             .cogroup(for_each.groupBy("radix", "part")).applyInArrow(_back, "block long, best binary, total binary"))
    result = (texts.select("id", "row", *COUNTS, "groups", "block").groupBy("block").cogroup(added.groupBy("block"))
              .applyInArrow(_add_up, f"id {id_type}, {' '.join(f'{x} long,' for x in COUNTS)} n_best long, count_sum long, groups string"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                pairs, counts = np.cumsum(_unpack(x["pairs"], np.int64)), _unpack(x["sizes"], np.int64)
                side = pairs >> ID_BITS
                a = (side & (1 << ID_BITS - RADIX_BITS) - 1) << RADIX_BITS | side >> ID_BITS - RADIX_BITS
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(pairs & (1 << ID_BITS) - 1, pa.int32()), pa.array(counts), pa.array(_highest(pairs, counts))],
                                                 ["a", "b", "documents", "highest"])

    pairs = counted.select("pairs", "sizes").mapInArrow(listed, "a int, b int, documents long, highest boolean")
    return Alignment(result.withColumnRenamed("id", id_column), pairs)
