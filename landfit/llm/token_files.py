"""Token ids as raw binary shards with constant-time access by document.

A shard is two files.  ``.ids`` holds nothing but the ids of its documents, one
after the other, as little-endian unsigned integers of 16 bits where the
vocabulary allows it, else 32.  ``.index`` holds where each document ends and a
minimal perfect hash of the document keys: every key has a slot of its own, with
a fingerprint that tells absent keys and the document's place.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from landfit.llm.shared import Scratch, open_folder

#: What the tokenizer encodes on its own.  Punctuation behind letters is apart if these are of ASCII or Latin-1; others may
#: end in a mark, which the tokenizer keeps together with it.
WORD = re.compile(rb"(?=[A-Za-z\xC3])[A-Za-z]*+(?:\xC3[\x80-\x96\x98-\xB6\xB8-\xBF][A-Za-z]*+)*+(?=[.,;:!?](?:\s|\Z))|\S+")
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class MinimalHash:
    """Maps n distinct 64-bit keys to the slots 0 to n - 1.

    A level is a bit set of about twice as many bits as it has keys.  Keys that
    fall on a bit alone have found their place; the others go on to the next
    level.  The slot is the number of bits set before the key's own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits).astype(np.int64))])

    @classmethod
    def build(cls, keys: np.ndarray) -> MinimalHash:
        sizes, bits = [], []
        while len(keys):
            size = (2 * len(keys) + 63) // 64 * 64
            place = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate([*bits, np.empty(0, np.uint64)]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; a key that wasn't built in gets any slot, or -1."""
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            place = (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[hit]] = (self.before[place >> 6] + below)[hit]
            open_ = open_[~hit]
        return slots


class ShardIndex:
    """The index of a shard: keys in order, where their ids end, and the way from a key to its row."""

    def __init__(self, keys, ends, hash_, fingerprints, rows):
        self.keys, self.ends, self.hash, self.fingerprints, self.rows = keys, ends, hash_, fingerprints, rows

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, nulls: int) -> ShardIndex:
        """The first ``nulls`` rows have no key; of rows that repeat a key, the first is found."""
        distinct, rows = np.unique(keys[nulls:], return_index=True)
        hash_ = MinimalHash.build(distinct)
        slots = hash_(distinct)
        fingerprints, row = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.int64)
        fingerprints[slots] = _mixed(distinct, -1) >> np.uint64(32)
        row[slots] = rows + nulls
        return cls(np.ma.array(keys, mask=np.arange(len(keys)) < nulls), np.concatenate([[0], np.cumsum(counts)]), hash_, fingerprints, row)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the keys' ids in the shard; both -1 for a key that it lacks."""
        if not len(self.rows):
            return np.full(len(keys), -1), np.full(len(keys), -1)
        slots = self.hash(keys)
        there = (slots >= 0) & (self.fingerprints[slots] == _mixed(keys, -1) >> np.uint64(32))
        row = self.rows[slots]
        there &= self.keys.data[row] == keys
        return np.where(there, self.ends[row], -1), np.where(there, self.ends[row + 1], -1)

    def find_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every document's ids, found by its key.

        Null keys have no slot, and a repeated key's slot leads to one of its documents; these go by their place in the shard.
        """
        start, end = self.find(self.keys.data)
        placed = np.ma.getmaskarray(self.keys).copy()
        again = self.keys.data[1:] == self.keys.data[:-1]
        placed[1:] |= again
        placed[:-1] |= again
        return np.where(placed, self.ends[:-1], start), np.where(placed, self.ends[1:], end)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys.data, nulls=np.ma.getmaskarray(self.keys).sum(), ends=self.ends, sizes=self.hash.sizes,
                 bits=self.hash.bits, fingerprints=self.fingerprints, rows=self.rows)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        keys = np.ma.array(x["keys"], mask=np.arange(len(x["keys"])) < x["nulls"])
        return cls(keys, x["ends"], MinimalHash(x["sizes"], x["bits"]), x["fingerprints"], x["rows"])


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    Its words don't depend on each other, so each is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that end a word
        self.last[[id_ for token, id_ in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """The ids of each text and the end id, as binary integers; null counts as empty."""
        # The tokenizer drops case, but only after it has put letters and marks together.  White space beyond ASCII stays in a word.
        cut = [WORD.findall(text.lower().encode() if text.isascii() else text.encode("utf-8", "surrogatepass")) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        if new := {word for words in cut for word in words if word not in known}:
            self._learn(new)
        end = self.kind(end).tobytes()
        return [b"".join(map(known.__getitem__, words)) + end for words in cut]

    def _learn(self, words: set[bytes]) -> None:
        letters = [word for word in words if _letters(word)]
        for start in range(0, len(letters), 256):
            self.known.update(self._line(letters[start:start + 256]))
        other = [word for word in words if word not in self.known]
        self.known.update(zip(other, map(self._packed, self._ids([word.decode("utf-8", "replace") for word in other]))))

    def _line(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words as one text, which costs less, and cut the ids behind each token that ends a word.

        A word in which the tokenizer finds more than one brings up the number
        of ends; then nothing is returned.
        """
        ids = np.array(self._ids([b" ".join(words).decode()])[0], self.kind)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            return {}
        data, cuts = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
        return {word: data[a:b] for word, a, b in zip(words, cuts, cuts[1:])}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()


def _letters(word: bytes) -> bool:
    return word.isalpha() or not word.isascii() and word.decode("utf-8", "replace").isalpha()


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode the texts and write them in ascending order of their ids, a shard per partition.

    Returns a row per shard: ``shard`` (its number in that order), ``file``
    (without ending), ``first`` and ``last`` id, ``documents``, ``tokens`` and
    ``start``, the tokens of all shards before it.  Documents without an id come
    first; null texts are empty.  Every attempt at a task writes files of its
    own, and only those of finished attempts are returned.
    """
    folder = scratch.path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, counts, nulls, out = load(tokenizer), [], [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                files, path = open_folder(folder)
                files.create_dir(path)
                name = uuid.uuid4().hex
                out = files.open_output_stream(f"{path}/{name}.ids", compression=None)
            nulls += batch.column(0).null_count
            keys.append(batch.column(0).fill_null(-(2**63)).to_numpy())
            for start in range(0, len(batch), 512):
                ids = encoder.encode(batch.column(1).slice(start, 512).to_pylist(), end_id)
                counts += map(len, ids)
                out.write(b"".join(ids))
        if out is not None:
            out.close()
            keys, counts = np.concatenate(keys), np.array(counts) // encoder.kind().itemsize
            with files.open_output_stream(f"{path}/{name}.index", compression=None) as index:
                index.write(ShardIndex.build(keys, counts, nulls).to_bytes())
            there = keys[nulls:].tolist()
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "file": f"{folder}/{name}", "first": there[0] if there else None,
                "last": there[-1] if there else None, "documents": len(keys), "tokens": int(counts.sum()), "width": encoder.kind().itemsize,
            }], pa.schema([("shard", pa.int32()), ("file", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                           ("documents", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    shards = scratch.save(ordered.mapInArrow(write, "shard int, file string, first long, last long, documents long, tokens long, width int"))
    # One row a shard, as many as there were partitions.
    before = F.sum("tokens").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1))
    return shards.withColumn("start", F.coalesce(before, F.lit(0)))


def read_shards(shards: DataFrame) -> DataFrame:
    """All documents of the shards: ``id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` are binary: little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, width, before in zip(*(batch.column(k).to_pylist() for k in ("file", "width", "start"))):
                files, path = open_folder(uri)
                with files.open_input_stream(f"{path}.index", compression=None) as data:
                    index = ShardIndex.from_bytes(data.read())
                first, last = index.find_all()
                with files.open_input_stream(f"{path}.ids", compression=None) as data:
                    for start in range(0, len(index.keys), 1024):
                        own = slice(start, start + 1024)
                        at = int(first[own][0])
                        ids = np.frombuffer(data.read((int(last[own][-1]) - at) * width), f"<u{width}").astype("<u4").tobytes()
                        cuts = zip((4 * (first[own] - at)).tolist(), (4 * (last[own] - at)).tolist())
                        yield pa.RecordBatch.from_arrays([
                            pa.array(index.keys[own].data, mask=np.ma.getmaskarray(index.keys[own])), pa.array(first[own] + before),
                            pa.array([ids[a:b] for a, b in cuts], pa.binary())], ["id", "start", "ids"])

    shards = shards.select("file", "width", "start")
    return shards.repartition(max(1, shards.count()), "file").mapInArrow(read, "id long, start long, ids binary")


def find_tokens(shards: DataFrame, wanted: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Token ids of the ``wanted`` documents, by the shards' indexes: ``id`` and ``ids`` as in ``read_shards``.

    Only the wanted ranges of the shards are read.  Ids that no shard holds, and
    null ids, give no row.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch.column("file").to_numpy(zero_copy_only=False)
            for uri in dict.fromkeys(uris):
                own = batch.filter(pa.array(uris == uri))
                files, path = open_folder(uri)
                width, keys = own.column("width")[0].as_py(), own.column("id").to_numpy()
                with files.open_input_stream(f"{path}.index", compression=None) as data:
                    start, end = ShardIndex.from_bytes(data.read()).find(keys)
                with files.open_input_file(f"{path}.ids") as data:
                    ids = [np.frombuffer(data.read_at(int(b - a) * width, int(a) * width), f"<u{width}").astype("<u4").tobytes()
                           for a, b in zip(start, end) if a >= 0]
                yield pa.RecordBatch.from_arrays([pa.array(keys[start >= 0]), pa.array(ids, pa.binary())], ["id", "ids"])

    wanted = wanted.select(F.col(id_column).cast("long").alias("id")).where("id is not null")
    routed = wanted.join(shards.select("file", "width", "first", "last"), F.col("id").between(F.col("first"), F.col("last")))
    return routed.select("id", "file", "width").repartition("file").sortWithinPartitions("file").mapInArrow(find, "id long, ids binary")
