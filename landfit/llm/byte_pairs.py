"""Byte-level byte-pair encoding and decoding on numpy matrices.

Texts are cut into pieces: words, numbers, punctuation and white space.  The
distinct pieces of many texts are grouped by length into padded matrices of
token ids, one piece a row.  In each round every row merges its leftmost pair of the
lowest rank, found in a hash table of pairs, and all rows close the gap.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: No pair of these tokens is in the vocabulary.
NO_RANK = np.int32(2**31 - 1)
#: Pieces over this many bytes are merged one at a time, many pairs a round.
LONG_PIECE = 256
#: Bytes of text that are encoded together.  Equal pieces among them are merged once.
TOGETHER = 2 << 20
#: Cells of one padded matrix.
MATRIX_CELLS = 1 << 20


class PairTable:
    """Open-addressing hash table from two token ids to the id of their union."""

    FREE = np.int64(-(2**62))

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        bits = max(4, (2 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, self.FREE)
        self.ranks = np.full(1 << bits, NO_RANK)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == self.FREE
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; padding (-1) pairs with nothing."""
        keys = (left.astype(np.int64) << 20) + right
        shape, keys = keys.shape, keys.ravel()
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((held != keys) & (held != self.FREE))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.last
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != self.FREE)]
        return out.reshape(shape)


class Ragged:
    """Rows of different lengths in one array, put together part by part."""

    def __init__(self, rows: int):
        self.start, self.size = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        self.parts: list[np.ndarray] = []
        self.end = 0

    def put(self, rows: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> None:
        """Set the rows, whose values follow each other."""
        self.size[rows] = sizes
        self.start[rows] = self.end + np.cumsum(sizes) - sizes
        self.end += len(values)
        self.parts.append(values)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the rows one after the other, and where each row ends."""
        size = self.size[rows]
        ends = np.cumsum(size)
        values = np.concatenate(self.parts) if self.parts else np.empty(0, np.int32)
        return values[np.repeat(self.start[rows] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point, whether it is a letter (0), a number (1), white space (2) or something else (3)."""
    classes = np.full(0x110000, 3, np.uint8)
    text = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for class_, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+")):
        for run in regex.finditer(pattern, text):
            classes[ord(text[run.start()]):ord(text[run.end() - 1]) + 1] = class_
    return classes


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, as the split pattern has it.

    ``points`` are the code points of all texts in a row, ``first`` says where a
    text begins.  A piece is a run of one class with at most one space before
    it.  The last of several white space characters before a word is apart, and
    so are the endings 's, 't, 're, 've, 'm, 'll and 'd.
    """
    class_ = character_classes()[points]
    space = class_ == 2
    starts = first.copy()
    starts[1:] |= ~space[1:] & (class_[1:] != class_[:-1]) & (points[:-1] != 32)
    starts[1:] |= space[1:] & ~space[:-1]
    starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:]
    quote = np.flatnonzero(starts & (points == 39))
    if len(quote):
        one, two = (np.append(points, [0, 0])[quote + k] for k in (1, 2))
        ends = np.append(first, [True, True])
        one, two = np.where(ends[quote + 1], 0, one), np.where(ends[quote + 1] | ends[quote + 2], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 256 + two, [ord(c) * 256 + ord(d) for c, d in ("re", "ve", "ll")])
        for at, size in ((quote[short], 2), (quote[long], 3)):
            starts[at + 1] = False
            starts[at + size - 1] = False
            after = at + size
            starts[after[after < len(starts)]] = True
    return starts


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_ranks = self.pairs(np.repeat(self.first, 256), np.tile(self.first, 256))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        # A piece that is a token stays whole, also where merging its bytes leads elsewhere.
        self.whole: dict[bytes, int] = {}
        merged = self._merged(np.append(self.bytes, np.zeros(LONG_PIECE, np.uint8)), self.starts, self.sizes)
        for rank in np.flatnonzero(merged.size > 1).tolist():
            self.whole[tokens[rank]] = rank

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids end; a null text counts as empty."""
        texts = [text or "" for text in texts]
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        joined = "".join(texts)
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        text_ends = np.cumsum(length)
        first = np.zeros(len(points) + 1, bool)
        first[text_ends - length] = True
        start = np.flatnonzero(piece_starts(points, first[:-1]))
        wide = (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
        before = np.concatenate([[0], np.cumsum(wide, dtype=np.int64)])
        at = start + before[start]
        raw = np.frombuffer(joined.encode("utf-8", "surrogatepass") + bytes(LONG_PIECE), np.uint8)
        size = np.diff(at, append=len(raw) - LONG_PIECE)
        distinct, piece = self._distinct(raw, at, size)
        ids, ends = self._merged(raw, at[distinct], size[distinct]).take(piece)
        last = np.searchsorted(start, text_ends)  # pieces up to the end of each text
        return ids, np.concatenate([[0], ends])[last]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        size = self.sizes[ids]
        ends = np.cumsum(size)
        return self.bytes[np.repeat(self.starts[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    @staticmethod
    def _buckets(size: np.ndarray):
        """Rows by length bucket, in parts that fit a matrix."""
        width = np.where(size <= LONG_PIECE, (size + 7) // 8 * 8, 0)
        for one in np.unique(width).tolist():
            rows = np.flatnonzero(width == one)
            step = MATRIX_CELLS // one if one else len(rows)
            for start in range(0, len(rows), step):
                yield one, rows[start:start + step]

    @staticmethod
    def _padded(raw: np.ndarray, at: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
        """The pieces' bytes, a row each, with zeros behind them; ``raw`` ends in ``LONG_PIECE`` bytes of nothing."""
        matrix = np.lib.stride_tricks.sliding_window_view(raw, width)[at]
        matrix[np.arange(width) >= size[:, None]] = 0
        return matrix

    def _distinct(self, raw: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One piece for each distinct one, and for every piece which of them it equals."""
        chosen, which, found = [], np.empty(len(at), np.int64), 0
        for width, rows in self._buckets(size):
            if width:
                words = self._padded(raw, at[rows], size[rows], width).view(np.uint64)
                key = size[rows].astype(np.uint64)
                for k in range(words.shape[1]):
                    key = (key ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(32)
                _, one, same = np.unique(key, return_index=True, return_inverse=True)
                if not ((words == words[one[same]]).all() and (size[rows] == size[rows[one[same]]]).all()):
                    one = same = np.arange(len(rows))  # unequal pieces share a hash: take each on its own
            else:
                one = same = np.arange(len(rows))
            chosen.append(rows[one])
            which[rows] = found + same
            found += len(one)
        return np.concatenate(chosen), which

    def _merged(self, raw: np.ndarray, at: np.ndarray, size: np.ndarray) -> Ragged:
        """Token ids of the pieces."""
        out = Ragged(len(at))
        for width, rows in self._buckets(size):
            if width:
                matrix = self._padded(raw, at[rows], size[rows], width)
                inside = np.arange(width) < size[rows, None]
                ids = np.where(inside, self.first[matrix], np.int32(-1))
                ranks = self.byte_ranks[matrix[:, :-1].astype(np.uint16) * np.uint16(256) + matrix[:, 1:]]
                self._merge(ids, np.where(inside[:, 1:], ranks, NO_RANK), rows, out)
            else:
                for row in rows.tolist():
                    ids = self._merge_long(self.first[raw[at[row]:at[row] + size[row]]])
                    out.put(np.array([row]), np.array([len(ids)]), ids)
        if self.whole:
            for token, rank in self.whole.items():
                for row in np.flatnonzero(size == len(token)).tolist():
                    if raw[at[row]:at[row] + size[row]].tobytes() == token:
                        out.put(np.array([row]), np.array([1]), np.array([rank], np.int32))
        return out

    def _merge(self, ids: np.ndarray, ranks: np.ndarray, row: np.ndarray, out: Ragged) -> None:
        """Merge the pieces of one length bucket, a row each, until no row has a pair left.

        ``ranks`` are those of each id with the next one.
        """
        while len(row):
            line = np.arange(len(row))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            lowest = ranks[line, at] if ranks.shape[1] else np.full(len(row), NO_RANK)
            going = lowest != NO_RANK
            if not going.all():
                done = ids[~going]
                out.put(row[~going], (done >= 0).sum(1), done[done >= 0])
                row, ids, ranks, at, lowest = row[going], ids[going], ranks[going], at[going], lowest[going]
                if not len(row):
                    break
                line = np.arange(len(row))
            ids[line, at] = lowest
            stays = np.ones(ids.shape, bool)
            stays[line, at + 1] = False
            ids = ids[stays].reshape(len(row), -1)
            stays = np.ones(ranks.shape, bool)
            stays[line, at] = False
            ranks = ranks[stays].reshape(len(row), -1)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs(ids[left, at[left] - 1], lowest[left])
            right = np.flatnonzero(at < ranks.shape[1])
            ranks[right, at[right]] = self.pairs(lowest[right], ids[right, at[right] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece.

        A round takes all occurrences of the lowest pair from the left, up to
        the first one that brings up a lower pair: the same merges, in the same
        order, as one at a time.
        """
        ranks = self.pairs(ids[:-1], ids[1:])
        while len(ranks) and (rank := ranks.min()) != NO_RANK:
            at = np.flatnonzero(ranks == rank)
            start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(start, np.diff(start, append=len(at)))) % 2 == 0]
            before = np.where(at > 0, ids[at - 1], -1)
            before[1:][np.diff(at) == 2] = rank
            after = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            lower = np.flatnonzero((self.pairs(before, np.full_like(before, rank)) < rank)
                                   | (self.pairs(np.full_like(after, rank), after) < rank))
            at = at[:lower[0] + 1] if len(lower) else at
            ids[at] = rank
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            for pair in (at[at > 0] - 1, at[at < len(ranks)]):
                ranks[pair] = self.pairs(ids[pair], ids[pair + 1])
        return ids


@lru_cache(maxsize=2)
def load(ranks_file: str) -> BytePairs:
    """The coder of a file of base64 tokens and ranks, made once in each worker."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return BytePairs(ranks)


def default_ranks() -> str:
    """The English rank file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(text: Column | str, ranks_file: str) -> Column:
    """Token ids of a text column as ``array<int>``, without special tokens.

    A null or empty text gives an empty array.
    """
    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, parts, ends, total = load(ranks_file), [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0
        for start, end in _stretches(texts):
            ids, own = coder.encode(texts[start:end].to_pylist())
            parts.append(ids)
            ends.append(total + own)
            total += len(ids)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(parts)))

    return encode(text)


def text_bytes(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that an ``array<int>`` column of token ids stands for; null ids give no bytes."""
    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = load(ranks_file)
        return pa.array([coder.decode(row).tobytes() for row in rows_of(ids)], pa.binary())

    return decode(ids)


def _stretches(texts: pa.Array) -> list[tuple[int, int]]:
    """Start and end of stretches of texts that hold about ``TOGETHER`` bytes each."""
    held = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(texts)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def rows_of(ids: pa.Array) -> list[np.ndarray]:
    """The rows of an Arrow list array of ids as numpy slices."""
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return [values[a:b] if ok else values[:0] for a, b, ok in zip(ends[:-1], ends[1:], ids.is_valid().to_pylist())]
