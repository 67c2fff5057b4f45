"""Passages of test items found in documents, by suffix automata.

The words of all items are put into a suffix automaton, which holds every run of
words that any item has.  A document is read once, word by word, while the
automaton knows the longest run ending there that an item has too.  Where that
run is long enough, its words are hit and can be cut from the text.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfit.llm.shared import Scratch, open_folder

#: A word is a run of digits, letters and anything beyond ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases bytes and turns those outside words into spaces.
FOLDED = bytes(x + 32 if 65 <= x <= 90 else x if WORD.match(chr(x)) else 32 for x in range(256))
#: Words in one automaton, which takes some 400 bytes for each.
BLOCK_WORDS = 250_000


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split() if text else []


class Automaton:
    """Suffix automaton of many items.

    A state stands for the runs of words that occur at the same places; ``size``
    is its longest one, and ``link`` the state of the longest shorter ending that
    also occurs elsewhere.  ``window`` words in a row count as a passage; an item
    of fewer words counts as a whole.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.size, self.link = [0], [-1]
        coded = [(name, [self.codes.setdefault(word, len(self.codes)) for word in text]) for name, text in items]
        ends = []
        for _, text in coded:
            last = 0
            for code in text:
                last = self._extend(last, code)
            ends.append(last)
        #: Items by the state of a passage: the longest state whose link is under a window, or a short item's own.
        self.items: dict[int, set[str | None]] = {}
        #: Sizes of short items by their state.  Several states that are each other's endings may have one.
        self.short: dict[int, int] = {}
        for (name, text), end in zip(coded, ends):
            if 0 < len(text) < window:
                self.short[end] = len(text)
                self.items.setdefault(end, set()).add(name)
            state = 0
            for n, code in enumerate(text, 1):
                state = self.next[state][code]
                if n >= window:
                    self.items.setdefault(self._passage(state), set()).add(name)
        #: The nearest state with a short item: the state itself or one of its endings.
        self.short_end = [-1] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.short_end[state] = state if state in self.short else self.short_end[self.link[state]]

    def _extend(self, last: int, code: int) -> int:
        """The state of the run so far and one more word."""
        if code in self.next[last]:
            old = self.next[last][code]
            return old if self.size[old] == self.size[last] + 1 else self._split(last, code, old)
        new = self._state(self.size[last] + 1, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            old = self.next[last][code]
            self.link[new] = old if self.size[old] == self.size[last] + 1 else self._split(last, code, old)
        return new

    def _split(self, last: int, code: int, old: int) -> int:
        """Give the shorter runs of a state, which now occur at more places, a state of their own."""
        new = self._state(self.size[last] + 1, dict(self.next[old]))
        self.link[new], self.link[old] = self.link[old], new
        while last >= 0 and self.next[last].get(code) == old:
            self.next[last][code] = new
            last = self.link[last]
        return new

    def _state(self, size: int, next_: dict[int, int]) -> int:
        self.next.append(next_)
        self.size.append(size)
        self.link.append(-1)
        return len(self.size) - 1

    def _passage(self, state: int) -> int:
        while self.size[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, text: list[bytes]) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """The longest common run, the passages' places in order of their ends, and the items that have them."""
        next_, link, size, window, short_end = self.next, self.link, self.size, self.window, self.short_end
        state = length = longest = 0
        spans, states = [], set()
        for at, code in enumerate(map(self.codes.get, text), 1):
            if code is None:
                state = length = 0
                continue
            while (to := next_[state].get(code)) is None:  # ends at the root, which has all codes
                state = link[state]
                length = size[state]
            state, length = to, length + 1
            if length > longest:
                longest = length
            if length >= window:
                spans.append((at - length, at))
                states.add(self._passage(state))
            short = short_end[state]
            while short > 0:
                if self.short[short] <= length:
                    spans.append((at - self.short[short], at))
                    states.add(short)
                short = short_end[link[short]]
        return longest, spans, set().union(*(self.items[x] for x in states))


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join places that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


@lru_cache(maxsize=1)
def _load(folder: str, name: str) -> Automaton:
    files, path = open_folder(folder)
    with files.open_input_stream(f"{path}/{name}") as file:
        return pickle.loads(file.read())


def _write_automata(items: DataFrame, window: int, folder: str, blocks: int) -> list[str]:
    """Build one automaton for each block of items; returns the names of their files."""
    def build(table: pa.Table) -> pa.Table:
        rows = [(x["item"], words(x["text"])) for x in table.select(["item", "text"]).to_pylist()]
        name = f"automaton-{table['block'][0].as_py()}"
        files, path = open_folder(folder)
        files.create_dir(path)
        with files.open_output_stream(f"{path}/{name}") as file:
            file.write(pickle.dumps(Automaton(rows, window)))
        return pa.table({"name": [name]})

    # The first block exists even without items, so that texts are always read.
    none = items.sparkSession.range(1).select(F.lit(None).cast("string").alias("item"), F.lit("").alias("text"), F.lit(0).cast("long").alias("block"))
    items = items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("long")).unionByName(none)
    return sorted(x.name for x in items.groupBy("block").applyInArrow(build, "name string").collect())


def find_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", window: int = 10, max_share: float = 0.5, scratch: Scratch | None = None) -> DataFrame:
    """Find what each document has in common with test items.

    A passage is a run of ``window`` words of an item, or all words of a shorter
    item.  Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside
    passages), ``longest`` (words of the longest run that an item has too),
    ``items`` (ids of those with a passage here, as sorted strings), ``spans``
    (the passages, joined, as ``start`` and ``end`` in characters; see
    ``without_spans``) and ``kept``: false when more than ``max_share`` of the
    words are hit, as little of the text is then left.

    Documents aren't shuffled.  Items go into automata of about ``BLOCK_WORDS``
    words, through which every text passes one after the other.  Null and blank
    texts have no words and are kept; items without words are never found.  Items
    without an id hit words but aren't listed; equal ids count as one item.
    Other columns are ignored.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] or 0
    folder = scratch.path()
    names = _write_automata(items, window, folder, max(1, -(-total // BLOCK_WORDS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found: list[tuple[int, int, list[tuple[int, int]], set[str | None]]] = [(0, 0, [], set())] * len(texts)
            for name in names:
                automaton = _load(folder, name)
                for k, text in enumerate(texts):
                    longest, spans, here = automaton.find(split := words(text))
                    found[k] = len(split), max(found[k][1], longest), found[k][2] + spans, found[k][3] | here
            out = []
            for (n_words, longest, spans, here), text in zip(found, texts):
                spans = union(spans)
                at = [x.span() for x in WORD.finditer(text)] if spans else []
                out.append({"n_words": n_words, "n_hit": sum(end - start for start, end in spans), "longest": longest, "items": sorted(here - {None}),
                            "spans": [{"start": at[start][0], "end": at[end - 1][1]} for start, end in spans]})
            columns = pa.array(out, pa.struct(FOUND))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns.flatten()], ["id", *(x.name for x in FOUND)])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_hit long, longest long, items array<string>, "
                                  "spans array<struct<start: int, end: int>>")
    return found.withColumn("kept", F.col("n_hit") <= F.col("n_words") * max_share).withColumnRenamed("id", id_column)


FOUND = [pa.field("n_words", pa.int64()), pa.field("n_hit", pa.int64()), pa.field("longest", pa.int64()), pa.field("items", pa.list_(pa.string())),
         pa.field("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """The text without the spans; null stays null."""
    text, spans = (F.col(x) if isinstance(x, str) else x for x in (text, spans))
    ends = F.concat(F.array(F.lit(0)), spans.getField("end"))
    starts = F.concat(spans.getField("start"), F.array(F.length(text)))
    return F.when(text.isNotNull(), F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(text, end + 1, start - end)), ""))
