"""Token alignment against a version that walks through the tokens one by one.  All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfit.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "  \n\n x ▁ y", "a" * 3000, "<s> <|endoftext|> </s> <unk>", "\0a\0", "ñandú x²   ", "it's", "the cat sat on the mat", "the cat sat on the mat",
         "The unbelievable catamaran, 1234567 times", "言語 😀 é"] + [f"the number {k} of the unbelievable {k * 37}" for k in range(30)]


def tokens(text: str) -> list[list[tuple[int, bytes]]] | None:
    """Ids and bytes on both sides, or None where a side doesn't spell the text."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    spaced = f" {text}".encode()
    found = a.encode(f" {text}", add_special_tokens=False)
    starts = [start for start, _ in found.offsets]
    if spaced.isascii():  # offsets are in characters
        left = [(id_, spaced[start:end]) for id_, start, end in zip(found.ids, starts, [*starts[1:], len(spaced)])]
    else:
        bytes_of = {chr(x): x for x in (*range(33, 127), *range(161, 173), *range(174, 256))}
        bytes_of |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if chr(x) not in bytes_of)}
        left = [(id_, bytes(bytes_of[c] for c in a.id_to_token(id_))) for id_ in found.ids]
    right = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
    return [left, right] if text and all(b"".join(x for _, x in side) == spaced for side in (left, right)) else None


def walked(text: str | None) -> tuple[list[tuple[int, int]], str, int, int]:
    """Links, groups in writing and the tokens of both sides."""
    if not text or not (sides := tokens(text)):
        return [], "", 0, 0
    owner = [[(k, id_) for k, (id_, spelt) in enumerate(side) for _ in spelt] for side in sides]
    links = list(dict.fromkeys(zip(*owner)))  # each overlap once, byte by byte
    ends = [{sum(len(x) for _, x in side[:k + 1]) for k in range(len(side))} for side in sides]
    groups, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(id_) for _, id_ in dict.fromkeys(side[start:end])) for side in owner))
        start = end
    return [(a, b) for (_, a), (_, b) in links], ";".join(groups), len(sides[0]), len(sides[1])


@pytest.mark.parametrize("block_links, fan_in", [(4 << 20, 256), (40, 3)])
def test_alignment_equals_walk_through_tokens(spark, monkeypatch, block_links, fan_in):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    found = {k: walked(text) for k, text in enumerate(TEXTS)}
    documents = Counter(pair for links, *_ in found.values() for pair in set(links))
    top = {}
    for (a, _), n in documents.items():
        top[a] = max(n, top.get(a, 0))
    rows = [(k, text, "n_a", 1, 2) for k, text in enumerate(TEXTS)]  # columns whose names clash with those made
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, block int, row int").repartition(4)
    result = alignment.align(docs, A, B)
    got = {row.doc_id: row for row in result.documents.collect()}
    assert len(got) == len(TEXTS)
    for k, (links, groups, n_a, n_b) in found.items():
        row = got[k]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (n_a, n_b, len(links), groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (row.n_best, row.count_sum) == (sum(documents[x] == top[x[0]] for x in links), sum(documents[x] for x in links))
    assert {(x.a, x.b): (x.documents, x.highest) for x in result.pairs.collect()} == {x: (n, n == top[x[0]]) for x, n in documents.items()}


def test_alignment_of_nothing_and_of_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(empty, A, B).documents.count() == 0
    docs = spark.createDataFrame([(None, "a cat"), (1, "a cat"), (1, "a dog"), (2, None)], "doc_id long, text string")
    rows = alignment.align(docs, A, B, digest=True).documents.collect()
    assert sorted((row.doc_id is None, row.doc_id, row.n_a) for row in rows if row.doc_id) == [(False, 1, 2), (False, 1, 2), (False, 2, 0)]
    assert len(rows) == 4 and {len(row.groups) for row in rows} == {0, 64}
