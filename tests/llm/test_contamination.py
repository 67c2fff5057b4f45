"""Passages of test items against a search for every window.  All texts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from landfit.llm import contamination

ITEMS = [("1", "one two three four five six seven eight nine ten eleven twelve"), ("2", "Yes"), ("3", "five six seven"), ("4", "six seven"), ("5", ""), ("6", None),
         ("7", "zero one two three four five six seven eight nine ten"), ("7", "a a a a a a a a a a a a"), (None, "nobody knows"), ("10", "ÉTÉ à la plage")]
TEXTS = [None, "", " \n", "One two, three four\n\nfive six seven eight nine TEN eleven", "yes! and no", "five six. seven five six", "a " * 30 + "b", "Nobody knows it", "ÉTÉ À la plage, ÉTÉ à la plage",
         "x " * 500 + "zero one two three four five six seven eight nine ten eleven twelve thirteen", "one two three four five six seven eight nine then ten"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def searched(text: str | None) -> tuple[int, int, list[str]]:
    text, hit, found = words(text), set(), set()
    for name, item in ITEMS:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else ()
        for k in range(len(text) - size + 1):
            if tuple(text[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(name)
    return len(text), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block_words", [250_000, 12])
def test_passages_equal_window_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame([(k, text, "x", 5) for k, text in enumerate(TEXTS)], "doc_id long, text string, item string, n_words int").repartition(3)
    items = spark.createDataFrame([(*x, 1) for x in ITEMS], "item_id string, text string, block int")
    got = contamination.find_passages(docs, items)
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in got.collect()} == {k: searched(text) for k, text in enumerate(TEXTS)}
    clean = got.join(docs.select("doc_id", "text"), "doc_id").select("doc_id", "kept", "longest", contamination.without_spans("text", "spans").alias("text"))
    clean = {row.doc_id: row for row in clean.collect()}
    assert clean[0].text is None and clean[4].text == "! and no" and clean[8].text == "ÉTÉ À la plage, "  # only A-Z have no case
    assert not clean[3].kept and clean[9].kept and clean[9].text == "x " * 500 + " thirteen"
    assert clean[9].longest >= 11


def test_passages_without_items_or_documents(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    row = contamination.find_passages(docs, items.where("false")).first()
    assert (row.n_words, row.n_hit, row["items"], row.kept) == (2, 0, [], True)
    assert contamination.find_passages(docs.where("false"), items).agg(F.count("*")).first()[0] == 0
