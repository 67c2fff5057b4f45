"""Importance resampling against a count of every feature on its own.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from landfit.llm import importance

WORDS = "the a cat dog sat mat ran É 42 over under blue".split()
TEXTS = [None, "", "\n \n", "one", "one\ntwo\n\nthree", "Same line\nSame line\nsame line", *(
    "".join(WORDS[(k * 7 + j * (k % 5 + 1)) % 12] + ("\n" if (j * k) % 4 == 1 else ", ") for j in range(k)) for k in range(60)), "the cat " * 2000]
TARGET = ["the cat sat\non the mat", "a blue dog", None]


def features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("together", [2 << 20, 50])
def test_draw_equals_feature_by_feature_count(spark, monkeypatch, together):
    monkeypatch.setattr(importance, "TOGETHER", together)
    s, t = (Counter(x for text in texts for x in features(text)[0]) for texts in (TEXTS, TARGET))
    gain = [math.floor(1000 * math.log((t[k] + 1) * (s.total() + 10_000) / ((s[k] + 1) * (t.total() + 10_000)))) for k in range(10_000)]
    want = {}
    for k, text in enumerate(TEXTS):
        found, n = features(text)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x] for x in found)
        want[k] = [n >= 20, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((k for k in want if want[k][0]), key=lambda k: (-want[k][3], k))
    for rank, k in enumerate(order[:30 * len(order) // 100], 1):
        want[k][4] = rank
    docs = spark.createDataFrame([(k, text, "x", 3) for k, text in enumerate(TEXTS)], "doc_id long, text string, range string, weight int").repartition(3)
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    got = {row.doc_id: [row.n_features, row.weight, row.score, row["rank"]] for row in importance.resample(docs, target, share=0.3).collect()}
    assert got == {k: x[1:] for k, x in want.items()}
    assert sum(x[3] is not None for x in got.values()) == 30 * len(order) // 100 > 5


def test_draw_of_nothing_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (2, "b")], "doc_id long, text string")
    assert importance.resample(docs.where("false"), docs).count() == 0
    rows = importance.resample(docs, docs.where("false"), share=1.0).collect()
    assert sorted(row["rank"] for row in rows if row["rank"]) == [1, 2, 3] and len(rows) == 4
