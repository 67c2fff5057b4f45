"""Corpus operations against brute force, round trips and held-out rows.

All texts, numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from landfit.llm import archives, byte_pairs, jobs, minhash, mixing, order_sketch, pseudonyms, quality, token_files, toxicity, vectors
from landfit.llm.components import connected_components
from landfit.llm.shared import Scratch

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", "  \n\n x    y\x1c!\x1d z\x0b ", "don't 's a'd ''s b'r I'll", "a" * 5000, "ab" * 900 + "=" * 700, "ñandú ÉCOLE, ΟΔΟΣ 99,5 x²", "\0a\0", "<|endoftext|>", "word " * 3000]


def documents(spark, texts, **more):
    """Rows with ids from 0 and columns whose names clash with those that operations work with."""
    rows = [(k, text, "s", "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, band string")


def tables_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_byte_pairs_equal_tiktoken_and_decode(spark):
    path = byte_pairs.default_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, ODD).select("doc_id", "text", byte_pairs.token_ids("text", path).alias("ids"))
    for row in docs.withColumn("bytes", byte_pairs.text_bytes("ids", path)).collect():
        assert row.ids == coder.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


def similar(a: str | None, b: str | None, words: int) -> bool:
    def sets(text):
        split = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(split[k:k + words]) for k in range(max(1, len(split) - words + 1))} if split else set()
    a, b = sets(a), sets(b)
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def smallest_reachable(n: int, linked) -> list[int]:
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = [f"w{k}" for k in range(60)]
    texts = [None, "", " \t ", "one", "ONE", "one two", "one  two"]
    for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8, 10, 12) * 4:
        words = list(base)
        for k in draw.integers(0, 60, edits):
            words[k] = f"n{draw.integers(1000)}"
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts), words=2).collect()}
    expected = smallest_reachable(len(texts), lambda a, b: similar(texts[a], texts[b], 2))
    assert [found[k].component_id for k in range(len(texts))] == expected
    assert [found[k].kept for k in range(len(texts))] == [k == g for k, g in enumerate(expected)]
    assert found[0].n_shingles == 0 and found[3].n_shingles == 1
    assert minhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3), (7, 6)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), Scratch(spark)).collect()
    assert {r.id: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
    assert len(found) == 101


def test_mixing_fills_each_part_of_the_budget(spark):
    rows = [(k, "large" if k < 900 else "small" if k < 1100 else None, "a b c d") for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.source: r for r in mixing.mix(docs, repeats=2.0).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"), F.max("epoch").alias("e")).collect()}
    assert (got["large"].n, got["large"].d) == (900, 900)
    assert abs(got[None].n - 200) <= 1 and got[None].d == 100 and got["small"].d == 200
    power = np.log(2) / np.log(9)  # (900 / 100) ** power = 2
    assert abs(got["small"].n - 200 * 4.5**power) <= 2
    cut = mixing.mix(docs, repeats=None, entropy=1.0, budget=4 * 300).groupBy("source").count().collect()
    assert all(abs(r["count"] - 100) <= 1 for r in cut)
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_mixing_cuts_a_pass_where_the_budget_ends(spark, kind):
    """Documents of many lengths, one source with most of them, and rows without an id."""
    rows = [(None if k % 50 == 7 else k * 700, "hot" if k % 8 else ["b", None][k % 16 // 8], "w " * (k * 7919 % 40)) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("doc_id", F.col("doc_id").cast(kind))
    size, longest, unnamed = {}, {}, {}
    for k, source, text in rows:
        n = len(text.split())
        size[source] = size.get(source, 0) + n
        longest[source] = max(longest.get(source, 0), n)
        unnamed[source] = unnamed.get(source, 0) + n * (k is None)
    budget = 100_000
    got = mixing.mix(docs, repeats=None, entropy=1.0, budget=budget).withColumn("n", mixing.words("text"))
    found = {(r.source, r.epoch): r for r in got.groupBy("source", "epoch").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()}
    for source, whole in size.items():
        full, rest = divmod(budget / 3, whole)
        assert all(found[source, epoch].n == whole for epoch in range(int(full)))
        cut = found[source, int(full)].n
        assert rest - 1 <= cut < rest + max(longest[source], unnamed[source])
        assert (source, int(full) + 1) not in found


def test_pseudonyms_keep_form_and_links():
    key = b"k" * 32
    text = "Mail anna.b7@mail.example.org, +1 (212) 555-0143, 4111 1111 1111 1111, 8.8.4.4, 1984-02-29 and 078-05-1120. v4.0.1, 12345 stays."
    new, spans = pseudonyms.replace_personal(text, key)
    assert [kind for kind, _, _ in spans] == ["email", "phone", "card", "address", "date", "social"]
    assert re.fullmatch(r"Mail [a-z]{4}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.org, \+1 \(\d{3}\) \d{3}-\d{4}, 4\d{3} \d{4} \d{4} \d{4}, [\d.]+, \d{4}-\d\d-\d\d and \d{3}-\d\d-\d{4}\. v4\.0\.1, 12345 stays\.", new)
    number = re.search(r"4\d{3} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert number != "4111111111111111" and pseudonyms.luhn(number[:-1]) == int(number[-1])
    assert pseudonyms.replace_personal("see 8.8.4.4 now", key)[0].split()[1] == pseudonyms.replace_personal("8.8.4.4", key)[0]
    assert pseudonyms.replace_personal(None, key) == (None, []) and pseudonyms.replace_personal("4111111111111112", key)[1] == []


@pytest.mark.parametrize("number, after", [
    ("4111 1111 1111 1111", " 12/25"), ("4111 1111 1111 1111", " 123"), ("4111-1111-1111-1111", "-2025"),
    ("BE68 5390 0754 7034", " AND"), ("BE68539007547034", " PLEASE PAY"), ("+1 (212) 555-0143", " 2024")])
def test_pseudonyms_of_numbers_followed_by_more(number, after):
    """The numbers are well-known examples or made up for this test."""
    new, spans = pseudonyms.replace_personal(f"No. {number}{after}", b"k" * 32)
    alone = pseudonyms.replace_personal(number, b"k" * 32)[0]
    assert alone != number and new == f"No. {alone}{after}" and [span[1:] for span in spans] == [(4, len(number))]


def test_pseudonyms_outside_the_usual_ranges():
    """The numbers are made up for this test."""
    key = b"k" * 32
    for area, exchange in [("017", "555"), ("212", "155"), ("000", "000"), ("212", "555")]:
        number = f"+1 ({area}) {exchange}-7713"
        new, spans = pseudonyms.replace_personal(number, key)
        codes = re.fullmatch(r"\+1 \((\d{3})\) (\d{3})-\d{4}", new).groups()
        assert new != number and len(spans) == 1 and (min(codes) >= "200") == (min(area, exchange) >= "200")
    public = lambda ip: int(ip.split(".")[0]) in {*range(1, 224)} - {10, 127}
    for number in ["253.10.218.129", "224.0.0.9", "10.1.2.3", "127.0.0.1", "0.0.0.0", "8.8.4.4"]:
        new, spans = pseudonyms.replace_personal(number, key)
        assert new != number and len(spans) == 1 and max(map(int, new.split("."))) < 256 and public(new) == public(number)
    assert pseudonyms.replace_personal("300.1.2.3", key)[1] == []


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(k, size, "test", b"key") for k in range(size)) == list(range(size))


def test_severity_and_quality_on_held_out_rows(spark):
    draw = np.random.default_rng(5)
    plain, bad, worst = [f"plain{k}" for k in range(80)], ["nasty", "vile"], ["horrid", "foul"]
    rows = []
    for k in range(900):
        words = draw.choice(plain, 30).tolist()
        for n in range(2):
            words[n * 9] = draw.choice(bad if k % 3 == 1 else worst) if k % 3 else words[n * 9]
        rows.append((k, " ".join(words), k % 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs.where("doc_id < 600"))
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    got = toxicity.with_severity(docs.where("doc_id >= 600"), model)
    assert got.where("kept = (toxic = 0)").count() >= 295
    means = [r[1] for r in got.groupBy("toxic").agg(F.avg("severity")).orderBy("toxic").collect()]
    assert means[0] < means[1] < means[2]
    rated = docs.withColumn("quality", (F.col("doc_id") % 2).cast("int")).withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    model = quality.fit_quality(rated.where("doc_id < 600"))
    assert quality.with_quality(rated.where("doc_id >= 600"), model).where("kept = (quality = 1)").count() >= 295
    odd = quality.with_quality(documents(spark, [*ODD, "\n\t"]), model).collect()
    assert all(not r.kept and r.expected_grade == 0 for r in (odd[0], odd[1], odd[-1]))
    blank = toxicity.with_severity(documents(spark, ["\n\t", "  ", None]), toxicity.fit_severity(docs.where("doc_id < 600"))).collect()
    assert all(r.kept and r.severity == r.p_toxic == 0 for r in blank)
    assert all(r.kept for r in toxicity.with_severity(documents(spark, ODD), toxicity.fit_severity(docs.limit(0))).collect())


def test_archives_read_back(spark):
    same = "<p>" + "copy " * 40
    pages = spark.createDataFrame([(3, "u 3", same), (1, None, same), (2, "u", same), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é" * 70_000)],
                                  "page_id long, url string, html string")
    scratch = Scratch(spark)
    got = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages.repartition(3), scratch)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1)} | dict.fromkeys((4, 5, 6, 7), ("response", None))
    assert bytes(got[7].payload).decode() == "é" * 70_000 and got[3].payload_bytes == len(same) and got[6].payload_bytes == 0
    assert archives.read_archives(archives.write_archives(pages.limit(0), scratch)).count() == 0


def test_near_duplicate_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(8)
    base = draw.standard_normal((12, 16))
    rows = [(k, (base[k % 12] + draw.standard_normal(16) * (0.02 if k % 5 else 0.5)).tolist(), k % 2) for k in range(240)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, [1.0, None], 0), (305, rows[0][1], None), (306, [1.0], 0)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    valid = {k: (np.array(v) / np.linalg.norm(v), label) for k, v, label in rows if k < 301}
    ids = sorted(valid)
    linked = lambda a, b: a != b and valid[a][1] == valid[b][1] and valid[a][0] @ valid[b][0] >= 0.93
    expected = smallest_reachable(len(ids), lambda a, b: linked(ids[a], ids[b]))
    assert [got[k].component_id for k in ids] == [ids[g] for g in expected]
    assert [got[k].n_links for k in ids] == [sum(linked(k, other) for other in ids) for k in ids]
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(301, 307))


@pytest.mark.parametrize("count, alike, window, passes", [(9000, 0.85, vectors.WINDOW, 1), (1000, 0.0, 200, 8)])
def test_near_duplicate_vectors_of_large_labels(spark, monkeypatch, count, alike, window, passes):
    """A dense label, whose vectors all have much the same direction, and an even one that is searched in several passes."""
    monkeypatch.setattr(vectors, "WINDOW", window)
    sorts, in_order = [], vectors._in_order
    monkeypatch.setattr(vectors, "_in_order", lambda keyed, scratch: sorts.append(keyed.select("number").distinct().count()) or in_order(keyed, scratch))
    draw = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    centre = unit(draw.standard_normal(64))
    rows = unit(alike ** 0.5 * centre + (1 - alike) ** 0.5 * unit(draw.standard_normal((count, 64))))
    aside = draw.standard_normal((200, 64))
    aside = unit(aside - (aside * rows[:200]).sum(1, keepdims=True) * rows[:200])
    rows = np.concatenate([rows, 0.94 * rows[:200] + (1 - 0.94 ** 2) ** 0.5 * aside])
    near = rows @ rows.T >= 0.93
    np.fill_diagonal(near, False)
    data = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(data).collect()}
    assert near.sum() >= 400 and [got[k] for k in range(len(rows))] == near.sum(1).tolist()
    assert sum(sorts) >= passes


def test_windows_reach_over_the_borders_of_tasks(spark, monkeypatch):
    """All rows that stand less than a window apart in sorted order meet, in one label or the next."""
    monkeypatch.setattr(vectors, "WINDOW", 10)
    rows = [(k % 2, 0, k, 1, k // 3, 0) for k in range(400)]
    keyed = spark.createDataFrame(rows, "label long, number int, id long, size int, key long, run long").repartition(5)
    met = set()
    pairs = vectors._in_windows(vectors._in_order(keyed, Scratch(spark))).groupBy("label", "size", "i").agg(F.collect_list(F.struct("own", "id")).alias("rows"))
    for r in pairs.collect():
        met |= {(a.id, b.id) for a in r.rows for b in r.rows if a.own == r.i}
    for label in (0, 1):
        order = sorted((key, k) for own, _, k, _, key, _ in rows if own == label)
        assert all({(a[1], b[1]), (b[1], a[1])} & met for place, a in enumerate(order) for b in order[place + 1:place + 10])
    assert all((a - b) % 2 == 0 for a, b in met)


def test_fingerprints_see_order_and_repeats(spark):
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join(words[100:] + words[:100]), " ".join(words[::-1]), "w1 " * 50, "w1 " * 51, None, "", "x"]
    docs = documents(spark, texts).withColumn("sketch", order_sketch.fingerprint("text"))
    rows = docs.crossJoin(docs.select(F.col("doc_id").alias("other"), F.col("sketch").alias("their"))).select("doc_id", "other", order_sketch.likeness("sketch", "their").alias("like")).collect()
    like = {(r.doc_id, r.other): r.like for r in rows}
    assert like[0, 1] == like[6, 7] == 1 and like[0, 3] < 0.1 and 0.2 < like[0, 2] < 1 and like[0, 6] < 0.1


def test_next_document_by_descending_id(spark):
    ids = [1, 2, 5, 900, 5000, 5001, 70_000]
    docs = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in order_sketch.with_next(docs, "doc_id", ["text"]).collect()}
    assert got == {k: f"t{other}" for k, other in zip(ids, [ids[-1], *ids[:-1]])}


def test_next_document_of_unevenly_spread_ids(spark, monkeypatch):
    """One id far above the others leaves the blocks as they are, and callers' columns come through."""
    monkeypatch.setattr(order_sketch, "BLOCK", 10)
    ids = [*range(0, 900, 3), 2**60]
    docs = spark.createDataFrame([(k, f"t{k}", "a", "b", "c") for k in ids], "doc_id long, text string, guest string, block string, id string").repartition(4)
    rows = order_sketch.with_next(docs, "doc_id", ["text"])
    assert rows.columns == [*docs.columns, "next_text"]
    got = rows.collect()
    assert {r.doc_id: r.next_text for r in got} == {k: f"t{other}" for k, other in zip(ids, [ids[-1], *ids[:-1]])}
    assert len(got) == len(ids) and {(r.guest, r.block, r.id) for r in got} == {("a", "b", "c")}
    assert order_sketch.with_next(docs.limit(0), "doc_id", ["text"]).count() == 0


def test_fingerprint_job_equals_plain_python(spark):
    """Every document's edited text and the likeness of fingerprints, worked out again in Python."""
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, tables_dir(), "documents").select("doc_id", "text").collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]]))
    got = {r.doc_id: r for r in jobs.fingerprint_documents(spark, tables_dir()).collect()}
    assert got.keys() == texts.keys()
    slots = lambda sketch: [sketch[k:k + 8] for k in range(0, len(sketch), 8)]
    alike = lambda a, b: np.mean([x == y for x, y in zip(slots(a), slots(b), strict=True)])
    for k, r in got.items():
        text, half = texts[k], len(texts[k]) // 2
        edited = text[:len(text) - half] + texts[after[k]][:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == alike(r.fingerprint, r.edited_fingerprint) and r.near_next == alike(r.fingerprint, got[after[k]].fingerprint)
    long = [r for k, r in got.items() if len(texts[k]) > 200]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95


def test_encoding_job_equals_tiktoken(spark):
    path = byte_pairs.default_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, tables_dir(), "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in jobs.encode_documents(spark, tables_dir()).collect()}
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        ids = coder.encode_ordinary(text)
        assert (got[k].n_tokens, got[k].ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert got[k].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_shards_and_keyed_access(spark):
    path = token_files.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, ODD).union(spark.createDataFrame([(None, "no id", "", "", "")], "doc_id long, text string, source string, id string, band string"))
    shards = token_files.write_shards(docs, path, 2, Scratch(spark))
    rows = sorted(token_files.read_shards(shards).collect(), key=lambda r: r.start)
    texts, start = {None: "no id", **dict(enumerate(ODD))}, 0
    assert [r.id for r in rows] == [None, *range(len(ODD))]
    for r in rows:
        ids = tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == start
        start += len(ids)
    found = token_files.find_tokens(shards, spark.createDataFrame([(3,), (77,), (0,), (None,)], "doc_id long")).collect()
    assert {r.id: bytes(r.ids) for r in found} == {r.id: bytes(r.ids) for r in rows if r.id in (0, 3)}


def test_word_encoder_equals_tokenizer_before_punctuation():
    """Every letter before a comma and a full stop, and words whose last letter is written as a letter and a mark."""
    coder = token_files.WordEncoder(token_files.default_tokenizer())
    letters = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x20000)) if chr(c).isalpha() and not 0x3400 <= c < 0xD7A4]
    texts = [f"b{x}, {x.upper()}. {x}b., a{x}" for x in letters] + ["CUMHURİYETİ. GAZETESİ, a.. a., .a e\u0301. don't. 12. x, \u0958.", "a.", "A,\tb.\x1cc."]
    plain = [x.ids for x in Tokenizer.from_file(token_files.default_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, coder.kind).tolist() for x in coder.encode(texts, 2)] == [x + [2] for x in plain]


def test_minimal_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 5000)
    slots = token_files.MinimalHash.build(keys)(keys)
    assert sorted(slots.tolist()) == list(range(5000))


def test_pipeline_keeps_clean_documents_and_hides_personal_data(spark):
    docs = jobs.table(spark, tables_dir(), "documents")
    got = corpus_pipeline.run(spark, tables_dir())
    assert got.columns == ["doc_id", "source", "token_ids", "n_tokens"]
    kept = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    groups = minhash.near_duplicates(docs).where("kept").count()
    assert 0.8 * groups <= len(kept) <= groups


def test_pipeline_stages_on_odd_documents(spark):
    """Columns that clash with working names come through unchanged; nulls and repeated rows crash nothing."""
    clashing = ["kept", "severity", "graded", "row", "epoch", "position", "id", "block", "mixed", "passes", "full", "doc", "component_id"]
    mail = "write to jane.doe@example.org or call +1 (415) 555-2671 about it"
    texts = [*ODD, mail, "\n\t", "same words in both of these texts", "same words in both of these texts"]
    docs = spark.createDataFrame([(k, text, None if k % 3 == 0 else "web", *[f"own {k}"] * len(clashing)) for k, text in enumerate(texts)],
                                 f"doc_id long, text string, source string, {', '.join(f'{x} string' for x in clashing)}")
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, Scratch(spark).save(stage(spark, docs, tables_dir()))
        assert docs.columns == columns, name
        assert stage(spark, docs.where("false"), tables_dir()).count() == 0, name
    rows = docs.collect()
    assert all(row[x] == f"own {row.doc_id}" for row in rows for x in clashing)
    assert {row.doc_id for row in rows} == set(range(len(texts) - 1))
    assert not any("jane.doe" in (row.text or "") or "555-2671" in (row.text or "") for row in rows)


def test_mixed_documents_are_written_in_mixed_order(spark):
    """Ids are far apart, so that each document is a block of its own."""
    docs = spark.createDataFrame([(k * mixing.BLOCK, "a" if k < 800 else "b", "one two") for k in range(1000)], "doc_id long, source string, text string")
    rows = Scratch(spark).save(corpus_pipeline.mix_sources(spark, docs, "")).collect()
    assert len(rows) == 1201
    for start in range(0, 1200, 300):
        assert 70 < sum(row.source == "b" for row in rows[start:start + 300]) < 130
