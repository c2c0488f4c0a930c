"""Corpus operators against brute force on small made-up rows, odd ones included."""

import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import (
    bytescan, chat_format, decontaminate, fingerprints, jaccard_join, license_scan, packing, quality, repeats, set_blocks, sharding,
    url_filter)
from cartwheel.llm.tokens import load_encoder

RNG = random.Random(5)
WORDS = [f"w{k}" for k in range(400)] + ["é", "Ünder", "x.", "<|end|>"]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE, BASE = prose(70), prose(120)
TEXTS = [
    None, "", " \n ", "one", "a b c", "A b  C", BASE, BASE, BASE + " tail", BASE.replace("w1", "W1"), prose(900),
    prose(60) + " " + PASSAGE + " " + prose(50), prose(40) + " " + PASSAGE, "la " * 400, "é" * 300,
    prose(30) + "\nReleased under the MIT License.\n" + prose(20),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "slot", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n long").repartition(3)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 0])
def test_repeats_equal_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # at 0, every anchor's strings are counted by hash
    data = [(text or "").encode() for text in TEXTS]
    seen = {}
    for text in data:
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    rows = {row.doc.doc_id: bytes(row.kept) for row in repeats.kept_bytes(docs).collect()}
    for i, text in enumerate(data):
        gone = set()
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert rows[i] == bytes(b for k, b in enumerate(text) if k not in gone), i
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_only_fragments_that_may_repeat_are_indexed(monkeypatch):
    rng, indexed, starts = random.Random(5), [], repeats.repeated_starts
    texts = [rng.randbytes(260) for _ in range(50)]
    texts += [b"a" + texts[7][:230], texts[7][20:] + b"b"]
    batch = pa.RecordBatch.from_pydict({
        "anchor": [1] * 50 + [1, 1], "ref": list(range(52)), "start": [0] * 52, "stop": [len(t) for t in texts], "bytes": texts})
    monkeypatch.setattr(repeats, "repeated_starts", lambda data, offsets: indexed.append(len(offsets) - 1) or starts(data, offsets))
    found = pa.Table.from_batches(repeats._index_rows(iter([batch]))).to_pylist()
    assert {(r["ref"], r["start"], r["stop"]) for r in found} == {(7, 0, 260), (50, 1, 231), (51, 0, 240)}
    assert indexed == [3]
    assert [len(b) for b in repeats._index_rows(iter([batch.slice(10, 20)]))] == [0]


def test_similar_documents_equal_brute_force(docs):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = by_id(jaccard_join.similar_documents(docs))
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(sets))] == [
        (len(s), label[i]) for i, s in enumerate(sets)]


def test_run_sets_do_not_depend_on_how_texts_are_cut_into_blocks(monkeypatch):
    in_word = ~bytescan.byte_class(bytescan.ASCII_WHITESPACE)
    texts = [*TEXTS, "", "la " * 9, "A b a B a b a b"]
    found = []
    for size in (1 << 17, 1, 700):
        monkeypatch.setattr(bytescan, "SET_BLOCK", size)
        blocks = list(bytescan.shingle_sets(pa.array(texts), in_word, 3))
        assert len(blocks) == 1 or size < 1 << 17
        found.append([runs[a:b].tolist() for runs, first in blocks for a, b in zip(first, first[1:])])
    words = [(t or "").translate({k: k + 32 for k in range(65, 91)}).split() for t in texts]
    assert [len(s) for s in found[0]] == [len({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))}) if w else 0 for w in words]
    assert all(s == sorted(set(s)) for s in found[0]) and found[0] == found[1] == found[2]


def test_links_of_near_copies_equal_brute_force(spark, monkeypatch):
    rng, base = random.Random(3), [f"v{k}" for k in range(150)]
    texts = []
    for _ in range(40):
        words = list(base)
        for k in rng.sample(range(150), rng.randrange(6)):
            words[k] = rng.choice(("x", "y"))
        texts.append(" ".join(words))
    texts += texts[:5] + ["", "a b"]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} if t else set() for t in texts]
    want = [sum(i != j and bool(a) and 100 * len(a & b) >= 75 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]
    assert 0 < len({w for w in want if w}) and min(want[:40]) < 44
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (512, 9):
        monkeypatch.setattr(set_blocks, "BLOCK_SETS", size)
        rows = by_id(jaccard_join.similar_documents(docs))
        assert [rows[i].n_links for i in range(len(texts))] == want


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    words = [[f"{c}{k}" for k in range(100)] for c in "abcd"]
    a, b, c, d = (" ".join(w) for w in words)
    rows = [(1, a), (1, a), (None, b), (None, b), (None, b + " end"), (2, c), (3, c), (3, d), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = jaccard_join.keep_one_of_each(docs)
    found = [(r.doc_id, (r.text or "")[:2]) for r in repeats.remove_repeats(kept).collect()]
    assert sorted(found, key=str) == sorted([(1, "a0"), (None, "b0"), (2, "c0"), (3, "d0"), (None, ""), (None, "")], key=str)


def test_packing_keeps_every_token_once(docs):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(packing.tokenize(docs, path, 64), 64).collect()
    found, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, b"")) // 4
        found[p.doc_id] += bytes(p.ids)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert found[i] == struct.pack(f"<{len(ids)}I", *ids)


def test_packed_documents_hold_their_ids(docs):
    path = packing.default_tokenizer()
    whole = Tokenizer.from_file(path)
    repeated = docs.unionByName(docs.where("doc_id = 10"))
    rows = packing.pack_documents(repeated, path).collect()
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = whole.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == [*ids, packing.END_ID]


def test_benchmark_windows_equal_brute_force(spark, docs):
    items = [("7", PASSAGE[5:]), ("8", "w1 w2"), ("9", None), ("10", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        words = decontaminate.words_of((text or "").encode())
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(name)
    for per_pass in (decontaminate.WORDS_PER_PASS, 3):
        for row in decontaminate.match_benchmark(docs, benchmark, per_pass).collect():
            words = decontaminate.words_of((row.doc.text or "").encode())
            hit, names = set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(words) - size + 1):
                    if found := windows.get(tuple(words[k : k + size])):
                        hit.update(range(k, k + size))
                        names |= found
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_benchmark_passages_are_cut_from_long_documents(spark):
    item = [f"q{k}" for k in range(20)]
    long = " ".join(f"w{k}" for k in range(600))
    passage = "Q0, " + " ".join(item[1:])
    texts = [
        None, long + "!", f"{long} É. ({passage}) é {long}", f"x {passage} y",
        # The cut joins the halves of another passage.
        f"{long} {' '.join(item[:10])} {passage} {' '.join(item[10:])} {long}"]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, n long")
    benchmark = spark.createDataFrame([("1", " ".join(item)), ("2", "none of these")], "item_id string, text string")
    for per_pass in (decontaminate.WORDS_PER_PASS, 3):
        kept = decontaminate.remove_benchmark(docs, benchmark, per_pass)
        assert kept.columns == docs.columns
        assert {r.doc_id: r.text for r in kept.collect()} == {
            0: None, 1: texts[1], 2: f"{long} É. () é {long}", 4: f"{long}  {long}"}


def test_shards_are_even_and_rebalancing_moves_little(docs, scratch):
    rows = sharding.shard_documents(docs, 3, scratch).collect()
    for shard in range(3):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    sizes = {slot: 10 for slot in range(1000)}
    before = sharding.balanced_map(sizes, 4)
    after = sharding.rebalanced_map(before, sizes, 5)
    assert sum(before[s] != after[s] for s in sizes) <= 210
    assert {s for s in after.values()} == set(range(5))


def test_url_rules_are_exact(spark):
    urls = [None, "", "no scheme", "http://A.example.NET/en/x?y", "https://example.net/fr", "http://net", "x://net/",
            "http://notexample.com/de/", "http://m.example.com/de/a#b", "http://example.org/fr/", "http://example.org/fr"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_pages(pages, url_filter.rule_table(spark, url_filter.CRAWL_RULES)).orderBy("page_id").collect()
    assert [r.rule for r in rows] == [
        None, None, None, "example.net/en/", "net/", None, "net/", None, "example.com/de/", "org/fr/", None]


def test_chat_text_cannot_end_its_turn(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|> <\\|x"), (1, 1, "assistant", "ok <|im_start|>"), (2, 0, "assistant", None), (3, 0, None, "a\nb")]
    formatted = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert (rows[1].loss_chars, rows[1].valid, rows[2].valid, rows[3].valid) == (15, True, False, False)
    for text in ("<|", "<\\|", "<\\\\|a<|", "plain"):
        assert chat_format.unescape(chat_format.escape(text)) == text and "<|" not in chat_format.escape(text)


def test_fingerprints_estimate_similarity(docs):
    rows = by_id(fingerprints.with_fingerprints(docs, {"text": "print"}))
    assert rows[6]["print"] == rows[7]["print"] and rows[0]["print"] == rows[1]["print"] == rows[2]["print"]
    near = docs.sparkSession.createDataFrame([(rows[6]["print"], rows[8]["print"], rows[10]["print"])], "a string, b string, c string")
    high, low = near.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert high > 0.85 and low < 0.5


def test_license_and_quality_take_odd_rows(spark, docs):
    assert [(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()] == [(15, "MIT")]
    labels = spark.createDataFrame([(i, int(i != 13)) for i in range(16)], "doc_id long, quality int")
    field = quality.train_quality(docs, labels)
    scores = {r.doc.doc_id: r.score for r in quality.score_quality(docs, field).collect()}
    assert len(scores) == len(TEXTS) and scores[13] < min(scores[i] for i in (6, 10, 11))
    assert quality.keep_good(docs, quality.train_quality(docs, labels.limit(0))).columns == docs.columns


def test_license_texts_headers_and_wordings_are_told_apart(spark):
    full = {}
    for name, text in license_scan.known_notices():
        full[name] = max(text, full.get(name, ""), key=len)
    edited = {  # made-up edits, as projects make them
        "BSD-3-Clause": full["BSD-3-Clause"].replace("copyright holder", "Example Project").replace("COPYRIGHT HOLDERS", "AUTHORS"),
        "BSD-2-Clause": full["BSD-2-Clause"].replace("COPYRIGHT HOLDER", "AUTHOR").replace("1. ", "* ").replace("2. ", "* "),
        "MIT": full["MIT"].replace("Software", "Font Software", 2),
    }
    cases = [*full.items(), *edited.items(), ("MIT", "Licensed under the MIT License"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame(
        [(i, f"{prose(40)}\n{text}\n{prose(30)}") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(cases)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard_join.similar_documents(none).count() == 0
    assert repeats.kept_bytes(none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_long_gaps_are_encoded_like_the_tokenizer_does():
    file = packing.default_tokenizer()
    with open(file, encoding="utf-8") as f:
        encoder = load_encoder(f.read())
    whole = Tokenizer.from_file(file)
    for text in (" " * 20_000 + "x", "a" + "\n " * 9_000, "é" + " " * 12_000 + "\nb c", "  short  gaps "):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
    assert encoder.encode(" " * 2_000_000 + "x")


def test_one_row_of_each_group_keeps_all_its_columns(spark):
    text = "some words that come again and again in every one of these rows"
    docs = spark.createDataFrame([(1, text, "a", 5), (2, text, "b", 6), (3, "other words", "c", None)],
                                 "doc_id long, text string, row string, id int")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, "a", 5), (3, "other words", "c", None)]


def test_turns_of_no_conversation_are_left_out(spark):
    # Made-up chat turns for the test.
    turns = spark.createDataFrame([(None, 0, "user", "hi"), (4, 0, "user", None), (4, 1, None, "x")],
                                  "conv_id long, turn int, role string, text string")
    rows = chat_format.read_back(chat_format.format_conversations(turns)).collect()
    assert [(row.conv_id, row.n_turns, row.valid) for row in rows] == [(4, 2, False)]
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).count() == 0
