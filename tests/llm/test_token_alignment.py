"""Token alignment against a plain search for common ends."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cartwheel.llm.token_alignment import common_ends, rated_links, token_groups, token_translation

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "plain words, and 12345 numbers", "plain words", "plain words", "Ünder ß 漢字 😀\x00\n\t  x", "aaaaaaa" * 90,
    "<|endoftext|> <s> </s> <unk>", "a ▁ mark", "<0x41>", "don't   stop\n\n\nnow ", "word " * 700,
]


def test_common_ends_equal_a_set_intersection():
    rng = random.Random(6)
    for size in (0, 1, 5, 3000, 20000):
        a, b = (sorted(rng.sample(range(2 * size), size)) + [2 * size] for _ in range(2))
        if size == 20000:  # long equal stretches, then one shift
            b = a[:9000] + [a[9000] + 1] * (a[9000] + 1 < a[9001]) + a[9001:]
        a, b = np.array(a), np.array(b)
        at_a, at_b = common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_groups(text, bytes_a, pieces):
    """Groups of ids, found one token at a time."""
    if not text:
        return []
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spell = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    if b"".join(map(spell, b)) != (" " + text).encode():
        return []
    groups, ids_a, ids_b, end_a, end_b = [], [], [], 0, 0
    b = iter(b)
    for i in a:
        ids_a.append(i)
        end_a += len(bytes_a[i])
        while end_b < end_a:
            ids_b.append(next(b))
            end_b += len(spell(ids_b[-1]))
        if end_a == end_b:
            groups.append((ids_a, ids_b))
            ids_a, ids_b = [], []
    return groups


def test_links_equal_brute_force(spark):
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    bytes_a = {i: bytes(letters[c] for c in word) for word, i in Tokenizer.from_file(FILES[0]).get_vocab().items() if word != "<|endoftext|>"}
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    groups = [plain_groups(text, bytes_a, pieces) for text in TEXTS]
    assert [bool(g) for g in groups] == [bool(text) and "▁" not in text for text in TEXTS]
    uses = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    held = Counter(pair for use in uses for pair in use)
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)

    docs = spark.createDataFrame([(k, text, k) for k, text in enumerate(TEXTS)], "doc_id long, text string, n long").repartition(3)
    rows = {row.doc_id: row for row in rated_links(docs, *FILES).collect()}
    lists = {row.doc_id: row for row in token_groups(docs, *FILES).collect()}
    assert len(rows) == len(lists) == len(TEXTS)
    for k, (g, use) in enumerate(zip(groups, uses)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        want = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(use.values()),
                sum(n for pair, n in use.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in use.items()),
                hashlib.sha256(text.encode()).hexdigest() if g else "")
        assert tuple(rows[k])[1:] == want, k
        row, found, a, b = lists[k], [], 0, 0
        for stop_a, stop_b in zip(row.stops_a, row.stops_b):
            found.append((row.ids_a[a:stop_a], row.ids_b[b:stop_b]))
            a, b = stop_a, stop_b
        assert found == g
    assert {(row.id_a, row.id_b): row.documents for row in token_translation(docs, *FILES).collect()} == held


def test_no_rows(spark):
    assert rated_links(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
