"""Near duplicates against brute force on made-up texts."""

import random
import re

from cartwheel.llm.odd_sketches import near_duplicates


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


def made_up_texts():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two ", "é É", "la " * 300, "la " * 200]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 150]))]
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.02, 0.05, 0.05, 0.08, 0.12, 0.3)]
    return texts


def expected(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    label = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and label[a] != label[b]:
                old, new = sorted((label[a], label[b]), reverse=True)
                label = [new if value == old else value for value in label]
    return [(len(s), label[k]) for k, s in enumerate(sets)]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, label string")
    rows = {row.doc_id: row for row in near_duplicates(docs.repartition(3)).collect()}
    want = expected(texts)
    assert [(rows[k].n_shingles, rows[k].component_id) for k in range(len(texts))] == want
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows.values())


def test_repeated_and_missing_ids(spark):
    text = "some words that come again and again in every one of these rows"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (3, "other"), (3, None)], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((row.component_id, row.kept) for row in rows) == [(3, True), (3, True), (7, False), (7, False), (7, True)]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_group_of_different_copies(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [" ".join(edited(rng, base, rng.choice([0.02, 0.06, 0.1, 0.2]))) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row.component_id for row in near_duplicates(docs).collect()}
    assert [rows[k] for k in range(len(texts))] == [label for _, label in expected(texts)]
