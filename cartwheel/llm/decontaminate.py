"""Benchmark decontamination with a suffix automaton of the test items' words.

The automaton of all items' word sequences is streamed over each document; after every word it
gives the longest run of words, ending there, that occurs in an item. Where that run holds a window
(13 words in a row, or a whole shorter item), its words are hit. Documents whose hit words reach a
share of all their words are contaminated and go; from all others the hit words are cut.

Words are runs of ASCII letters and digits and non-ASCII characters, with A to Z in lower case.

- Null and empty texts have no words and are never contaminated; items without words match nothing.
- Equal item ids count as one item. An empty document or benchmark table gives an unhit result.
- A benchmark larger than WORDS_PER_PASS words is matched in several passes, so an executor holds
  one bounded automaton at a time. Documents may have any columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.corpus import documents, map_batches, written
from cartwheel.sources.tables import read_table

WINDOW = 13
WORDS_PER_PASS = 200_000
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20

_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_LOWER).split() if text else []


class WordAutomaton:
    """Generalised suffix automaton over word sequences, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: state -> (window length, names of items), longest window first, links' windows included
        self.windows: dict[int, list[tuple[int, set[str]]]] = {}
        self._mark(items, window)

    def _new(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.links) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of `target` for the runs that end with `state`'s longest run and `word`."""
        copy = self._new(self.lengths[state] + 1, dict(self.steps[target]), self.links[target])
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        target = self.steps[state].get(word)
        if target is not None:
            return target if self.lengths[target] == self.lengths[state] + 1 else self._split(state, word, target)
        added = self._new(self.lengths[state] + 1, {}, 0)
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = added
            state = self.links[state]
        if state >= 0:
            target = self.steps[state][word]
            whole = self.lengths[target] == self.lengths[state] + 1
            self.links[added] = target if whole else self._split(state, word, target)
        return added

    def _mark(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        marks: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.lengths[self.links[state]] >= size and self.links[state] > 0:
                    state = self.links[state]
                if at >= size:
                    marks.setdefault(state, {}).setdefault(size, set()).add(name)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            found = sorted(marks.get(state, {}).items(), reverse=True) + self.windows.get(self.links[state], [])
            if found:
                self.windows[state] = found

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Word spans [start, end) covered by windows, in order and apart, and the items they are from."""
        steps, links, lengths, windows = self.steps, self.links, self.lengths, self.windows
        spans: list[list[int]] = []
        names: set[str] = set()
        root = steps[0]
        here, state, run = root, 0, 0
        for at, word in enumerate(words, 1):
            after = here.get(word)
            if after is None:
                if not state:
                    continue
                while state and word not in here:
                    state = links[state]
                    here = steps[state]
                run = lengths[state]
                after = here.get(word)
                if after is None:
                    run = 0
                    continue
            state, here, run = after, steps[after], run + 1
            if state in windows:
                longest = 0
                for size, items in windows[state]:
                    if size <= run:
                        longest = longest or size
                        names |= items
                if longest:
                    if spans and at - longest <= spans[-1][1]:
                        spans[-1][1] = at
                        while len(spans) > 1 and at - longest <= spans[-2][1]:
                            spans.pop()
                            spans[-1][1] = at
                        spans[-1][0] = min(spans[-1][0], at - longest)
                    else:
                        spans.append([at - longest, at])
        return spans, names


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _blocks(benchmark: DataFrame, words_per_pass: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items' words in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for name, text in rows.toLocalIterator():
        words = words_of(bytes(text) if text else None)
        if block and size + len(words) > words_per_pass:
            yield block
            block, size = [], 0
        block.append(("" if name is None else name, words))
        size += len(words)
    yield block


def match_benchmark(docs: DataFrame, benchmark: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """For every document: `doc` (its row), n_words, spans of hit words and the items they are from.

    `spans` holds start and end word numbers in turn; spans are in order and do not touch.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for number, block in enumerate(_blocks(benchmark, words_per_pass)):
        automaton = spark.sparkContext.broadcast(WordAutomaton(block))

        def run(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            hits = automaton.value.hits
            for batch in batches:
                counts, all_spans, all_items = [], [], []
                texts = batch.column("doc").field("text").cast(pa.binary())
                for text, spans, items in zip(texts, batch.column("spans"), batch.column("items")):
                    words = words_of(text.as_py())
                    found, names = hits(words)
                    before = spans.as_py()
                    if before:
                        found = _merged(found + [list(x) for x in zip(before[::2], before[1::2])])
                    counts.append(len(words))
                    all_spans.append([x for span in found for x in span])
                    all_items.append(sorted(names.union(items.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(all_spans, pa.list_(pa.int32())),
                     pa.array(all_items, pa.list_(pa.string()))], ["doc", "n_words", "spans", "items"])

        rows = (written(rows, "benchmark-matches") if number else rows).transform(map_batches, run, rows.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)
    return rows.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))


def without_words(text: bytes, spans: Iterable[int]) -> bytes:
    """The text without its words from each start to the end after it; what stands around them stays."""
    words = [word.span() for word in re.finditer(rb"[^ ]+", text.translate(_LOWER))]
    kept, reached = [], 0
    bounds = [int(x) for x in spans]
    for start, end in zip(bounds[::2], bounds[1::2]):
        kept.append(text[reached : words[start][0]])
        reached = words[end - 1][1]
    return b"".join(kept) + text[reached:]


def _cut(found: DataFrame) -> DataFrame:
    """(doc, cut): the matched documents without their hit words, and whether they had any."""
    def run(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(bytes(t), s) for t, s in zip(texts, spans)], dtype=object)

    hit = F.col("n_hit") > 0
    rest = F.pandas_udf(run, "binary")(F.when(hit, F.col("doc.text").cast("binary")), "spans")
    text = F.when(hit, rest.cast("string")).otherwise(F.col("doc.text"))
    return found.select(F.col("doc").withField("text", text).alias("doc"), hit.alias("cut"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """The documents without the contaminated ones, and without the benchmark's words in the others.

    Documents without hits stay as they are. Where a cut joins words to a new window, that goes too.
    """
    found = match_benchmark(docs, benchmark, words_per_pass).where("not contaminated")
    rows = written(_cut(found), "benchmark-cuts")
    clean = rows.where("not cut")
    while not rows.where("cut").isEmpty():
        again = match_benchmark(rows.where("cut").select("doc.*"), benchmark, words_per_pass)
        rows = written(_cut(again), "benchmark-cuts")
        clean = clean.unionByName(rows.where("not cut"))
    return clean.select("doc.*")


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document's text comes from the benchmark, and from which items."""
    found = match_benchmark(
        documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
