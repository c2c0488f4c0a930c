"""Exact removal of long passages that occur more than once in a corpus.

Every byte covered by a string of LENGTH bytes that also starts elsewhere, in any document, goes.

Strings are compared where they can be equal. In each string the 32 bytes with the lowest hash are
its anchor, so equal strings have equal anchors; neighbouring strings with one anchor form a
fragment. Documents send their fragments' hashes to the anchor's group:

1. A fragment that is there twice is repeated whole. In a repetitive corpus that settles nearly all.
2. Different fragments with one anchor, at the edges of copies, are compared byte by byte: their
   Burrows-Wheeler transform is cut into runs, the match with the neighbour in suffix order is
   measured at run ends only, and streaming through the text gives all other matches, each one
   shorter than the one before it. Fragments in which no string's hash occurs twice need no index.
3. Anchors with too many rows for one index have their strings counted by hash instead.

- A null text is empty. Strings never cross documents. An empty table gives an empty result.
- Rows with the same id and text are copies of each other, as any two equal texts are.
- Only `doc_id` and `text` are read; `remove_repeats` keeps all columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartwheel.llm.bytescan import BLOCK, _tables, mix, span_hashes, text_bytes
from cartwheel.llm.corpus import documents, in_batches, map_batches, written

LENGTH = 200
ANCHOR = 32
#: Fragment bytes in one index, and rows of an anchor beyond which its strings are counted by hash.
INDEX_BYTES = 1 << 20
CROWD = 4000

FRAGMENTS = "anchor long, fragment long, ref long, start long, stop long, known boolean"


def _record() -> Column:
    """A number for a row's id and text."""
    return F.xxhash64("doc_id", "text")


def fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchors, fragment hashes, starts, stops) of a buffer of at most BLOCK bytes.

    A fragment is data[start:stop]; its strings are all that fit into it.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    values, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    place = np.uint64(2 * BLOCK - 1)
    lowest = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    at = (lowest & place).astype(np.int64)

    change = np.zeros(n + 1, np.int64)  # strings that cross into the next text are left out
    ends = offsets[1:-1]
    np.add.at(change, np.clip(ends - LENGTH + 1, 0, n), 1)
    np.add.at(change, np.clip(ends, 0, n), -1)
    inside = np.cumsum(change)[:n] == 0
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= (at[1:] != at[:-1]) | ~inside[1:]
    starts, stops = np.flatnonzero(new), np.flatnonzero(last) + LENGTH
    return hashes[at[starts]], span_hashes(data, starts, stops), starts, stops


def _pieces(offsets: np.ndarray) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """Texts gathered into blocks, as (text numbers, starts, stops); long ones are cut, overlapping."""
    texts, starts, stops, size = [], [], [], 0
    for text, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while end - begin >= LENGTH:
            stop = min(end, begin + BLOCK // 2)
            if size + stop - begin > BLOCK:
                yield texts, starts, stops
                texts, starts, stops, size = [], [], [], 0
            texts.append(text)
            starts.append(begin)
            stops.append(stop)
            size += stop - begin
            begin = stop - LENGTH + 1 if stop < end else end
    if texts:
        yield texts, starts, stops


def _fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of all texts. Of equal ones in a block, only one goes to the anchor's group."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        refs = np.asarray(batch.column("ref"))
        for texts, starts, stops in _pieces(offsets):
            begins = np.cumsum([0, *(b - a for a, b in zip(starts, stops))])
            block = np.concatenate([data[a:b] for a, b in zip(starts, stops)])
            anchors, hashes, first, last = fragments(block, begins)
            piece = np.searchsorted(begins, first, "right") - 1
            shift = np.array(starts)[piece] - begins[piece] - offsets[np.array(texts)[piece]]
            ref = refs[np.array(texts)[piece]]
            _, chosen, which, counts = np.unique(
                anchors ^ mix(hashes), return_index=True, return_inverse=True, return_counts=True)
            known = counts[which] > 1
            settled = known.copy()
            settled[chosen] = False
            anchors = np.where(settled, mix(hashes + np.arange(len(hashes), dtype=np.uint64)), anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchors.view(np.int64), hashes.view(np.int64), ref, first + shift, last + shift, known)],
                ["anchor", "fragment", "ref", "start", "stop", "known"])


def repeated_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of a buffer of texts where a string of LENGTH bytes begins that also begins elsewhere."""
    ends = offsets[1:] + np.arange(len(offsets) - 1)
    text = np.zeros(len(data) + len(ends), np.int64)
    is_end = np.zeros(len(text), bool)
    is_end[ends] = True
    text[~is_end] = data
    text[is_end] = 256 + np.arange(len(ends))  # each text ends in a symbol of its own
    ranks, width, bits = [text], 1, int(text.max(initial=0)).bit_length()
    while width < np.diff(offsets).max(initial=0):  # each level orders strings twice as long
        if 2 * bits > 62:
            ranks[-1], bits = np.unique(ranks[-1], return_inverse=True)[1], len(text).bit_length()
        ahead = np.zeros(len(text), np.int64)
        ahead[:-width] = ranks[-1][width:]
        ranks.append(ranks[-1] << bits | ahead)
        width, bits = 2 * width, 2 * bits
    order = np.argsort(ranks[-1], kind="stable")
    before = text[order - 1]  # the Burrows-Wheeler transform
    ends_run = np.flatnonzero(before[1:] != before[:-1]) + 1
    result = np.zeros(len(text), bool)
    for these, others in ((order[ends_run], order[ends_run - 1]), (order[ends_run - 1], order[ends_run])):
        matched = np.zeros(len(these), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            a, b = these + matched, others + matched
            ok = (a < len(text)) & (b < len(text))
            same = ok & (ranks[level][np.where(ok, a, 0)] == ranks[level][np.where(ok, b, 0)])
            matched += same.astype(np.int64) << level
        reach = np.zeros(len(text), np.int64)
        np.maximum.at(reach, these, these + matched)
        result |= np.maximum.accumulate(reach) - np.arange(len(text)) >= LENGTH
    return np.flatnonzero(result[~is_end])


def _strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every string of LENGTH bytes in fragments, the fragment that has it, and its place there."""
    counts = np.diff(offsets) - LENGTH + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[:-1][owner] + place
    return span_hashes(data, at, at + LENGTH), owner, place


def may_repeat(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flags of the fragments with a string whose hash occurs twice; the others repeat nothing."""
    hashes, owner, _ = _strings(data, offsets)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    flags = np.zeros(len(offsets) - 1, bool)
    flags[owner[order[same]]] = flags[owner[order[same + 1]]] = True
    return flags


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated parts of fragments that arrive by anchor; all fragments of an anchor share an index.

    Fragments without any string that may be repeated are left out of it: most of them share no more
    than the anchor.
    """

    def indexed(table: pa.Table) -> pa.RecordBatch:
        table = table.filter(pa.array(may_repeat(*text_bytes(table.column("bytes").combine_chunks()))))
        data, offsets = text_bytes(table.column("bytes").combine_chunks())
        starts = repeated_starts(data, offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        shift = (np.asarray(table.column("start")) - offsets[:-1])[owner]
        first = np.flatnonzero(np.append(True, (np.diff(starts) > 1) | (np.diff(owner) > 0))[: len(starts)])
        last = np.append(first[1:], len(starts)) - 1 if len(starts) else first
        return pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(table.column("ref"))[owner[first]]), pa.array((starts + shift)[first]),
             pa.array((starts + shift)[last] + LENGTH)], ["ref", "start", "stop"])

    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        anchors = np.asarray(waiting.column("anchor"))
        sizes = np.asarray(waiting.column("stop")) - np.asarray(waiting.column("start"))
        groups = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)]])
        filled, begin = np.append(0, np.cumsum(sizes)), 0
        for here, after in zip(groups[:-1], groups[1:]):  # the last group may go on in the next batch
            if here > begin and (filled[after] - filled[begin] > INDEX_BYTES or after == groups[-1]):
                yield indexed(waiting.slice(begin, here - begin))
                begin = here
        waiting = waiting.slice(begin)
    if waiting is not None:
        yield indexed(waiting)


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every string of LENGTH bytes in fragments."""
    for batch in batches:
        for i in range(0, len(batch), 2000):
            part = batch.slice(i, 2000)
            data, offsets = text_bytes(part.column("bytes"))
            hashes, owner, place = _strings(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(np.asarray(part.column("ref"))[owner]),
                 pa.array(np.asarray(part.column("start"))[owner] + place)], ["string", "ref", "start"])


def repeated_parts(docs: DataFrame) -> DataFrame:
    """(ref, parts): for each record with repeats, its byte ranges to remove, which may overlap."""
    texts = docs.select(_record().alias("ref"), "text")
    group, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "fragment")
    judged = (
        texts.transform(map_batches, _fragment_rows, FRAGMENTS)
        .repartition("anchor")
        .withColumn("whole", (F.count("*").over(same) > 1) | F.max("known").over(same))
        .withColumn("copy", F.row_number().over(same.orderBy("ref", "start")))
        .withColumn("edge", (F.min("fragment").over(group) != F.max("fragment").over(group)) & (F.col("copy") == 1))
        .withColumn("crowd", F.count("*").over(group))
        .where("whole or edge")
        .select("ref", "start", "stop", "whole", "edge", F.when(F.col("edge"), F.col("anchor")).alias("anchor"), "crowd")
    )
    judged = written(judged, "repeated-fragments")
    cut = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, (F.col("stop") - F.col("start")).cast("int"))
    edges = written(
        texts.join(judged.where("edge"), "ref").select("anchor", "ref", "start", "stop", "crowd", cut.alias("bytes")),
        "repeated-edges")
    indexed = (
        edges.where(F.col("crowd") <= CROWD).repartition("anchor").sortWithinPartitions("anchor")
        .transform(map_batches, _index_rows, "ref long, start long, stop long")
    )
    strings = edges.where(F.col("crowd") > CROWD).transform(map_batches, _string_rows, "string long, ref long, start long")
    again = strings.groupBy("string").count().where("count > 1")
    counted = strings.join(again, "string").select("ref", "start", (F.col("start") + LENGTH).alias("stop"))
    found = judged.where("whole").select("ref", "start", "stop").unionByName(indexed).unionByName(counted)
    return found.groupBy("ref").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))


def _without(text: bytes, parts: list[dict[str, int]]) -> tuple[bytes, int]:
    """The text without the byte ranges, and how many separate ranges went."""
    kept, spans, reached = [], 0, -1
    for start, stop in sorted((part["start"], part["stop"]) for part in parts):
        if start > reached:
            kept.append(text[max(reached, 0) : start])
            spans += 1
        reached = max(reached, stop)
    return b"".join(kept) + text[max(reached, 0) :], spans


def kept_bytes(docs: DataFrame) -> DataFrame:
    """For every document: `doc` (its row), the bytes `kept` of its text, and `n_spans` removed."""
    rows = docs.select(_record().alias("ref"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    joined = rows.join(repeated_parts(docs), "ref", "left").select("doc", "parts")

    def run(texts: pa.Array, parts: pa.Array) -> pa.Array:
        cut = [_without(text.as_py() or b"", part.as_py() or []) for text, part in zip(texts.cast(pa.binary()), parts)]
        return pa.StructArray.from_arrays(
            [pa.array([c[0] for c in cut], pa.binary()), pa.array([c[1] for c in cut], pa.int64())], ["kept", "n_spans"])

    cut = in_batches(docs, run, "kept binary, n_spans long")(F.col("doc.text"), F.col("parts"))
    return joined.select("doc", cut.alias("cut")).select("doc", "cut.kept", "cut.n_spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their text; all columns stay.

    Bytes of a character that was cut in two are left out.
    """
    def whole(column: pd.Series) -> pd.Series:
        return column.map(lambda kept: bytes(kept).decode("utf-8", "ignore"))

    decoded = F.pandas_udf(whole, "string")
    text = F.when(F.col("n_spans") > 0, decoded("kept")).otherwise(F.col("doc.text"))
    return kept_bytes(docs).select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur again in the corpus."""
    n_bytes = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    return kept_bytes(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
