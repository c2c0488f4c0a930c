"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, and what its neighbours look like, gives each
label a score; moving from one label to another has a score too. Forward and backward sums over the
document turn these into each line's chance of being good. The document's quality is the mean of
these chances, weighted by line length, brought to the scale of the labels by a logistic curve.

The field learns from documents marked good or bad: a line starts with its document's label, and
lines that the fitted field finds good in a bad document are relabelled before the last fit.

- A null or empty text is one empty line, and gets a score as any other.
- Documents with the same text get the same score. Training skips rows without label or text.
- With no labelled rows, or only one kind of label, every score is that label's share (0.5 if none).
- Other columns are kept as they are and never used for a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.bytescan import ASCII_WHITESPACE, byte_class, span_hashes, text_bytes, word_spans
from cartwheel.llm.corpus import documents, in_batches, map_batches
from cartwheel.sources.tables import read_table

#: At most so many labelled documents are gathered to fit the field.
TRAINING_DOCUMENTS = 4000
#: Longer documents are cut into chains of so many lines for training; scoring takes them whole.
TRAINING_LINES = 64
KEPT_FROM = 0.3

_SPACE = byte_class(ASCII_WHITESPACE)
_CLASSES = np.stack([
    byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    byte_class(b"abcdefghijklmnopqrstuvwxyz") | byte_class(bytes(range(128, 256))),
    byte_class(b"0123456789"),
    byte_class(b".,;:?'\"()-"),
    byte_class(b"!#$%&*+/<=>@[\\]^_`{|}~"),
    _SPACE,
]).astype(np.uint8)
FEATURES = 3 * 11 + 1


def _line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, line lengths, first line of each text)."""
    breaks = np.flatnonzero(data == 10) + 1
    first = np.searchsorted(breaks, offsets[:-1], "right") + np.arange(len(offsets) - 1)
    starts = np.empty(len(breaks) + len(offsets) - 1, np.int64)
    is_first = np.zeros(len(starts), bool)
    is_first[first] = True
    starts[is_first], starts[~is_first] = offsets[:-1], breaks
    first = np.append(first, len(starts))
    ends = np.append(starts[1:], len(data))
    lengths = ends - starts

    counts = np.zeros((len(starts), len(_CLASSES)))
    for k, members in enumerate(_CLASSES):
        sums = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        counts[:, k] = sums[ends] - sums[starts]
    word_starts, word_ends, in_line = word_spans(data, np.append(starts, len(data)), ~_SPACE)
    hashes = span_hashes(data, word_starts, word_ends)
    repeated = np.zeros(len(hashes) + 1, np.int64)
    repeated[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    words = np.diff(in_line)
    again = repeated[in_line[1:]] - repeated[np.minimum(in_line[:-1] + 1, in_line[1:])]
    visible = np.maximum(lengths - counts[:, 5], 1)[:, None]
    own = np.column_stack([
        counts[:, :5] / visible,
        again / np.maximum(words, 1),
        np.log1p(lengths) / 8,
        np.log1p(visible[:, 0] / np.maximum(words, 1)) / 4,
        counts[:, 4] / np.maximum(words, 1) / 4,
        words == 0,
        np.minimum(words, 3) / 3,
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), lengths + 1.0, first


@dataclass(frozen=True)
class LineField:
    """A fitted field: line weights for "good", label transition scores, and the document scale."""

    weights: np.ndarray
    moves: np.ndarray
    scale: tuple[float, float]

    def good_chances(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each line's chance of being good, by forward and backward sums over its text."""
        return _marginals(features @ self.weights, self.moves, first)[0]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The quality of each text of a buffer, from 0 to 1."""
        features, lengths, first = _line_features(data, offsets)
        good = self.good_chances(features, first)
        return _logistic(self.scale[0] + self.scale[1] * _shares(good, lengths, first))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _shares(good: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(good * lengths, first[:-1]) / np.add.reduceat(lengths, first[:-1])


def _marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chance of good for every line, expected number of each label move over all texts).

    All texts advance together, one line a step; texts are ordered by length so that the ones still
    running are always the first.
    """
    order = np.argsort(-np.diff(first), kind="stable")
    begin, count = first[:-1][order], np.diff(first)[order]
    running = np.searchsorted(-count, -np.arange(count[0]), "left")
    emit = np.exp(np.column_stack([-scores, scores]) / 2 - np.abs(scores)[:, None] / 2)
    step = np.exp(moves)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(running):
        at = begin[:n] + t
        now = emit[at] if t == 0 else (forward[at - 1] @ step) * emit[at]
        forward[at] = now / now.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        ahead = emit[at] * backward[at]
        pairs = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        now = ahead @ step.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def fit_field(features: np.ndarray, lengths: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field to documents with labels 0 and 1."""
    counts = np.diff(first)
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)), (bias, 0.0))
    chains = np.unique(np.concatenate(
        [first, *(np.arange(a, b, TRAINING_LINES) for a, b in zip(first[:-1], first[1:]) if b - a > TRAINING_LINES)]))
    document = np.repeat(labels.astype(float), counts)
    inside = np.ones(len(document), bool)
    inside[chains[:-1]] = False
    at = np.flatnonzero(inside)
    target, weights, moves = document, np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(2):
        seen = np.zeros((2, 2))
        now, before = target[at] > 0.5, target[at - 1] > 0.5
        np.add.at(seen, (before.astype(int), now.astype(int)), 1)
        speed = [np.zeros_like(weights), np.zeros_like(moves)]
        size = [np.zeros_like(weights), np.zeros_like(moves)]
        for k in range(1, 201):
            good, expected = _marginals(features @ weights, moves, chains)
            slopes = [features.T @ (target - good) / len(good) - 1e-4 * weights,
                      (seen - expected) / len(good) - 1e-4 * moves]
            for value, slope, m, v in zip((weights, moves), slopes, speed, size):  # Adam
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value += 0.1 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
        lines = _logistic(features @ weights)
        target = np.where((document < 0.5) & (lines > share), 1.0, document)
    share_good = _shares(_marginals(features @ weights, moves, first)[0], lengths, first)
    scale = np.zeros(2)
    inputs = np.column_stack([np.ones(len(share_good)), share_good])
    for _ in range(30):  # Newton steps
        p = _logistic(inputs @ scale)
        curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        scale += np.linalg.solve(curve, inputs.T @ (labels - p) - 1e-2 * scale)
    return LineField(weights, moves, (float(scale[0]), float(scale[1])))


def train_quality(texts: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field to the texts of at most `most` labelled documents, chosen by a hash of the id.

    Only the chosen labels meet the texts, so their table is small enough to broadcast.
    """
    chosen = (
        labels.where("quality is not null")
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    )
    chosen = texts.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, lengths, first = _line_features(*text_bytes(batch.column("text")))
            parts = [(features[a:b].astype("<f4").tobytes(), lengths[a:b].astype("<f4").tobytes())
                     for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), *(pa.array([p[k] for p in parts], pa.binary()) for k in (0, 1))],
                ["quality", "features", "lengths"])

    rows = chosen.transform(map_batches, run, "quality double, features binary, lengths binary").collect()
    lengths = [np.frombuffer(row.lengths, "<f4") for row in rows]
    first = np.cumsum([0, *map(len, lengths)])
    features = np.frombuffer(b"".join(row.features for row in rows), "<f4").reshape(-1, FEATURES).astype(float)
    return fit_field(features, np.concatenate([*lengths, []]), first, np.array([row.quality for row in rows]))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """For every document: `doc` (its row) and its quality `score`."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        scores, i = [], 0
        while i < len(texts):
            last = max(i + 1, int(np.searchsorted(offsets, offsets[i] + (1 << 19), "right")) - 1)
            scores.append(shared.value.scores(
                data[offsets[i] : offsets[last]], offsets[i : last + 1] - offsets[i]))
            i = last
        return pa.array(np.concatenate([*scores, []]))

    whole = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    return docs.select(whole, in_batches(docs, run, "double")("text").alias("score"))


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of all ids, never used for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def trained_on_labels(spark: SparkSession, data_dir: str) -> LineField:
    """The field fitted to the labelled documents of a corpus folder that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return train_quality(documents(spark, data_dir), labels.where(~is_held_out()))


def keep_good(docs: DataFrame, field: LineField) -> DataFrame:
    """The documents, unchanged, whose score is at least KEPT_FROM."""
    return score_quality(docs, field).where(F.col("score") >= KEPT_FROM).select("doc.*")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether it is worth keeping."""
    scored = score_quality(documents(spark, data_dir).select("doc_id", "text"), trained_on_labels(spark, data_dir))
    return scored.select(
        "doc.doc_id", F.coalesce(is_held_out("doc.doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))
