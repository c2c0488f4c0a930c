"""Alignment of two tokenizers' tokens over a corpus, and which of their ids belong together.

Both tokenizers cut the same bytes. Offsets where tokens of both end divide a text into groups, and
all tokens of a group are linked with each other: most groups hold one token of each, which then
stand for the same bytes.

Groups are found on the two lists of token ends. As long as tokens pair up one to one, the lists are
equal at a fixed shift of their indexes, and a probe that doubles with each success skips such a
stretch. Where it fails, the list that is behind advances until both meet, which ends an irregular
group and gives the new shift. Many places of a batch of texts are worked on together.

How well two ids belong together is counted over the corpus, as the number of documents that link them.
Each block of documents keeps its links as numbers of a list of its own pairs; the lists meet the
counts by a shuffle, and no list of all pairs is held in memory.

- Every text is read with a space before it. Strings of special tokens are text like any other.
- Null and empty texts have no tokens; nor do texts that a tokenizer doesn't spell exactly, such as
  those with the mark that the second one uses for spaces.
- Repeated rows count as separate documents, whatever their ids. An empty table gives an empty result.
- One text is aligned whole in one task, which takes about 100 times its size of memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.llm.corpus import documents, map_batches, written
from cartwheel.llm.tokens import TokenEncoder, load_encoder, token_bytes

#: Tokens between two places where the search for groups starts, and how far each looks for a common end.
STRIDE, REACH = 512, 32
PROBE = 8

GROUPS_SCHEMA = "doc_id long, ids_a array<int>, ids_b array<int>, stops_a array<int>, stops_b array<int>"
BLOCK_SCHEMA = """docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>,
    pairs array<long>, holders array<long>, uses binary, times binary"""
LINKS_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups_sha256 string"""


def _starts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places after common ends of both lists, about every STRIDE tokens of the first, where searches start."""
    window = np.minimum(np.arange(0, len(a), STRIDE)[1:, None] + np.arange(REACH), len(a) - 1)
    at = np.searchsorted(b, a[window])
    common = b[np.minimum(at, len(b) - 1)] == a[window]
    found, first = common.any(1), common.argmax(1)
    rows = np.flatnonzero(found)
    i, j = window[rows, first[rows]] + 1, at[rows, first[rows]] + 1
    i, kept = np.unique(i, return_index=True)
    return np.append(0, i), np.append(0, j[kept])


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the ends that two ascending lists share. Both lists end alike."""
    if not len(a):
        return np.zeros(0, int), np.zeros(0, int)
    in_a, in_b = np.zeros(len(a) + 1, bool), np.zeros(len(b) + 1, bool)
    i, j = _starts(a, b)
    stop = np.append(i[1:], len(a))
    i, j, stop = (x[i < stop] for x in (i, j, stop))
    a, b = np.append(a, -1), np.append(b, -2)  # past the end nothing is equal
    while len(i):
        probing, width = np.arange(len(i)), PROBE
        while len(probing):  # one-to-one stretches: equal at the present shift
            ahead = np.arange(width)
            at_a = np.minimum(i[probing, None] + ahead, len(a) - 1)
            at_b = np.minimum(j[probing, None] + ahead, len(b) - 1)
            equal = a[at_a] == b[at_b]
            length = np.where(equal.all(1), width, equal.argmin(1))
            inside = ahead < length[:, None]
            in_a[at_a[inside]] = in_b[at_b[inside]] = True
            i[probing] += length
            j[probing] += length
            probing = probing[(length == width) & (i[probing] < stop[probing])]
            width *= 2
        left = i < stop
        i, j, stop = i[left], j[left], stop[left]
        apart = np.arange(len(i))
        while len(apart):  # irregular groups: whichever list is behind advances
            x, y = a[i[apart]], b[j[apart]]
            i[apart] += x < y
            j[apart] += y < x
            apart = apart[x != y]
        in_a[i] = in_b[j] = True
        i, j = i + 1, j + 1
        left = i < stop
        i, j, stop = i[left], j[left], stop[left]
    return np.flatnonzero(in_a[:-1]), np.flatnonzero(in_b[:-1])


@dataclass(frozen=True)
class Aligned:
    """The tokens of several texts back to back.

    Text k has the tokens first_a[k] to first_a[k + 1] of the first tokenizer; `stops_a` are the
    indexes of the last tokens of all groups. The same holds for the second one.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    stops_a: np.ndarray
    stops_b: np.ndarray

    @property
    def first_group(self) -> np.ndarray:
        return np.searchsorted(self.stops_a, self.first_a)


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, from the contents of their files."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.bytes_encoder: TokenEncoder = load_encoder(tokenizer_json, plain=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        spelled = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            spelled.append(bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        self.lengths_a = np.array([len(x) for x in token_bytes(tokenizer_json)])
        self.lengths_b = np.array([len(x) for x in spelled])
        self.spelled, self.begin_b = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(self.lengths_b) - self.lengths_b
        # An id's decimal text before a token of its group, before the other tokenizer's, and before a new group.
        texts = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.lengths_a), len(spelled)))], "S")
        self.decimals = texts.view(np.uint8).reshape(len(texts), -1)

    def _spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the pieces' bytes are the text."""
        lengths = self.lengths_b[ids]
        if lengths.sum() != len(text):
            return False
        at = np.arange(len(text)) + np.repeat(self.begin_b[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.spelled[at].tobytes() == text

    def align(self, texts: list[str | None]) -> Aligned:
        """The tokens and groups of the texts, each one read with a space before it."""
        ids_a, ids_b = [], []
        for text, pieces in zip(texts, self.pieces.encode([text or "" for text in texts], num_threads=1)):
            pieces = np.array(pieces, np.int64)
            spaced = " " + (text or "")
            usable = bool(text) and self._spells(pieces, spaced.encode())
            ids_b.append(pieces if usable else pieces[:0])
            ids_a.append(np.frombuffer(self.bytes_encoder.encode(spaced) if usable else b"", "<u4").astype(np.int64))
        first_a, first_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        a, b = (np.concatenate([*ids, np.zeros(0, np.int64)]) for ids in (ids_a, ids_b))
        stops = common_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        return Aligned(a, b, first_a, first_b, *stops)

    def digests(self, found: Aligned) -> list[str]:
        """A SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; '' without tokens."""
        size_a, size_b = (np.diff(stops, prepend=-1) for stops in (found.stops_a, found.stops_b))
        at_a = np.arange(len(found.ids_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
        at_b = np.arange(len(found.ids_b)) + np.repeat(np.cumsum(size_a), size_b)
        codes = np.zeros(len(at_a) + len(at_b), np.int64)
        codes[at_a], codes[at_b] = found.ids_a, found.ids_b
        kinds = len(self.decimals) // 3
        codes[at_a[found.stops_a]] += kinds
        codes[at_b[found.stops_b]] += 2 * kinds
        letters = self.decimals[codes]
        used = letters != 0
        ends = np.append(0, np.cumsum(used.sum(1)))[found.first_a + found.first_b].tolist()
        text = letters[used].tobytes()
        return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def load_pair(tokenizer_json: str, piece_model: bytes) -> TokenizerPair:
    """The tokenizers, kept for the life of the process."""
    return TokenizerPair(tokenizer_json, piece_model)


def _shared_files(spark: SparkSession, tokenizer_file: str, piece_file: str):
    with open(tokenizer_file, encoding="utf-8") as text, open(piece_file, "rb") as model:
        return spark.sparkContext.broadcast((text.read(), model.read()))


def token_groups(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Both token lists of every document, and for each group how many tokens of each list end with it."""
    files = _shared_files(docs.sparkSession, tokenizer_file, piece_file)

    def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(*files.value)
        for batch in batches:
            found = pair.align(batch.column("text").to_pylist())
            first, sizes = found.first_group, np.diff(found.first_group)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(found.ids_a, found.first_a), lists(found.ids_b, found.first_b),
                 lists(found.stops_a + 1 - np.repeat(found.first_a[:-1], sizes), first),
                 lists(found.stops_b + 1 - np.repeat(found.first_b[:-1], sizes), first)],
                ["doc_id", "ids_a", "ids_b", "stops_a", "stops_b"])

    return docs.select("doc_id", "text").transform(map_batches, run, GROUPS_SCHEMA)


def _kinds(ids: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, ids, times): each group's different ids; first[g] is where those of group g begin."""
    group = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=-1))
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return np.searchsorted(keys, np.arange(len(stops) + 1) << 32), keys & 0xFFFFFFFF, times


def link_uses(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts, pairs, times): the different id pairs a << 32 | b that each text links, and how often."""
    first_a, ids_a, times_a = _kinds(found.ids_a, found.stops_a)
    first_b, ids_b, times_b = _kinds(found.ids_b, found.stops_b)
    wide = np.diff(first_b)
    sizes = np.diff(first_a) * wide
    group = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, column = np.divmod(within, wide[group])
    a, b = first_a[:-1][group] + row, first_b[:-1][group] + column
    text = np.repeat(np.arange(len(found.first_a) - 1), np.diff(np.append(0, np.cumsum(sizes))[found.first_group]))
    width = int(ids_b.max(initial=0)) + 1
    each = width * (int(ids_a.max(initial=0)) + 1)
    keys, times = text * each + ids_a[a] * width + ids_b[b], times_a[a] * times_b[b]
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    text, pair = np.divmod(keys[new], each)
    return text, pair // width << 32 | pair % width, np.add.reduceat(times, new) if len(new) else times


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, "<i8").tobytes(), 1)


def _unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value.as_py()), "<i8")


def _link_blocks(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Blocks of documents: their figures, the pairs linked in them with the number of documents, and all links.

    Link k of a block is number `text * len(pairs) + pair`; `uses` holds the differences of these
    numbers and `times` how often the text has the link.
    """
    files = _shared_files(docs.sparkSession, tokenizer_file, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(*files.value)
        for batch in batches:
            found = pair.align(batch.column("text").to_pylist())
            texts, pairs, times = link_uses(found)
            kinds, index, holders = np.unique(pairs, return_inverse=True, return_counts=True)
            links = np.bincount(texts, times, len(batch)).astype(np.int64)
            figures = [batch.column("doc_id"), *(pa.array(np.diff(x)) for x in (found.first_a, found.first_b, found.first_group)),
                       pa.array(links), pa.array(pair.digests(found), pa.string())]
            rows = pa.StructArray.from_arrays(figures, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), rows),
                 pa.array([kinds], pa.list_(pa.int64())), pa.array([holders], pa.list_(pa.int64())),
                 pa.array([_packed(np.diff(texts * len(kinds) + index, prepend=0))]), pa.array([_packed(times)])],
                ["docs", "pairs", "holders", "uses", "times"])

    return docs.select("doc_id", "text").transform(map_batches, run, BLOCK_SCHEMA)


def _rated(block: pa.Table, ratings: pa.Table) -> pa.Table:
    """The documents of a block with their links' ratings summed up."""
    if not len(block):
        return pa.schema([(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
                         + [("groups_sha256", pa.string())]).empty_table()
    docs = block.column("docs").combine_chunks().flatten()
    count, best = np.zeros(len(ratings), np.int64), np.zeros(len(ratings), np.int64)
    at = np.asarray(ratings.column("at"))
    count[at], best[at] = np.asarray(ratings.column("documents")), np.asarray(ratings.column("best"))
    text, pair = np.divmod(np.cumsum(_unpacked(block.column("uses")[0])), max(1, len(ratings)))
    times = _unpacked(block.column("times")[0])
    sums = [np.bincount(text, times * value[pair], len(docs)).astype(np.int64) for value in (best, count)]
    return pa.table({name: docs.field(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                    | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]), "groups_sha256": docs.field("groups_sha256")})


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, documents): in how many documents each pair is linked."""
    return blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(
        F.sum("x.holders").alias("documents"))


def rated_links(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Figures of every document's alignment.

    `n_links` counts linked tokens; of these, `n_best` have an id pair that no other pair of the same
    first id beats in number of documents, and `count_sum` adds up all links' numbers of documents.
    """
    blocks = written(_link_blocks(docs, tokenizer_file, piece_file).withColumn(
        "block", F.monotonically_increasing_id()), "token-links")
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    rated = _pair_counts(blocks).withColumn("best", (F.col("documents") == most).cast("long"))
    ratings = blocks.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("at", "pair")).join(
        rated, "pair").select("in_block", "at", "documents", "best")
    return blocks.select("block", "docs", "uses", "times").groupBy("block").cogroup(ratings.groupBy("in_block")).applyInArrow(
        _rated, LINKS_SCHEMA)


def token_translation(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """(id_a, id_b, documents): in how many documents tokens of two ids are linked, for all linked ids."""
    return _pair_counts(_link_blocks(docs, tokenizer_file, piece_file)).select(
        F.shiftright("pair", 32).cast("int").alias("id_a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("id_b"),
        "documents")


def aligned_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer in TOKENIZER_DIR align over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return rated_links(
        documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
