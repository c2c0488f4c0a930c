"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Documents become token pieces no longer than a sequence. The histogram of piece lengths is the
demand; patterns say how many pieces of each length fill one sequence. A linear program chooses how
often to use each pattern. Its columns are generated: the duals price the lengths, and a knapsack
dynamic program finds the pattern worth most. The rounded patterns are then given to the pieces by
their rank within their length, so pieces are placed by joins with small tables.

- A null text is an empty document, which is its end token alone. An empty table gives no pieces.
- Repeated rows are packed as separate documents. Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.llm.corpus import documents, map_batches, written
from cartwheel.llm.tokens import load_encoder

SEQUENCE = 2048
END_ID = 1
#: Lengths are counted in steps of so many tokens, which bounds the linear program's rows.
GRAIN = 4

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Token pieces of all documents: every `sequence` tokens one, and one for the rest.

    `ids` holds little-endian unsigned 32-bit ids; the last one of a document is the end token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer.value)
        end, width = END_ID.to_bytes(4, "little"), 4 * sequence
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                rows += [
                    (doc_id, at // 4, min(width, len(ids) - at) // 4, len(ids) // 4, ids[at : at + width])
                    for at in range(0, len(ids), width)
                ]
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").transform(map_batches, run, PIECES_SCHEMA)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity, by dynamic programming."""
    worth = np.zeros(capacity + 1)
    worth[sizes] = prices
    value = np.zeros(2 * capacity + 1)  # of the room left, from the right, so that slices align
    choice = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        at = 2 * capacity - room
        options = worth[: room + 1] + value[at : at + room + 1]
        choice[room] = best = options.argmax()
        value[at] = options[best]
    pattern, room = np.zeros(capacity + 1), capacity
    while choice[room]:
        pattern[choice[room]] += 1
        room -= choice[room]
    return value[capacity], pattern[sizes]


def fractional_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.001
) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, uses) of the cutting-stock linear program, by the simplex method.

    Ends once the number of sequences is within `gap` of a lower bound: that of the pieces' total
    length, or the one that the duals prove.
    """
    n = len(sizes)
    per_sequence = capacity // sizes
    patterns = np.diag(per_sequence).astype(float)
    inverse = np.diag(1 / per_sequence)
    uses, costs = demand / per_sequence, np.ones(n)
    least_possible = sizes @ demand / capacity
    while costs @ uses > (1 + gap) * least_possible:
        prices = costs @ inverse
        least = prices.argmin()
        if prices[least] < -1e-9:  # more pieces of this length than asked for are free
            column, cost = np.zeros(n), 0.0
            column[least] = -1
        else:
            worth, column = _best_pattern(sizes, prices, capacity)
            cost = 1.0
            if worth <= 1 + gap:
                break
        change = inverse @ column
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaving = ratios.argmin()
        uses = np.maximum(uses - ratios[leaving] * change, 0)
        uses[leaving] = ratios[leaving]
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        patterns[:, leaving], costs[leaving] = column, cost
    real = costs > 0
    return patterns[:, real].T.astype(int), uses[real]


def whole_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pattern, sequences) pairs that use up a histogram of sizes exactly.

    The linear program's solution is rounded down; of what is left, patterns that still fit are
    used once more, largest fraction first, and the rest, less than one sequence for each size, is
    filled largest piece first.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes.tolist()])
    patterns, uses = fractional_patterns(sizes, left.astype(float), capacity)
    chosen: Counter[tuple[tuple[int, int], ...]] = Counter()

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal left
        kinds = np.flatnonzero(pattern)
        times = min(times, int((left[kinds] // pattern[kinds]).min()))
        if times > 0:
            chosen[tuple((int(sizes[k]), int(pattern[k])) for k in kinds)] += times
            left = left - times * pattern

    for pattern, count in zip(patterns, uses):
        use(pattern, int(count + 1e-6))
    for k in np.argsort(-(uses - np.floor(uses + 1e-6)), kind="stable"):
        use(patterns[k], 1)
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), int)
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        use(pattern, int(left.sum()))
    return [(dict(pattern), times) for pattern, times in chosen.items()]


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add `sequence_id` and `offset` (place in the sequence, gapless from 0) to every piece.

    `pieces` needs `doc_id`, `start` and `length`; other columns are kept.
    """
    spark = pieces.sparkSession
    pieces = written(
        pieces.withColumn("size", F.ceil(F.col("length") / GRAIN).cast("int"))
        .withColumn("part", F.spark_partition_id()).withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    histogram = {size: n for size, n in counts.groupBy("size").agg(F.sum("n")).collect()}

    places: dict[int, list[tuple[int, int, int, int]]] = {size: [] for size in histogram}
    used, sequences = Counter(), 0
    for pattern, times in whole_patterns(histogram, sequence // GRAIN):
        for size, copies in pattern.items():
            places[size].append((used[size], used[size] + times * copies, copies, sequences))
            used[size] += times * copies
        sequences += times
    table = spark.createDataFrame(
        list(places.items()),
        "size int, places array<struct<first_rank:long,end_rank:long,copies:long,first_sequence:long>>")

    within = Window.partitionBy("size", "part").orderBy("doc_id", "start")
    place = F.filter("places", lambda p: (p.first_rank <= F.col("rank")) & (F.col("rank") < p.end_rank))[0]
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    placed = (  # without the other columns, which may be large and move only once
        pieces.select("piece", "doc_id", "start", "length", "size", "part")
        .withColumn("rank", F.row_number().over(within) - 1)
        .join(firsts, ["size", "part"])
        .withColumn("rank", F.col("rank") + F.col("first"))
        .join(F.broadcast(table), "size")
        .withColumn("place", place)
        .withColumn("sequence_id", F.expr(
            "place.first_sequence + (rank - place.first_rank) div place.copies"))
        .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
        .select("piece", "sequence_id", "offset")
    )
    return pieces.join(placed, "piece").drop("piece", "size", "part")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's token pieces with their ids, and the sequence and offset where each one goes."""
    return pack(tokenize(docs, tokenizer_file)).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents, with the CRC-32 of each piece's ids."""
    return pack_documents(documents(spark, data_dir), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
