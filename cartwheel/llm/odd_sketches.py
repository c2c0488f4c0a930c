"""Near-duplicate documents by MinHash bands, judged by odd sketches and confirmed on whole sets.

Two documents link when the Jaccard similarity of their sets of two-word runs is at least 0.8.

1. Equal sets form one class, and only its first document goes on.
2. Of each set, SAMPLES MinHash values are taken. Those of BAND neighbours make a bucket key, so sets of
   similarity 0.8 share at least one of all buckets with a probability of 0.999997.
3. The samples are folded into an odd sketch: each flips one of BITS bits. Bits that differ between two
   sketches come from samples that differ, so counting them estimates high similarities closely.
4. In each bucket one set leads. Every set takes the leader of its buckets whose sketch is nearest to its
   own, and the two are compared in full. Linked sets join a component; this is done TURNS times, with
   other leaders, and only in buckets that still hold several components.
5. Sets that still share a bucket with another component are compared in full, in blocks, and only
   links between components become rows.

Words are separated by ASCII white space, with A to Z in lower case.

- A text of one word is one run; null and wordless texts have none and link with nothing.
- Every row is a document of its own, whatever its id; ids may repeat or be null.
- An empty table gives an empty result. Only `doc_id` and `text` are read.
- One text's runs are held in memory together, at about 30 times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.llm.bytescan import ASCII_WHITESPACE, byte_class, mix, shingle_sets
from cartwheel.llm.corpus import documents, map_batches, written
from cartwheel.llm.set_blocks import joining_links
from cartwheel.operators.components import components

WIDTH = 2
BAND, BANDS = 5, 32
SAMPLES = BAND * BANDS
BITS = 512
#: Differing bits up to which two sets are worth a comparison: 0.8 gives 56 on average, and these are 5 standard deviations more.
NEAR = 102
TURNS = 2

_WORD = ~byte_class(ASCII_WHITESPACE)
SETS_SCHEMA = "row long, doc_id long, n long, print_a long, print_b long, buckets array<long>, sketch array<long>"


def _samples() -> Iterator[tuple[np.uint32, np.uint32]]:
    """A factor and an addend for each sample's hash function, the same in every run."""
    values = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)
    return zip(values[:SAMPLES].astype(np.uint32) | np.uint32(1), values[SAMPLES:].astype(np.uint32))


def signatures(runs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, sketches) of sets that are not empty; set i is runs[first[i]:first[i + 1]]."""
    n = len(first) - 1
    rows, items = np.arange(n), (runs >> np.uint64(32)).astype(np.uint32)
    buckets, sketches = np.zeros((n, BANDS), np.uint64), np.zeros((n, BITS // 64), np.uint64)
    key = np.zeros(n, np.uint64)
    for k, (factor, addend) in enumerate(_samples()):
        lowest = np.minimum.reduceat(items * factor + addend, first[:-1]).astype(np.uint64)
        value = mix(lowest << np.uint64(16) | np.uint64(k))
        sketches[rows, (value >> np.uint64(6)) % np.uint64(BITS // 64)] ^= np.uint64(1) << (value & np.uint64(63))
        key = mix(key ^ value)
        if k % BAND == BAND - 1:
            buckets[:, k // BAND], key = key, np.zeros(n, np.uint64)
    return buckets, sketches


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, a 128-bit print, buckets and sketch of every text's set."""
    for batch in batches:
        at = 0
        for runs, first in shingle_sets(batch.column("text"), _WORD, WIDTH):
            n, sizes = len(first) - 1, np.diff(first)
            some = np.flatnonzero(sizes)
            sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (runs, mix(runs))]
            buckets, sketches = signatures(runs, np.append(first[some], len(runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(at, n), batch.column("doc_id").slice(at, n), pa.array(sizes),
                 *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                 *(_lists(values.ravel(), np.append(0, np.cumsum(np.where(sizes, values.shape[1], 0)))) for values in (buckets, sketches))],
                ["row", "doc_id", "n", "print_a", "print_b", "buckets", "sketch"])
            at += n


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of every text."""
    for batch in batches:
        at = 0
        for runs, first in shingle_sets(batch.column("text"), _WORD, WIDTH):
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(first) - 1), _lists(runs, first)], ["id", "runs"])
            at += len(first) - 1


def _differing_bits(one: str, two: str) -> Column:
    words = (F.bit_count(F.col(one)[k].bitwiseXOR(F.col(two)[k])) for k in range(BITS // 64))
    return reduce(Column.__add__, words)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    one, two = (sets.select(F.col("id").alias(c), F.col("runs").alias(f"runs_{c}")) for c in "ab")
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(one, "a").join(two, "b").where(
        100 * both >= 80 * (F.size("runs_a") + F.size("runs_b") - both)).select("a", "b")


def _mixed_entries(entries: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The entries of buckets that hold several components, with their labels."""
    known = entries.withColumn("label", F.col("id")) if labels is None else entries.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id"))
    mixed = known.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return written(known.join(mixed.select("bucket"), "bucket"), "mixed-buckets")


def _linked_classes(classes: DataFrame, keyed: DataFrame) -> DataFrame:
    """(id, label) of all classes that link with another one."""
    places = classes.select("id", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    near = places.join(shared.select("bucket"), "bucket")
    entries = written(near.join(classes.select("id", "sketch"), "id"), "shared-buckets")
    sets = written(
        keyed.withColumnRenamed("row", "id").join(entries.select("id").distinct(), "id").select("id", "text")
        .transform(map_batches, _run_rows, "id long, runs array<long>"), "run-sets")

    links, labels = None, None
    for turn in range(TURNS):
        mixed = _mixed_entries(entries, labels)
        leaders = mixed.groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("place"), "id", "label", "sketch")).alias("lead"))
        nearest = (
            mixed.join(leaders, "bucket").where("label <> lead.label")
            .groupBy("id").agg(F.min(F.struct(_differing_bits("sketch", "lead.sketch").alias("bits"), "lead.id")).alias("lead"))
            .where(F.col("lead.bits") <= NEAR).select(F.col("id").alias("a"), F.col("lead.id").alias("b"))
        )
        found = _confirmed(nearest, sets)
        links = written(found if links is None else links.unionByName(found), "similar-sets")
        labels = written(components(links), "set-components")

    mixed = _mixed_entries(entries, labels)
    leads = mixed.groupBy("bucket").agg(F.min("id").alias("b"))
    groups = components(mixed.select("bucket", F.col("id").alias("a")).join(leads, "bucket").select("a", "b"))
    return components(links.unionByName(joining_links(groups, sets.withColumn("n", F.size("runs")), labels, 80)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    `component_id` is the smallest id of the documents reachable by links, and `kept` marks one
    document for each component, which has that id.
    """
    keyed = written(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "keyed-texts")
    marks = written(keyed.transform(map_batches, _set_rows, SETS_SCHEMA), "set-signatures")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    same = ["n", "print_a", "print_b"]
    classes = written(marks.where("n > 0").groupBy(*same).agg(
        F.min("row").alias("id"), F.min(place).alias("first"), F.first("buckets").alias("buckets"),
        F.first("sketch").alias("sketch")), "set-classes")
    labelled = classes.join(_linked_classes(classes, keyed), "id", "left").withColumn("label", F.coalesce("label", "id"))
    firsts = labelled.groupBy("label").agg(F.min("first").alias("first"))
    known = labelled.select(*same, "label").join(firsts, "label")
    return marks.select("row", "doc_id", *same).join(known, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus, and the one of each that stays."""
    return near_duplicates(documents(spark, data_dir))
