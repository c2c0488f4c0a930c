"""Exact similarity self-join of documents on their sets of five-word runs, and its components.

Two documents link when their sets' Jaccard similarity is at least 0.75. No link is lost, and a group
of similar documents never becomes rows of pairs:

1. Equal sets form one class, and only its first document goes on.
2. A linked set shares at least three quarters of its runs, so sets with more runs of their own than
   that, already within a fixed part of all hashes, have no partner.
3. The rest are indexed by their rarest runs: two linked sets have a common one among them.
4. Each set is first compared with one set that it shares most index entries with. A set this similar
   takes over the other's component.
5. Sets that still share an index entry with another component are compared in full, in blocks, and
   only links between components become rows.
6. All links lie within components. Their sets are compared in blocks by their differences from one
   leading set: what two sets share follows from what each shares with it and from the differences
   that they have in common.

Words are separated by ASCII white space, with A to Z in lower case.

- A text with fewer than five words is one run; null and wordless texts have none and link with nothing.
- Every row is a document of its own, whatever its id; ids may repeat or be null.
- An empty table gives an empty result. Only `doc_id` and `text` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartwheel.llm.bytescan import (
    ASCII_WHITESPACE, byte_class, mix, shingle_sets)
from cartwheel.llm.corpus import documents, map_batches, written
from cartwheel.llm.set_blocks import in_block_pairs, joining_links, linked_sets

WIDTH = 5
#: Sets are first judged by the runs whose hash falls into this share of all hashes.
JUDGED = 0.4

_WORD = ~byte_class(ASCII_WHITESPACE)


def _lists(runs: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(runs.view(np.int64)))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, a 128-bit print of the set, and how many of its runs are judged."""
    for batch in batches:
        at = 0
        for runs, first in shingle_sets(batch.column("text"), _WORD, WIDTH):
            sums = [np.concatenate([np.zeros(1, x.dtype), np.cumsum(x)]) for x in (
                runs, mix(runs), (runs < np.uint64(int(JUDGED * 2**64))).astype(np.int64))]
            values = [s[first[1:]] - s[first[:-1]] for s in sums]
            n = len(first) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, n), pa.array(np.diff(first)),
                 *(pa.array(v.view(np.int64)) for v in values)], ["doc_id", "n", "print_a", "print_b", "judged"])
            at += n


def _run_rows(share: float):
    """A function that lists every text's runs whose hash falls into a share of all hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for runs, first in shingle_sets(batch.column("text"), _WORD, WIDTH):
                if share < 1:
                    chosen = runs < np.uint64(int(share * 2**64))
                    first = np.concatenate([[0], np.cumsum(chosen)])[first]
                    runs = runs[chosen]
                n = len(first) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), _lists(runs, first)], ["doc_id", "runs"])
                at += n

    return run


def _least(n: Column) -> Column:
    """The fewest runs that a set of n shares with a linked one: three quarters, rounded up."""
    return F.floor((3 * n + 3) / 4)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("runs").alias("runs_a"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("runs").alias("runs_b"))
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(one, "a").join(two, "b").where(
        100 * both >= 75 * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(id, label): the smallest id reachable from every id in the links (a, b)."""
    both = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "label")
        lower = near.unionByName(labels).groupBy("id").agg(F.min("label").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = written(lower.join(jump, "label", "left").select(
            "id", F.least("label", F.coalesce("next", "label")).alias("label")), "labels")
        changed = moved.join(labels.withColumnRenamed("label", "old"), "id").where("label < old").limit(1).count()
        labels = moved
        if not changed:
            return labels


def _link_rows(groups: pa.Table) -> pa.Table:
    """For two blocks of a component, how many documents each set links with in the other block."""
    copies, block = (np.asarray(groups.column(c)) for c in ("copies", "block"))
    linked = linked_sets(np.asarray(groups.column("n")), groups.column("runs").combine_chunks(), 75)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    return pa.table({"id": groups.column("id"), "links": pa.array((linked @ copies).astype(np.int64))})


def _link_counts(lists: DataFrame, labels: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, links): with how many documents of other sets each set links."""
    members = lists.join(labels, "id").join(classes.select("id", "copies"), "id")
    return in_block_pairs(members).groupBy("label", "low", "high").applyInArrow(
        _link_rows, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text, doc), written: a number of its own for every row, and the row's other columns."""
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text",
        (F.struct(*others) if others else F.lit(None).cast("int")).alias("doc")), "keyed-documents")


def _grouped(docs: DataFrame, count_links: bool) -> DataFrame:
    """(row, doc_id, n, first, n_links) for every keyed document.

    `first` holds the smallest id of the component, nulls last, and the row that has it.
    """
    texts = docs.select(F.col("row").alias("doc_id"), "text")
    sets = written(
        texts.transform(map_batches, _set_rows, "doc_id long, n long, print_a long, print_b long, judged long")
        .withColumnRenamed("doc_id", "row").join(docs.select("row", "doc_id"), "row"), "shingle-sets")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = written(sets.where("n > 0").groupBy("n", "print_a", "print_b").agg(
        F.min("row").alias("id"), F.first("judged").alias("judged"), F.count("*").alias("copies"),
        F.min(place).alias("first")), "set-classes")

    # Documents with enough shared runs among the judged ones.
    judged = texts.transform(map_batches, _run_rows(JUDGED), "doc_id long, runs array<long>")
    seen = Window.partitionBy("run")
    shared = (
        judged.select("doc_id", F.explode("runs").alias("run"))
        .withColumn("df", F.count("*").over(seen)).where("df > 1")
        .groupBy("doc_id").agg(F.count("*").alias("shared"))
    )
    hopeful = written(
        classes.join(shared.withColumnRenamed("doc_id", "id"), "id", "left")
        .where(F.col("judged") - F.coalesce("shared", F.lit(0)) <= F.col("n") - _least(F.col("n")))
        .select("id", "n"), "hopeful-sets")

    # Their runs that another of them has too; rarest first, these follow the runs of their own.
    runs = (
        texts.join(hopeful.withColumnRenamed("id", "doc_id"), "doc_id").select("doc_id", "text")
        .transform(map_batches, _run_rows(1), "doc_id long, runs array<long>")
        .select(F.col("doc_id").alias("id"), F.explode("runs").alias("run"))
        .withColumn("df", F.count("*").over(seen)).where("df > 1")
    )
    lists = written(
        runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "run"))).alias("runs"))
        .join(hopeful, "id").where(F.size("runs") >= _least(F.col("n")))
        .select("id", "n", F.col("runs.run").alias("runs")), "shared-runs")
    own = F.col("n") - F.size("runs")
    depth = (F.col("n") - _least(F.col("n")) + 1 - own).cast("int")
    entries = written(
        lists.select("id", F.explode(F.slice("runs", 1, F.greatest(depth, F.lit(0)))).alias("run")), "index-entries")

    # One comparison for each set, with the set that leads most of its index entries.
    leads = entries.withColumn("lead", F.min("id").over(seen)).where("lead <> id")
    votes = leads.groupBy("id", "lead").agg(F.count("*").alias("votes"))
    first_pairs = votes.groupBy("id").agg(F.max_by("lead", F.struct("votes", "lead")).alias("b")).withColumnRenamed("id", "a")
    links = written(_verified(first_pairs, lists), "first-links")
    labels = components(links)

    # What is left: entries that bring different components together.
    labelled = (
        entries.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        .withColumn("mixed", F.min("label").over(seen) != F.max("label").over(seen)).where("mixed")
    )
    labelled = written(labelled.select("id", "run"), "mixed-entries")
    leaders = labelled.groupBy("run").agg(F.min("id").alias("b"))
    groups = components(labelled.join(leaders, "run").select(F.col("id").alias("a"), "b"))
    labels = components(links.unionByName(joining_links(groups, lists, labels, 75)))

    known = classes.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    firsts = known.groupBy("label").agg(F.min("first").alias("first"))
    known = known.drop("first").join(firsts, "label")
    if count_links:
        known = known.join(_link_counts(lists, labels, classes), "id", "left")
    else:
        known = known.withColumn("links", F.lit(None).cast("long"))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return sets.join(known.drop("judged"), ["n", "print_a", "print_b"], "left").select(
        "row", "doc_id", "n", F.coalesce("first", place).alias("first"), n_links.alias("n_links"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every document.

    `component_id` is the smallest id in the component, `n_links` the number of other documents that
    this one links with.
    """
    return _grouped(with_row_keys(docs.select("doc_id", "text")), True).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every component, that with the smallest id; all columns stay."""
    keyed = with_row_keys(docs)
    kept = _grouped(keyed, False).where(F.col("row") == F.col("first.row")).select("row")
    return keyed.join(kept, "row", "left_semi").select(
        *(F.col(c) if c in ("doc_id", "text") else F.col("doc")[c].alias(c) for c in docs.columns))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return similar_documents(documents(spark, data_dir))
