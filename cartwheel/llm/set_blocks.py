"""Exact comparison of all sets of a group in blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Sets, and runs in them, that one block of a group holds on average at most.
BLOCK_SETS, BLOCK_RUNS = 512, 1 << 20


def in_block_pairs(members: DataFrame) -> DataFrame:
    """The members of all groups, dealt out so that any two of a group meet.

    `members` has a group `label`, an `id` and `runs`. The sets of a group are dealt to blocks, and every
    pair of blocks (`low`, `high`) gets the rows of both, with the `block` that each row belongs to.
    """
    blocks = members.groupBy("label").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.size("runs")) / BLOCK_RUNS)).cast("int").alias("blocks"))
    return (
        members.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def linked_sets(n: np.ndarray, runs: pa.ListArray, percent: int) -> np.ndarray:
    """Which pairs of sets have at least `percent` of their union in common, as a matrix of flags.

    `runs` lists all runs that a set of n shares with others. Sets are compared by their differences
    from the first one: what two sets share follows from what each shares with it and from the
    differences that they have in common.
    """
    owner = np.repeat(np.arange(len(n)), np.asarray(runs.value_lengths()))
    _, run = np.unique(np.asarray(runs.flatten()), return_inverse=True)
    sizes = np.bincount(owner, minlength=len(n))
    lead = np.zeros(run.max(initial=-1) + 1, bool)
    lead[run[owner == 0]] = True

    # A difference is a run of the leading set that a set lacks, or one that it has besides.
    shared = np.bincount(owner[lead[run]], minlength=len(n))
    lacking = lead.sum() - shared
    has = np.bincount(run, minlength=len(lead))
    differs = np.where(lead, len(n) - has, has)
    by_run = np.argsort(run, kind="stable")
    first = np.concatenate([[0], np.cumsum(has)])
    common = np.zeros((len(n), len(n)), np.float32)
    np.fill_diagonal(common, lacking + sizes - shared)
    several = np.flatnonzero(differs > 1)  # a difference of one set is common to no two
    for at in range(0, len(several), 4096):
        chosen = several[at : at + 4096]
        table = np.zeros((len(n), len(chosen)), np.float32)
        table[:, lead[chosen]] = 1
        for column, k in enumerate(chosen.tolist()):
            table[owner[by_run[first[k] : first[k + 1]]], column] = not lead[k]
        product = table @ table.T
        np.fill_diagonal(product, 0)
        common += product
    both = lead.sum() - lacking[:, None] - lacking[None, :] + common.astype(np.int64)
    linked = 100 * both >= percent * (n[:, None] + n[None, :] - both)
    np.fill_diagonal(linked, False)
    return linked


def joining_links(groups: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one group that lie in different components so far.

    `groups` and `components` have an `id` and its `label`; a set without a component is one itself. `sets`
    has the `id`, `n` and `runs` of each. All sets of a group are compared in full, but only one link for
    any two components of a pair of blocks becomes a row.
    """

    def run(sets: pa.Table) -> pa.Table:
        ids, component = np.asarray(sets.column("id")), np.asarray(sets.column("component"))
        linked = linked_sets(np.asarray(sets.column("n")), sets.column("runs").combine_chunks(), percent)
        a, b = np.nonzero(np.triu(linked))
        a, b = a[component[a] != component[b]], b[component[a] != component[b]]
        ends = np.sort(np.column_stack([component[a], component[b]]), 1)
        _, chosen = np.unique(ends, axis=0, return_index=True)
        return pa.table({"a": ids[a[chosen]], "b": ids[b[chosen]]})

    known = components.select("id", F.col("label").alias("component"))
    members = groups.join(sets.select("id", "n", "runs"), "id").join(known, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    return in_block_pairs(members).groupBy("label", "low", "high").applyInArrow(run, "a long, b long")
