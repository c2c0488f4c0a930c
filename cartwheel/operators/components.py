"""Connected components of a graph given as a table of links.

Stars are built by turns: every node links its larger neighbours to the smallest node it knows, then
its smaller ones, until nothing changes. Long chains halve in each turn, so their number grows with
the logarithm of the longest chain. A node with very many links is reduced to its smallest neighbour
before a shuffle, and no task holds all links of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.sources.store import written


def components(links: DataFrame) -> DataFrame:
    """(id, label) for every value in the links' columns `a` and `b`: the smallest value reachable from it.

    Links hold in both directions; repeated ones and links of a value with itself change nothing. Rows
    with a null are left out, and so are values that no link names.
    """
    named = links.select("a", "b").where("a is not null and b is not null")
    alone = named.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("label"))
    stars = written(named.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("label")).distinct(), "component-links")
    known = None
    while True:
        both = stars.unionByName(stars.select(F.col("label").alias("id"), F.col("id").alias("label")))
        lowest = both.groupBy("id").agg(F.min("label").alias("low"))
        larger = written(
            stars.select(F.col("label").alias("id"), F.col("id").alias("larger")).join(lowest, "id")
            .select(F.col("larger").alias("id"), F.least("id", "low").alias("label")).distinct(), "component-links")
        lowest = larger.groupBy("id").agg(F.min("label").alias("low"))
        smaller = larger.join(lowest, "id").where("label <> low").select(F.col("label").alias("id"), F.col("low").alias("label"))
        stars = written(
            smaller.unionByName(lowest.withColumnRenamed("low", "label")).distinct(), "component-links")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "label"))).first()
        if state == known:
            break
        known = state
    return stars.unionByName(stars.select(F.col("label").alias("id"), "label")).unionByName(alone).groupBy("id").agg(
        F.min("label").alias("label"))
