"""Sharding by fixed virtual slots: records hash into slots, a stored map sends slots to shards.

A record's slot never changes, so moving data between shards means editing the small slot map.
Every edit is a new version of the map; old versions stay readable.

- Null text has no bytes, an empty table gives an empty result, repeated rows are separate records.
- Only `doc_id` and `text` are read; other columns may have any name.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.llm.corpus import documents, written
from cartwheel.sources.store import list_dir, new_run_id, shared_root

SLOTS = 16_384
SLOT_MAP_SCHEMA = "virtual_slot int, shard int, bytes long"


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (bytes of the text plus one), text_crc32 and virtual slot of every record.

    The slot hashes the whole record, so records that share an id, or have none, still spread.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_bytes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """(bytes, rows) of each slot in use; there are never more entries than slots."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    return {slot: (size, rows) for slot, size, rows in totals.collect()}


def balanced_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard: each slot, largest first, goes to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return placed


def rebalanced_map(
    current: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01
) -> dict[int, int]:
    """An edit of `current` that moves only slots that must move.

    Slots of shards that no longer exist and slots without a shard are placed first; then shards
    above the mean by more than `tolerance` give slots to the emptiest shard while that helps.
    """
    placed = {slot: current[slot] for slot in sizes if current.get(slot, shards) < shards}
    loads = [0] * shards
    members: list[list[int]] = [[] for _ in range(shards)]
    for slot in sorted(placed, key=lambda s: (sizes[s], s)):
        loads[placed[slot]] += sizes[slot]
        members[placed[slot]].append(slot)

    def put(slot: int, shard: int) -> None:
        placed[slot] = shard
        loads[shard] += sizes[slot]

    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        put(slot, loads.index(min(loads)))
    mean = sum(loads) / shards
    for shard in range(shards):
        while members[shard] and loads[shard] > mean * (1 + tolerance):
            slot, target = members[shard].pop(), loads.index(min(loads))
            if loads[target] + sizes[slot] < loads[shard]:
                loads[shard] -= sizes[slot]
                put(slot, target)
    return placed


def save_map(spark: SparkSession, folder: str, placed: dict[int, int], sizes: dict[int, int]) -> int:
    """Write the next version of the slot map into `folder`; returns its number, from 1."""
    version = max([0, *_versions(spark, folder)]) + 1
    rows = [(slot, placed[slot], sizes[slot]) for slot in sorted(placed)]
    spark.createDataFrame(rows, SLOT_MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")
    return version


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A version of the slot map, the newest by default."""
    version = version or max(_versions(spark, folder))
    return spark.read.schema(SLOT_MAP_SCHEMA).parquet(f"{folder}/version={version}")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in list_dir(spark, folder) if name.startswith("version=")]


def place_records(records: DataFrame, slot_map: DataFrame, rows: dict[int, int]) -> DataFrame:
    """Add each record's shard and its place in the shard, gapless from 0.

    Places are numbered within virtual slots, which are small, and moved by the number of records
    in the shard's earlier slots. The joined map has one row per slot.
    """
    spark = records.sparkSession
    counts = spark.createDataFrame(sorted(rows.items()), "virtual_slot int, n long")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = slot_map.join(F.broadcast(counts), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (
        records.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(bases), "virtual_slot")
        .withColumn("slot", F.col("base") + F.col("place"))
        .drop("base", "place")
    )


def shard_documents(docs: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """Put documents into `shards` shards of nearly equal bytes, and save the slot map used.

    A map already in `map_folder` is edited; otherwise version 1 is made.
    """
    spark = docs.sparkSession
    records = written(sized_records(docs, slots), "sized-records")
    totals = slot_bytes(records)
    sizes = {slot: size for slot, (size, _) in totals.items()}
    if _versions(spark, map_folder):
        current = {row.virtual_slot: row.shard for row in load_map(spark, map_folder).collect()}
        placed = rebalanced_map(current, sizes, shards)
    else:
        placed = balanced_map(sizes, shards)
    version = save_map(spark, map_folder, placed, sizes)
    return place_records(
        records, load_map(spark, map_folder, version), {slot: n for slot, (_, n) in totals.items()})


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over all documents, with each record's place."""
    folder = f"{shared_root(spark)}/slot-map-{new_run_id()}"
    placed = shard_documents(documents(spark, data_dir), 16, folder)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")
