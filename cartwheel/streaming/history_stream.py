"""Incremental type 2 order history, maintained as change files arrive.

The table holds the timeline of every order: its resolved changes, deletes included, with the time
each one holds for. A micro-batch takes the timelines of the orders it touches, adds its changes and
writes those orders anew, and nothing else; readers take each order from the newest batch that has it.
A late change therefore splits or closes the versions it concerns, whatever the order of arrival, and a
replayed batch changes nothing. Rows lie in buckets of orders, so a batch reads only the buckets it needs.

The result after any batch equals the batch history of all changes received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.operators import history as H
from cartwheel.plans import silver
from cartwheel.sources.deltas import BATCH, DeltaTable
from cartwheel.sources.store import TableStore
from cartwheel.streaming.ingest import DEFAULT_MAX_FILES, ORDER_LANDING_SCHEMA, stream_location

HISTORY_TABLE = "order_history_incremental"
DEFAULT_BUCKETS = 64
HISTORY_COLUMNS = list(H.ORDER_COLUMNS) + [H.START, H.END]
TIMELINE_SCHEMA = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in silver.ORDER_CHANGE_SCHEMA.fields]
    + [f"{H.START} timestamp", f"{H.END} timestamp", "bucket int"])


def newest_per_order(rows: DataFrame) -> DataFrame:
    """Of every order, the rows of the newest batch that has it."""
    newest = F.max(BATCH).over(Window.partitionBy(H.ORDER_KEY))
    return rows.withColumn("__newest", newest).filter(F.col(BATCH) == F.col("__newest")).drop("__newest", BATCH)


def timelines(store: TableStore) -> DeltaTable:
    return DeltaTable(store, HISTORY_TABLE, TIMELINE_SCHEMA, newest_per_order, ("bucket",), merged_batches=True)


def read_history(spark: SparkSession, store: TableStore) -> DataFrame:
    """The current incremental history."""
    return timelines(store).read().filter(F.col("operation") != H.DELETE).select(*HISTORY_COLUMNS)


def apply_changes(spark: SparkSession, store: TableStore, batch: DataFrame, batch_id: int,
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the timelines of all orders that a micro-batch of raw changes touches."""
    table = timelines(store)
    changes = H.resolve_changes(H.valid_changes(silver.order_changes(batch))).persist()
    try:
        bucket = F.pmod(F.xxhash64(H.ORDER_KEY), F.lit(buckets)).cast("int")
        touched = [row.bucket for row in changes.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        rows = table.rows().filter(F.col("bucket").isin(touched))
        known = newest_per_order(rows.join(changes.select(H.ORDER_KEY).distinct(), H.ORDER_KEY, "left_semi"))
        resolved = H.resolve_changes(known.select(changes.columns).unionByName(changes))
        table.add(H.timeline(resolved).withColumn("bucket", bucket), batch_id)
    finally:
        changes.unpersist()


def order_history_stream(spark: SparkSession, landing: str, store: TableStore,
                         fmt: str = "parquet", max_files: int | None = DEFAULT_MAX_FILES,
                         buckets: int = DEFAULT_BUCKETS, schema=None) -> DataFrame:
    """Run the incremental history over every change file available, then return it."""
    reader = spark.readStream.format(fmt).schema(schema or ORDER_LANDING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    stream = reader.load(stream_location(spark, landing))

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, store, batch, batch_id, buckets)

    q = stream.writeStream.foreachBatch(fold) \
        .option("checkpointLocation", store.checkpoint(HISTORY_TABLE)) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_history(spark, store)
