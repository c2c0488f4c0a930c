"""Visits of both message streams, grouped as records arrive.

A visit is a run of one user's records in which each comes less than GAP after the one before. What a
batch knows of its visits is one row for each: first and last time, and counts. Such rows merge like
records do, so each batch adds its own rows, and readers merge those that touch: a late record extends
a visit or joins two, whatever the order of arrival, and none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.plans import silver
from cartwheel.session import use_utc
from cartwheel.sources import tables
from cartwheel.sources.deltas import DeltaTable
from cartwheel.sources.store import TableStore
from cartwheel.streaming.ingest import DEFAULT_MAX_FILES, STREAM_RECORD_SCHEMA, read_landing

GAP_SECONDS = 30 * 60
VISITS_TABLE = "stream_visits"
VISITS_SCHEMA = ("user_id string, visit_start timestamp, visit_end timestamp, records bigint, cart_adds bigint, "
                 "checkouts bigint, in_app boolean")


def single_records(events: DataFrame) -> DataFrame:
    """Parsed stream events with a column ``in_app``, each one as a visit of its own."""
    return events.select(
        "user_id", F.col("kinesis_timestamp").alias("visit_start"), F.col("kinesis_timestamp").alias("visit_end"),
        F.lit(1).cast("bigint").alias("records"), (F.col("action") == "add_to_cart").cast("bigint").alias("cart_adds"),
        (F.col("action") == "checkout").cast("bigint").alias("checkouts"), "in_app")


def _joined(visits: DataFrame, *keys) -> DataFrame:
    return visits.groupBy("user_id", *keys).agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        *(F.sum(c).alias(c) for c in ("records", "cart_adds", "checkouts")), F.max("in_app").alias("in_app"))


def merge_visits(parts: DataFrame) -> DataFrame:
    """Whole visits from parts of them.

    Parts that start in the same half hour belong together, so they are summed up before a shuffle and a
    busy user has few rows left. These are then put in order and cut where a gap lies between them.
    """
    slots = _joined(parts, F.floor(F.unix_micros("visit_start") / (GAP_SECONDS * 1_000_000)).alias("slot"))
    before = Window.partitionBy("user_id").orderBy("visit_start")
    reached = F.max("visit_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("visit_start") - F.unix_micros(reached) >= GAP_SECONDS * 1_000_000
    begun = slots.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    visits = begun.withColumn("visit", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return _joined(visits, "visit").drop("visit")


def visits_table(store: TableStore) -> DeltaTable:
    return DeltaTable(store, VISITS_TABLE, VISITS_SCHEMA, merge_visits)


def visit_stream(spark: SparkSession, records: str, app_records: str, store: TableStore,
                 max_files: int | None = DEFAULT_MAX_FILES, every: str | None = None):
    """Start grouping the records of both streams, in batches ``every`` interval or until all are read."""
    sources = [read_landing(spark, path, "parquet", STREAM_RECORD_SCHEMA, max_files).withColumn("in_app", F.lit(in_app))
               for path, in_app in ((records, False), (app_records, True))]

    def add(batch: DataFrame, batch_id: int) -> None:
        parts = [single_records(silver.stream_events(batch.filter(chosen)).withColumn("in_app", F.lit(in_app)))
                 for chosen, in_app in (("NOT in_app", False), ("in_app", True))]
        visits_table(store).add(merge_visits(parts[0].unionByName(parts[1])), batch_id)

    writer = sources[0].unionByName(sources[1]).writeStream.foreachBatch(add).option(
        "checkpointLocation", store.checkpoint(VISITS_TABLE))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def stream_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits over all records that both streams hold."""
    use_utc(spark)
    store = TableStore.for_run(spark)
    query = visit_stream(spark, *(tables.table_path(data_dir, t) for t in (tables.STREAM_RECORDS, tables.APP_STREAM_RECORDS)), store)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return visits_table(store).read()
