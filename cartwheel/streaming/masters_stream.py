"""The customer master, updated in place as CRM export files arrive.

Each micro-batch holds export files in arrival order (one file per batch by
default). It writes the newest row of every customer that it has, and readers
merge these rows: a newer export replaces a customer's row and an older one
never does. So an export costs what it brings, not what the master holds.
Merging is idempotent, so a replayed batch or a re-delivered export leaves the
master as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cartwheel.plans import masters, silver
from cartwheel.sources.deltas import DeltaTable
from cartwheel.sources.store import TableStore
from cartwheel.streaming.ingest import read_csv_landing, read_landing

MASTER_TABLE = "customer_master"
EXPORT_SCHEMA = StructType([StructField(c, StringType()) for c in silver.CUSTOMER_FIELDS]
                           + [StructField("export_file", StringType()),
                              StructField("exported_at", TimestampType())])
MASTER_SCHEMA = ", ".join([*(f"{c} string" for c in silver.CUSTOMER_FIELDS), "last_export_at timestamp", "export_file string"])


def master_table(store: TableStore) -> DeltaTable:
    return DeltaTable(store, MASTER_TABLE, MASTER_SCHEMA, lambda rows: masters.merge_exports(None, rows))


def customer_master_stream(spark: SparkSession, landing: str, store: TableStore, fmt: str = "parquet",
                           files_per_batch: int = 1) -> DataFrame:
    """Apply every available export to the master, one batch at a time; return the master."""
    if fmt == "csv":
        exports = read_csv_landing(spark, landing, EXPORT_SCHEMA.fieldNames(), files_per_batch).withColumn(
            "exported_at", F.col("exported_at").try_cast("timestamp"))
    else:
        exports = read_landing(spark, landing, fmt, EXPORT_SCHEMA, files_per_batch)

    master = master_table(store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        master.add(masters.merge_exports(None, masters.export_rows(batch)), batch_id)

    q = exports.writeStream.foreachBatch(merge) \
        .option("checkpointLocation", store.checkpoint(MASTER_TABLE)) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return master.read().select(*masters.MASTER_COLUMNS)
