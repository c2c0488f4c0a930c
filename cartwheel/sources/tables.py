"""Batch readers for the shop's landing tables.

Each landing table is a Parquet dataset in a data folder:

- ``order_changes``  change log of the orders database, one row per change
- ``web_events``     click-stream events as delivered by the JSON collectors
- ``crm_exports``    weekly CRM customer exports, every field as text
- ``stream_records`` message-stream records with a binary JSON payload
- ``app_stream_records`` the same from the mobile and web app, naming visit and device
- ``event_files_early``, ``event_files_late`` event files of two client generations

Readers select only the columns a job needs, so column pruning reaches the
Parquet scan, and filters written downstream are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_CHANGES = "order_changes"
WEB_EVENTS = "web_events"
CRM_EXPORTS = "crm_exports"
STREAM_RECORDS = "stream_records"
APP_STREAM_RECORDS = "app_stream_records"
EVENT_FILES_EARLY = "event_files_early"
EVENT_FILES_LATE = "event_files_late"

LANDING_TABLES = (ORDER_CHANGES, WEB_EVENTS, CRM_EXPORTS, STREAM_RECORDS, APP_STREAM_RECORDS,
                  EVENT_FILES_EARLY, EVENT_FILES_LATE)


def table_path(data_dir: str, name: str) -> str:
    """Path of a landing table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one landing table."""
    return spark.read.parquet(table_path(data_dir, name))


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_CHANGES)


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEB_EVENTS)


def crm_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRM_EXPORTS)


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STREAM_RECORDS)


def app_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APP_STREAM_RECORDS)
