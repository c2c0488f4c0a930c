"""Erasing customers from all raw tables.

Every table is written anew without the customers' rows, and all tables are published together by a
marker written last: a run that fails changes nothing for readers. Orders stay, so revenue does, but no
longer say whose they were. Requests are kept, and each run erases everyone who ever asked, so rows that
landed again or late go as well.

Ids are compared without outer spaces and in upper case. Rows of the message streams go when either the
record's key or its payload names the customer.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from cartwheel.functions.parsing import utf8_text
from cartwheel.plans.silver import parse_payload
from cartwheel.session import use_utc
from cartwheel.sources import tables
from cartwheel.sources.store import TableStore, list_dir, new_run_id, path_exists, write_text

ERASED_TABLES = "erased"
REQUESTS = "erasure_requests"
PUBLISHED = "_published"
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_removed bigint, rows_anonymised bigint, rows_after bigint"


def plain_id(customer: Column | str) -> Column:
    """A customer id as it is compared: without outer spaces, in upper case."""
    return F.upper(F.trim(F.col(customer) if isinstance(customer, str) else customer))


def named_customers(table: str) -> list[Column]:
    """The columns of a raw table that name customers; payloads are read from ``__user``."""
    if table in (tables.STREAM_RECORDS, tables.APP_STREAM_RECORDS):
        return [plain_id("partition_key"), plain_id("__user")]
    return [plain_id("customer_id")]


def marked(table: str, rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows with ``__erase``, true where they name a customer in ``requests`` (``customer_id``, distinct)."""
    columns = rows.columns
    if "data" in columns:
        payload = parse_payload(rows.select("*", utf8_text("data").alias("__text")), "__text")
        rows = payload.select(*columns, F.col("user_id").alias("__user"))
    hits = []
    for k, key in enumerate(named_customers(table)):
        asked = requests.select(F.col("customer_id").alias(f"__asked_{k}"))
        rows = rows.join(asked, key == F.col(f"__asked_{k}"), "left")
        hits.append(F.col(f"__asked_{k}").isNotNull())
    found = hits[0] if len(hits) == 1 else hits[0] | hits[1]
    return rows.select(*columns, found.alias("__erase"))


class CustomerErasure:
    """Erased versions of raw tables, and the requests that led to them."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store

    def latest(self) -> str | None:
        """The folder of the newest complete run."""
        base = self.store.path(ERASED_TABLES)
        runs = [n for n in list_dir(self.spark, base) if path_exists(self.spark, f"{base}/{n}/{PUBLISHED}")]
        return f"{base}/{max(runs)}" if runs else None

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest()}/{table}")

    def run(self, raw: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
        """Erase everyone in ``requests`` (``customer_id``) and in earlier ones from the raw tables.

        Returns what was removed from each table, or anonymised in it.
        """
        asked = requests.select(plain_id("customer_id").alias("customer_id")).filter("customer_id is not null").distinct()
        self.store.append(asked, REQUESTS)
        asked = self.spark.read.parquet(self.store.path(REQUESTS)).distinct()
        folder, report = f"{self.store.path(ERASED_TABLES)}/{new_run_id()}", []
        for table, rows in raw.items():
            keeps_rows = table == tables.ORDER_CHANGES
            counts = Observation(f"erasure_{table}_{new_run_id()}")
            seen = marked(table, rows, asked).observe(
                counts, F.count("*").alias("rows"), F.count_if("__erase").alias("hits"))
            if keeps_rows:
                seen = seen.withColumn("customer_id", F.when(~F.col("__erase"), F.col("customer_id")))
            else:
                seen = seen.filter(~F.col("__erase"))
            seen.select(rows.columns).write.parquet(f"{folder}/{table}")
            before, hits = counts.get["rows"], counts.get["hits"]
            removed = 0 if keeps_rows else hits
            report.append((table, before, removed, hits - removed, before - removed))
        write_text(self.spark, f"{folder}/{PUBLISHED}", json.dumps(report))
        return self.spark.createDataFrame(report, REPORT_SCHEMA)


def stand_in_requests(crm: DataFrame) -> DataFrame:
    """A sixteenth of all CRM customers, chosen by a hash of the id, in place of real requests."""
    return crm.select(plain_id("customer_id").alias("customer_id")).filter(F.md5("customer_id").startswith("0")).distinct()


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the stand-in requests from all raw tables and report what was removed."""
    use_utc(spark)
    raw = {name: tables.read_table(spark, data_dir, name) for name in tables.LANDING_TABLES}
    return CustomerErasure(spark, TableStore.for_run(spark)).run(raw, stand_in_requests(raw[tables.CRM_EXPORTS]))
