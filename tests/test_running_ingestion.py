"""Ingestion that runs until it is stopped gives the table and totals of a run over all files."""

import time

import pytest

from cartwheel.sources import tables
from cartwheel.sources.store import TableStore
from cartwheel.streaming import ingest


def wait_for(running, rows):
    for _ in range(600):
        if running.result.input_rows >= rows or not running.query.isActive:
            return
        time.sleep(0.1)


@pytest.mark.parametrize("read, table", [
    (ingest.ingest_order_changes, tables.ORDER_CHANGES), (ingest.ingest_web_events, tables.WEB_EVENTS),
    (ingest.ingest_crm_exports, tables.CRM_EXPORTS), (ingest.ingest_stream_records, tables.STREAM_RECORDS)])
def test_running_ingestion_takes_files_as_they_land(spark, odd_dir, scratch, read, table):
    rows, landing, live = spark.read.parquet(tables.table_path(odd_dir, table)), f"{scratch}/landing/*", TableStore(spark, f"{scratch}/live")
    # The table's rows land in two deliveries made up for the test.
    first, later = rows.repartition(2).randomSplit([0.5, 0.5], 1)
    first.write.parquet(f"{scratch}/landing/first")
    running = read(spark, landing, live, every="1 second")
    wait_for(running, 1)
    assert running.query.isActive and running.result.input_rows > 0
    later.write.parquet(f"{scratch}/landing/later")
    n = spark.read.parquet(landing).count()
    wait_for(running, n)
    result = running.stop()
    assert not running.query.isActive

    whole = read(spark, landing, TableStore(spark, f"{scratch}/whole"))
    assert (result.input_rows, result.dropped) == (whole.input_rows, whole.dropped) and whole.input_rows == n
    assert sum(result.dropped.values()) > 0 or table == tables.STREAM_RECORDS
    columns = [c for c in spark.read.parquet(whole.path).columns if not c.startswith(("ingest_", "landed_at", "exported_at"))
               and c not in ("source_file", "landing_file", "export_file")]
    written, wanted = (spark.read.parquet(r.path).select(columns) for r in (result, whole))
    assert written.exceptAll(wanted).isEmpty() and wanted.exceptAll(written).isEmpty()
    assert read(spark, landing, live).input_rows == 0


def test_a_failed_stream_raises_its_error_when_stopped(spark, scratch):
    spark.createDataFrame([("o1",)], "order_id string").write.parquet(f"{scratch}/landing/first")
    spark.createDataFrame([(1,)], "order_id int").write.parquet(f"{scratch}/landing/broken")
    running = ingest.ingest_order_changes(spark, f"{scratch}/landing/*", TableStore(spark, f"{scratch}/s"), every="1 second")
    for _ in range(300):
        if not running.query.isActive:
            break
        time.sleep(0.1)
    with pytest.raises(Exception, match="order_id|FAILED_READ_FILE"):
        running.stop()


def test_csv_exports_are_read_by_runs_that_end(spark, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as file:
        file.write("email,customer_id\na@example.com,c1\n")
    with pytest.raises(ValueError, match="interval"):
        ingest.ingest_crm_exports(spark, scratch, TableStore(spark, f"{scratch}/s"), fmt="csv", every="1 second")
