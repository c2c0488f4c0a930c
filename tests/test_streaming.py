"""Streaming jobs: batching and restarts do not change results; streams equal batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import silver
from cartwheel.sources.store import TableStore
from cartwheel.streaming import ingest

EVENT_SCHEMA = ("event_id string, event_type string, customer_id string, session_id string, "
                "event_timestamp string, event_value double, session_duration_seconds string, "
                "page_url string, user_agent string, device string, landing_file string, landed_at timestamp")
T0 = dt.datetime(2024, 3, 1, 12)


def ev(eid, etype, file_no, value=1.0, ts="2024-03-01T10:00:00.000Z"):
    return (eid, etype, "C1", "s1", ts, value, "12.7", "/p", "ua", None, f"f{file_no:03d}",
            T0 + dt.timedelta(minutes=file_no))


EVENTS = [ev("e1", "view", 0), ev("e1", "view", 0), ev("e2", "signup", 1), ev("e2", "view", 2),
          ev("e3", "click", 2, -5.0), ev("e3", "purchase", 3), ev(None, "view", 1),
          ev("e4", "click", 3, None, ts=None), ev("e5", "search", 4, None, ts="N/A"),
          ev("e6", "error", 5), ev("e6", "view", 1)]


def land(spark, rows, folder, schema=EVENT_SCHEMA):
    by_file = {}
    for r in rows:
        by_file.setdefault(r[-2], []).append(r)
    for name in sorted(by_file):
        spark.createDataFrame(by_file[name], schema).coalesce(1).write.parquet(f"{folder}/{name}")
    return f"{folder}/*"


def raw_rows(spark, store):
    return sorted(tuple(r) for r in spark.read.parquet(store.path("raw_events"))
                  .select(*silver.EVENT_FIELDS, "source_file").collect())


def test_ingest_any_batching_and_restart(spark, scratch):
    landing = land(spark, EVENTS, f"{scratch}/landing")
    one = TableStore(spark, f"{scratch}/one")
    r1 = ingest.ingest_web_events(spark, landing, one, max_files=1000)
    many = TableStore(spark, f"{scratch}/many")
    r2 = ingest.ingest_web_events(spark, landing, many, max_files=1)
    assert raw_rows(spark, one) == raw_rows(spark, many)
    assert len(raw_rows(spark, one)) == len(EVENTS) - 2
    assert r1.input_rows == r2.input_rows == len(EVENTS)
    assert r1.dropped == r2.dropped == {"valid_event_id": 1, "valid_timestamp": 1}
    again = ingest.ingest_web_events(spark, landing, many, max_files=1)
    assert again.input_rows == 0 and raw_rows(spark, many) == raw_rows(spark, one)


def test_protected_raw_table_refuses_reset(spark, scratch):
    landing = land(spark, EVENTS, f"{scratch}/landing")
    store = TableStore(spark, f"{scratch}/store")
    ingest.ingest_web_events(spark, landing, store)
    moved = TableStore(spark, store.root)
    moved.checkpoint = lambda name: f"{scratch}/elsewhere/{name}"
    with pytest.raises(ingest.ResetRefused):
        ingest.ingest_web_events(spark, landing, moved)


def test_missing_stream_name_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        ingest.ingest_stream_records(spark, "", TableStore(spark, f"{scratch}/s"))


def clean_rows(df):
    return sorted((r.event_id, r.event_type, r.event_value, r.session_duration_seconds, r.event_date)
                  for r in df.collect())


STREAM_SCHEMA = "partition_key string, sequence_number string, arrival_ts timestamp, data binary, shard_id string"


def test_crm_csv_exports_with_header(spark, scratch):
    folder = f"{scratch}/crm"
    # Made-up customer records for the test.
    spark.createDataFrame(
        [("C1", "a@example.com", "2015550123", "000-00-0001", "1990-01-01", "France", "2024-01-02", "37", "10.5"),
         ("C2", "bad-email", None, None, None, None, None, None, None),
         (None, "c@example.com", None, None, None, None, None, None, None)],
        "customer_id string, email string, phone string, ssn string, date_of_birth string, country string, "
        "signup_date string, age string, lifetime_value string").coalesce(1) \
        .write.option("header", "true").csv(f"{folder}/export1")
    store = TableStore(spark, f"{scratch}/store")
    r = ingest.ingest_crm_exports(spark, f"{folder}/*", store, fmt="csv")
    rows = spark.read.parquet(store.path("raw_customers")).collect()
    assert [x.customer_id for x in rows] == ["C1"] and r.input_rows == 3
    assert rows[0].source_file.endswith(".csv")


def test_clean_customers_drop_personal_data_and_record_warnings(spark, data_dir, scratch):
    store = TableStore(spark, f"{scratch}/store")
    out = silver.clean_customers_job(spark, data_dir, store)
    assert not set(silver.PERSONAL_FIELDS) & set(out.columns)
    assert out.filter(F.col("email_masked").isNotNull() & ~F.col("email_masked").contains("***")).count() == 0
    warnings = {r.metric: r.value for r in spark.read.parquet(store.path("clean_customers_warnings")).collect()}
    assert warnings["valid_country"] == out.filter(F.col("country").isNull()).count()
    assert out.count() == out.select("customer_id").distinct().count()


@pytest.mark.parametrize("fmt", ["json", "parquet"])
@pytest.mark.parametrize("runs", [1, 2])
def test_fields_that_start_in_later_files_are_kept(spark, scratch, fmt, runs):
    store = TableStore(spark, f"{scratch}/store")
    early = spark.createDataFrame([ev("e1", "view", 1, 3.0)], EVENT_SCHEMA).drop("device")
    late = spark.createDataFrame([ev("e2", "purchase", 2, 4.5)], EVENT_SCHEMA).withColumn("device", F.lit("tv"))
    early.coalesce(1).write.format(fmt).save(f"{scratch}/landing/f1")
    if runs == 2:
        ingest.ingest_web_events(spark, f"{scratch}/landing/*", store, fmt=fmt)
    late.coalesce(1).write.format(fmt).save(f"{scratch}/landing/f2")
    ingest.ingest_web_events(spark, f"{scratch}/landing/*", store, fmt=fmt)
    rows = spark.read.parquet(store.path("raw_events")).orderBy("event_id").collect()
    assert [(r.event_id, r.event_value, r.device) for r in rows] == [("e1", 3.0, None), ("e2", 4.5, "tv")]


def test_drop_counts_cover_more_batches_than_a_query_remembers(spark, scratch):
    spark.range(0, 110, 1, 110).select(
        F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("event_id"),
        F.lit("2024-03-01 10:00:00").alias("event_timestamp")).write.parquet(f"{scratch}/landing")
    result = ingest.ingest_web_events(
        spark, f"{scratch}/landing", TableStore(spark, f"{scratch}/store"), max_files=1)
    assert (result.batches, result.input_rows, result.dropped["valid_event_id"]) == (110, 110, 55)


def test_csv_text_is_kept_as_delivered(spark, scratch):
    # Made-up customer record for the test.
    record = ("C7", "g@example.com", "0015550123", "000-00-0007", "1990-01-01", "France", "2024-01-02", "037", "10.50")
    spark.createDataFrame([record], silver.CUSTOMER_FIELDS).coalesce(1) \
        .write.option("header", "true").csv(f"{scratch}/crm/export1")
    store = TableStore(spark, f"{scratch}/store")
    ingest.ingest_crm_exports(spark, f"{scratch}/crm/*", store, fmt="csv")
    assert tuple(spark.read.parquet(store.path("raw_customers")).select(*silver.CUSTOMER_FIELDS).first()) == record


@pytest.mark.parametrize("runs", [1, 2])
def test_csv_columns_are_found_by_their_names(spark, tmp_path, runs):
    # Made-up customer records for the test.
    files = {
        "a": "customer_id,email,phone,ssn,country\nC1,a@x.org,1,0-1,France\n",
        "b": "country,extra,email,customer_id,ssn\nSpain,9,b@x.org,C2,0-2\n\"Le, Havre\",9,c@x.org,C3,\n",
        "c": "email,customer_id\nd@x.org,C4\n",
    }
    landing = tmp_path / "crm exports"
    landing.mkdir()
    store = TableStore(spark, f"{tmp_path}/store")
    for k, (name, text) in enumerate(files.items()):
        (landing / f"{name}.csv").write_text(text)
        if runs == 2 and k == 0:
            ingest.ingest_crm_exports(spark, str(landing), store, fmt="csv")
    ingest.ingest_crm_exports(spark, str(landing), store, fmt="csv")
    rows = spark.read.parquet(store.path("raw_customers")).select("customer_id", "email", "phone", "ssn", "country").collect()
    assert sorted(map(tuple, rows)) == [
        ("C1", "a@x.org", "1", "0-1", "France"), ("C2", "b@x.org", None, "0-2", "Spain"),
        ("C3", "c@x.org", None, None, "Le, Havre"), ("C4", "d@x.org", None, None, None)]
