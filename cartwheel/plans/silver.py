"""Silver tables: typed, validated and deduplicated views of the landing data.

Every function here is a plain ``DataFrame -> DataFrame`` transform, so the
same code serves batch jobs, streaming jobs (through ``DataFrame.transform``)
and tests. The ``*_job`` functions take a session and a landing folder, write
their tables to a ``TableStore`` and return the written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import (BinaryType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType)

from cartwheel.functions.calendar import calendar_parts
from cartwheel.functions.parsing import (event_time, iso_date, plain_double, truncated_int,
                                         utf8_text)
from cartwheel.functions.privacy import is_email, mask_email, mask_phone
from cartwheel.operators import history as H
from cartwheel.operators.dedupe import first_per_key, latest_per_key
from cartwheel.operators.quality import WARN, Rule, apply_rules, expect_or_drop
from cartwheel.session import use_utc
from cartwheel.sources import tables
from cartwheel.sources.store import TableStore, new_run_id

log = logging.getLogger(__name__)

# --------------------------------------------------------------------------
# Rules
# --------------------------------------------------------------------------

# Event types the clean events table accepts, exactly as written.
EVENT_TYPES = ("click", "view", "purchase", "search", "error")

RAW_EVENT_RULES = [
    Rule("valid_event_id", "event_id IS NOT NULL"),
    Rule("valid_timestamp", "event_timestamp IS NOT NULL"),
]
RAW_STREAM_RULES = [Rule("valid_payload", "data IS NOT NULL")]
RAW_CUSTOMER_RULES = [
    Rule("valid_customer_id", "customer_id IS NOT NULL"),
    Rule("valid_email_format", lambda: is_email("email")),
]
CLEAN_EVENT_RULES = [
    Rule("positive_value", "event_value >= 0", WARN),
    Rule("valid_event_type", lambda: F.col("event_type").isin(*EVENT_TYPES)),
]
CLEAN_CUSTOMER_RULES = [
    Rule("valid_customer_id", "customer_id IS NOT NULL"),
    Rule("valid_country", "country IS NOT NULL", WARN),
]
CLEAN_STREAM_RULES = [
    Rule("valid_payload", "user_id IS NOT NULL AND action IS NOT NULL"),
]

# --------------------------------------------------------------------------
# Schemas
# --------------------------------------------------------------------------

ORDER_CHANGE_SCHEMA = StructType([
    StructField("operation", StringType()),
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("product_id", StringType()),
    StructField("quantity", LongType()),
    StructField("unit_price", StringType()),
    StructField("status", StringType()),
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
])
CHANGE_COLUMNS = [f.name for f in ORDER_CHANGE_SCHEMA.fields]

# Stream payload: JSON object with these fields.
PAYLOAD_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("action", StringType()),
    StructField("properties", MapType(StringType(), StringType())),
    StructField("ts", LongType()),
])

EVENT_FIELDS = ["event_id", "event_type", "customer_id", "session_id", "event_timestamp",
                "event_value", "session_duration_seconds", "page_url", "user_agent", "device"]
# The leading event fields, in the same order.
ACTION_FIELDS = EVENT_FIELDS[:5]
CLEAN_EVENT_COLUMNS = EVENT_FIELDS + ["ingest_date", "event_date", "event_hour", "is_weekend"]
CUSTOMER_FIELDS = ["customer_id", "email", "phone", "ssn", "date_of_birth", "country",
                   "signup_date", "age", "lifetime_value"]
PERSONAL_FIELDS = ("email", "phone", "ssn", "date_of_birth")
CLEAN_CUSTOMER_COLUMNS = ["customer_id", "country", "signup_date", "age", "lifetime_value",
                          "email_masked", "phone_masked", "source_file", "ingest_timestamp",
                          "ingest_date", "processed_timestamp"]
STREAM_EVENT_COLUMNS = ["partition_key", "sequence_number", "kinesis_timestamp", "user_id",
                        "action", "properties", "client_timestamp_ms", "event_date", "latency_ms"]


# --------------------------------------------------------------------------
# Lineage
# --------------------------------------------------------------------------

def stamp_ingest(df: DataFrame, source_col: str | None = None, now=None) -> DataFrame:
    """Add ``ingest_timestamp``, ``ingest_date`` and ``source_file``.

    ``source_file`` is the named column when the landing data carries its
    file name, else the physical path of the file the row was read from.
    """
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    source = F.col(source_col) if source_col else F.col("_metadata.file_path")
    return df.withColumns({
        "ingest_timestamp": ts,
        "ingest_date": F.to_date(ts),
        "source_file": source,
    })


# --------------------------------------------------------------------------
# Events
# --------------------------------------------------------------------------

def raw_events(landed: DataFrame, now=None, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Raw events with lineage; drops rows without an id or a timestamp."""
    cols = [c for c in EVENT_FIELDS if c in landed.columns]
    stamped = stamp_ingest(landed, "landing_file", now)
    stamped = stamped.select(*cols, "landed_at", "landing_file",
                             "ingest_timestamp", "ingest_date", "source_file")
    return apply_rules(stamped, RAW_EVENT_RULES, "raw_events", observe)


def type_events(df: DataFrame) -> DataFrame:
    """Cast event fields and add calendar columns (UTC)."""
    ts = event_time("event_timestamp")
    typed = df.withColumns({
        "event_timestamp": ts,
        "session_duration_seconds": truncated_int("session_duration_seconds"),
        "event_value": F.col("event_value").cast("double"),
    })
    return typed.withColumns(calendar_parts("event_timestamp"))


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per event id: the earliest landed, then smallest landing file."""
    return first_per_key(raw, "event_id", ["landed_at", "landing_file"])


def clean_events_from_raw(raw: DataFrame, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Clean events from the raw events table (batch).

    Dedupe comes first: an event whose first delivery has an unknown type is
    dropped even if a later copy is valid. Values that are NULL or negative
    are counted as warnings and kept.
    """
    if "device" not in raw.columns:
        raw = raw.withColumn("device", F.lit(None).cast("string"))
    first = first_deliveries(raw)
    typed = type_events(first)
    checked, observation = apply_rules(typed, CLEAN_EVENT_RULES, "silver_events", observe)
    return checked.select(*CLEAN_EVENT_COLUMNS), observation


def clean_events(landed: DataFrame, now=None, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Clean events straight from landed event rows."""
    raw, _ = raw_events(landed, now)
    return clean_events_from_raw(raw, observe)


def clean_event_actions(landed: DataFrame) -> DataFrame:
    """Who did what and when: the leading columns of the clean events, with the same rows.

    The wide columns (page, browser, lineage) stay out of the deduplication's shuffle. They come last when
    deliveries tie, so the rows are those of ``clean_events``.
    """
    raw, _ = raw_events(landed)
    first = first_per_key(raw, "event_id", ["landed_at", "landing_file"], [*ACTION_FIELDS, "landed_at", "landing_file"])
    return expect_or_drop(first, CLEAN_EVENT_RULES).select(*ACTION_FIELDS).withColumn(
        "event_timestamp", event_time("event_timestamp"))


# --------------------------------------------------------------------------
# Orders
# --------------------------------------------------------------------------

def order_changes(landed: DataFrame) -> DataFrame:
    """The nine declared change columns of a landed change table."""
    return landed.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_CHANGE_SCHEMA.fields])


def raw_cdc_orders(landed: DataFrame, now=None, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Raw change rows with lineage; drops unknown operations and missing keys."""
    stamped = stamp_ingest(landed, "landing_file", now)
    stamped = stamped.select(*CHANGE_COLUMNS, "ingest_timestamp", "ingest_date", "source_file")
    return apply_rules(stamped, H.change_rules(), "raw_cdc_orders", observe)


def validated_change_log(changes: DataFrame) -> DataFrame:
    """Valid changes, deletes included, one per ``(order_id, updated_at)``."""
    return H.resolve_changes(H.valid_changes(order_changes(changes)))


def order_history(changes: DataFrame, truncates: bool = False) -> DataFrame:
    """SCD2 versions of orders from a change log."""
    resolved = validated_change_log(changes)
    cuts = None
    if truncates:
        cuts = changes.filter(F.col("operation") == H.TRUNCATE) \
            .filter(F.col("updated_at").isNotNull()).select("updated_at")
    return H.scd2(resolved, truncates=cuts)


def current_orders(changes: DataFrame) -> DataFrame:
    """The open version of every order that is not deleted."""
    return H.current_state(H.valid_changes(order_changes(changes)))


def orders_as_of(changes: DataFrame, instant) -> DataFrame:
    """Every order as it stood at ``instant``."""
    return H.state_as_of(H.valid_changes(order_changes(changes)), instant)


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def raw_customers(landed: DataFrame, now=None, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Raw customer rows with lineage; needs an id and a well-formed email."""
    stamped = stamp_ingest(landed, "export_file", now)
    keep = [c for c in CUSTOMER_FIELDS] + ["exported_at", "export_file"]
    stamped = stamped.select(*keep, "ingest_timestamp", "ingest_date", "source_file")
    return apply_rules(stamped, RAW_CUSTOMER_RULES, "raw_customers", observe)


def latest_customers(raw: DataFrame) -> DataFrame:
    """Newest row per customer id: greatest export time, then export file."""
    return latest_per_key(raw, "customer_id", ["exported_at", "export_file"])


def type_customers(df: DataFrame, now=None) -> DataFrame:
    """Cast CRM text fields, mask email and phone, drop raw personal data."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    typed = df.withColumns({
        "signup_date": iso_date("signup_date"),
        "age": truncated_int("age"),
        "lifetime_value": plain_double("lifetime_value"),
        "email_masked": mask_email("email"),
        "phone_masked": mask_phone("phone"),
        "processed_timestamp": ts,
    })
    return typed.drop(*PERSONAL_FIELDS)


def clean_customers_from_raw(raw: DataFrame, now=None,
                             observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Latest valid, typed and masked record per customer."""
    latest = latest_customers(raw)
    typed = type_customers(latest, now)
    checked, observation = apply_rules(typed, CLEAN_CUSTOMER_RULES, "silver_customers", observe)
    return checked.select(*CLEAN_CUSTOMER_COLUMNS), observation


def clean_customers(landed: DataFrame, now=None, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    raw, _ = raw_customers(landed, now)
    return clean_customers_from_raw(raw, now, observe)


# --------------------------------------------------------------------------
# Message stream
# --------------------------------------------------------------------------

def raw_stream(records: DataFrame, now=None, observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Stream envelopes with the payload as text; drops records without one."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    envelopes = records.select(
        F.col("partition_key").cast("string"),
        F.col("sequence_number").cast("string"),
        F.col("arrival_ts").alias("kinesis_timestamp"),
        utf8_text(F.col("data").cast(BinaryType())).alias("data"),
        ts.alias("ingest_timestamp"),
        F.to_date("arrival_ts").alias("ingest_date"),
    )
    return apply_rules(envelopes, RAW_STREAM_RULES, "raw_kinesis_stream", observe)


def parse_payload(df: DataFrame, column: str = "data", schema: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Parse a JSON text column into its fields; malformed text gives NULL fields."""
    parsed = df.withColumn("__payload", F.from_json(F.col(column), schema,
                                                   {"mode": "PERMISSIVE"}))
    return parsed.withColumns({f.name: F.col(f"__payload.{f.name}") for f in schema.fields}) \
        .drop("__payload")


def latency_ms(arrival: str = "kinesis_timestamp", client_ms: str = "client_timestamp_ms",
               precise: bool = False):
    """Arrival minus client time in ms; by default the arrival's milliseconds are dropped."""
    if precise:
        return F.unix_millis(F.col(arrival)) - F.col(client_ms)
    return F.unix_timestamp(F.col(arrival)) * 1000 - F.col(client_ms)


def stream_events_from_raw(raw: DataFrame, precise: bool = False) -> DataFrame:
    """Typed stream events with arrival date and delivery latency."""
    parsed = parse_payload(raw)
    shaped = parsed.select(
        "partition_key", "sequence_number", "kinesis_timestamp",
        "user_id", "action", "properties",
        F.col("ts").alias("client_timestamp_ms"),
        F.to_date("kinesis_timestamp").alias("event_date"),
    ).withColumn("latency_ms", latency_ms(precise=precise).cast("bigint"))
    return expect_or_drop(shaped, CLEAN_STREAM_RULES).select(*STREAM_EVENT_COLUMNS)


def stream_events(records: DataFrame) -> DataFrame:
    raw, _ = raw_stream(records)
    return stream_events_from_raw(raw)


# --------------------------------------------------------------------------
# Jobs over a landing folder
# --------------------------------------------------------------------------

def order_history_job(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                      truncates: bool = False) -> DataFrame:
    """Write the validated change log and the order history (by order date).

    The change log keeps deletes so later runs can rebuild any order; the
    number of changes rejected for a NULL ``updated_at`` is observed while
    the log is written.
    """
    use_utc(spark)
    store = store or TableStore.for_run(spark)
    landed = tables.order_changes(spark, data_dir)
    rejected = Observation(f"rejected_changes_{new_run_id()}")
    observed = landed.observe(rejected, H.rejected_sequence_count(landed).alias("null_updated_at"))
    change_log = validated_change_log(observed)
    log_path = store.replace(change_log, "order_change_log")
    log.info("order history: %s changes rejected for a NULL updated_at",
             rejected.get.get("null_updated_at"))
    change_log = spark.read.parquet(log_path)
    cuts = None
    if truncates:
        cuts = landed.filter(F.col("operation") == H.TRUNCATE) \
            .filter(F.col("updated_at").isNotNull()).select("updated_at")
    hist = H.scd2(change_log, truncates=cuts).withColumn("order_date", F.to_date("created_at"))
    name = "order_history_with_truncates" if truncates else "order_history"
    path = store.replace(hist, name, partition_by=("order_date",))
    return spark.read.parquet(path).select(*H.ORDER_COLUMNS, H.START, H.END)


def order_history_with_truncates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history_job(spark, data_dir, truncates=True)


def current_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return current_orders(tables.order_changes(spark, data_dir))


DEFAULT_AS_OF_INSTANT = "2024-07-01 00:00:00"


def orders_as_of_job(spark: SparkSession, data_dir: str, instant: str = DEFAULT_AS_OF_INSTANT) -> DataFrame:
    use_utc(spark)
    return orders_as_of(tables.order_changes(spark, data_dir), instant)


def clean_customers_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the clean customers table; NULL-country warnings are observed."""
    use_utc(spark)
    store = store or TableStore.for_run(spark)
    df, observation = clean_customers(tables.crm_exports(spark, data_dir), observe=True)
    path = store.replace(df, "clean_customers")
    warnings = observation.get
    log.info("clean customers: %s rows with a NULL country", warnings.get("valid_country"))
    store.append(spark.createDataFrame([(k, int(v)) for k, v in warnings.items()],
                                       "metric STRING, value BIGINT"), "clean_customers_warnings")
    return spark.read.parquet(path)


def clean_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events computed in one batch pass over the landed events."""
    use_utc(spark)
    df, _ = clean_events(tables.web_events(spark, data_dir))
    return df


def clean_customers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    df, _ = clean_customers(tables.crm_exports(spark, data_dir))
    return df


def stream_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_events(tables.stream_records(spark, data_dir))
