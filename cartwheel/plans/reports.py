"""Analytical reports over the silver tables.

Each report is one or two aggregations. Per-entity facts (a session, an
order, an event id) are reduced first and then rolled up, so each shuffle
carries at most one row per entity and partial aggregation absorbs hot keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.functions.calendar import as_date, month_start, months_between_starts
from cartwheel.functions.parsing import event_time
from cartwheel.operators import history as H
from cartwheel.operators.quality import rule_counts
from cartwheel.plans import silver
from cartwheel.session import use_utc
from cartwheel.sources import tables
from cartwheel.sources.store import TableStore, new_run_id

log = logging.getLogger(__name__)

MICROS_PER_HOUR = 3_600_000_000.0
DEFAULT_AS_OF = "2025-01-01"
NEW, DELETED = "NEW", "DELETED"


def _hours(micros):
    return micros.cast("double") / F.lit(MICROS_PER_HOUR)


# --------------------------------------------------------------------------
# Order lifecycle
# --------------------------------------------------------------------------

def order_status_transitions(history: DataFrame) -> DataFrame:
    """Status changes between consecutive versions, per month of change."""
    w = Window.partitionBy("order_id").orderBy(H.START)
    v = history.select("order_id", "status", H.START, H.END).withColumns({
        "__prev_end": F.lag(H.END).over(w),
        "__prev_status": F.lag("status").over(w),
        "__first": F.row_number().over(w) == 1,
        "__next_start": F.lead(H.START).over(w),
    })
    incoming = v.filter(F.col("__first") | (F.col("__prev_end") == F.col(H.START))).select(
        F.when(F.col("__first"), F.lit(NEW)).otherwise(F.col("__prev_status")).alias("from_status"),
        F.col("status").alias("to_status"),
        F.col(H.START).alias("__at"))
    closing = v.filter(F.col(H.END).isNotNull()
                       & (F.col("__next_start").isNull() | (F.col("__next_start") != F.col(H.END)))) \
        .select(F.col("status").alias("from_status"), F.lit(DELETED).alias("to_status"),
                F.col(H.END).alias("__at"))
    moves = incoming.unionByName(closing)
    return moves.groupBy(month_start("__at").alias("change_month"), "from_status", "to_status") \
        .agg(F.count(F.lit(1)).alias("transitions"))


def order_completion_lag_daily(history: DataFrame) -> DataFrame:
    """Per order day: orders, completed orders and hours to completion."""
    per_order = history.groupBy("order_id").agg(
        F.min_by("created_at", H.START).alias("created_at"),
        F.min(F.when(F.col("status") == "completed", F.col(H.START))).alias("completed_at"),
    )
    lag_us = F.unix_micros("completed_at") - F.unix_micros("created_at")
    agg = per_order.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("completed_at").alias("completed_orders"),
        F.sum(lag_us).alias("__sum_us"),
        F.max(lag_us).alias("__max_us"),
    )
    return agg.select(
        "order_date", "orders", "completed_orders",
        (F.col("__sum_us").cast("double") / F.col("completed_orders").cast("double")
         / F.lit(MICROS_PER_HOUR)).alias("avg_hours_to_complete"),
        _hours(F.col("__max_us")).alias("max_hours_to_complete"),
    )


def order_cohort_retention(current: DataFrame) -> DataFrame:
    """Of customers whose first order fell in a month, how many order in later months."""
    months = current.filter(F.col("customer_id").isNotNull()) \
        .select("customer_id", month_start("created_at").alias("month")).distinct()
    with_cohort = months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = with_cohort.groupBy(
        "cohort_month", months_between_starts("month", "cohort_month").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("retained"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("retained"))) \
        .over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "retained",
        (F.col("retained").cast("double") / F.col("cohort_size").cast("double")).alias("retention"))


# --------------------------------------------------------------------------
# Site activity
# --------------------------------------------------------------------------

def monthly_active_customers(events: DataFrame, current: DataFrame) -> DataFrame:
    """Per month: customers active on the site, ordering, and both."""
    active = events.filter(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()) \
        .select("customer_id", month_start("event_timestamp").alias("month"),
                F.lit(True).alias("active"), F.lit(False).alias("ordering"))
    ordering = current.filter(F.col("customer_id").isNotNull()) \
        .select("customer_id", month_start("created_at").alias("month"),
                F.lit(False).alias("active"), F.lit(True).alias("ordering"))
    per_customer = active.unionByName(ordering).groupBy("month", "customer_id").agg(
        F.max("active").alias("active"), F.max("ordering").alias("ordering"))
    return per_customer.groupBy("month").agg(
        F.count_if("active").alias("active_customers"),
        F.count_if("ordering").alias("ordering_customers"),
        F.count_if(F.col("active") & F.col("ordering")).alias("both_customers"))


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    purchase = F.col("event_type") == "purchase"
    agg = events.groupBy("event_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("event_value").cast("decimal(38,9)"))).alias("__value"),
    )
    return agg.select("event_hour", "is_weekend", "events", "sessions", "purchases",
                      F.col("__value").cast("double").alias("purchase_value"))


def session_funnel_daily(events: DataFrame) -> DataFrame:
    """Per day: sessions that viewed, clicked, purchased; view-to-purchase share."""
    t = F.col("event_type")
    sessions = events.filter(F.col("event_date").isNotNull() & F.col("session_id").isNotNull()) \
        .groupBy("event_date", "session_id").agg(
            F.max(t == "view").alias("viewed"), F.max(t == "click").alias("clicked"),
            F.max(t == "purchase").alias("purchased"))
    agg = sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewing_sessions"),
        F.count_if("clicked").alias("clicking_sessions"),
        F.count_if("purchased").alias("purchasing_sessions"),
        F.count_if(F.col("viewed") & F.col("purchased")).alias("__both"),
    )
    return agg.select("event_date", "sessions", "viewing_sessions", "clicking_sessions",
                      "purchasing_sessions",
                      F.when(F.col("viewing_sessions") > 0,
                             F.col("__both").cast("double") / F.col("viewing_sessions").cast("double"))
                      .alias("view_to_purchase"))


# Columns whose disagreement between deliveries of one event id is a conflict.
CONTENT_COLUMNS = ("event_type", "customer_id", "session_id", "event_timestamp", "event_value",
                   "session_duration_seconds", "page_url", "user_agent")


def event_redelivery_report(landed: DataFrame) -> DataFrame:
    """Deliveries per event id and ids with conflicting content, by first landing day.

    Conflicts are found without collecting copies: an id conflicts exactly
    when the smallest and the greatest content struct of its rows differ.
    """
    content = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    per_id = landed.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.min(content).alias("__lo"), F.max(content).alias("__hi"),
    )
    agg = per_id.groupBy(F.to_date("first_landed").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("deliveries").alias("deliveries"),
        F.count_if(~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("conflicting_events"),
    )
    return agg.select("landing_date", "events", F.col("deliveries").cast("bigint"),
                      (F.col("deliveries") - F.col("events")).cast("bigint").alias("repeated_deliveries"),
                      "conflicting_events")


def late_arrival_report(landed: DataFrame) -> DataFrame:
    """Per event day: events, how many landed over an hour or a day late, the latest."""
    timed = landed.filter(F.col("event_id").isNotNull()) \
        .withColumn("__t", event_time("event_timestamp")).filter(F.col("__t").isNotNull())
    first = timed.groupBy("event_id").agg(F.min(F.struct("landed_at", "__t")).alias("__f"))
    late_us = F.unix_micros("__f.landed_at") - F.unix_micros("__f.__t")
    agg = first.groupBy(F.to_date("__f.__t").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late_us > 3_600_000_000).alias("late_1h"),
        F.count_if(late_us > 86_400_000_000).alias("late_1d"),
        F.max(late_us).alias("__max_us"),
    )
    return agg.select("event_date", "events", "late_1h", "late_1d",
                      _hours(F.col("__max_us")).alias("max_lateness_hours"))


def approx_daily_unique_customers(events: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct customers per day from a theta sketch of ``2 ** lg_entries`` hashes.

    A day with fewer distinct customers than that is counted exactly; on busier
    days the standard error is ``1 / sqrt(2 ** lg_entries)``, 0.8% by default.
    """
    rows = events.filter(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
    sketch = F.theta_sketch_agg("customer_id", lg_entries)
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_customers"))


# --------------------------------------------------------------------------
# Message stream
# --------------------------------------------------------------------------

def stream_latency_percentiles(stream_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50, p95, p99 of delivery latency; exact count, min, max."""
    rows = stream_events.filter(F.col("latency_ms").isNotNull())
    agg = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("__p"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    return agg.select("event_date", "records",
                      F.col("__p")[0].cast("bigint").alias("p50_ms"),
                      F.col("__p")[1].cast("bigint").alias("p95_ms"),
                      F.col("__p")[2].cast("bigint").alias("p99_ms"),
                      "min_ms", "max_ms")


def stream_user_activity_daily(stream_events: DataFrame) -> DataFrame:
    """Per user and day: actions, distinct actions, checkouts, arrivals, median latency.

    Records are first counted per latency and action, so a busy user arrives
    reduced; the exact lower median is then the first latency whose running
    count reaches half of the day's, in a window that can spill.
    """
    counted = stream_events.groupBy("user_id", "event_date", "latency_ms", "action").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("kinesis_timestamp").alias("first"), F.max("kinesis_timestamp").alias("last"))
    day = Window.partitionBy("user_id", "event_date")
    timed = F.when(F.col("latency_ms").isNotNull(), F.col("n")).otherwise(0)
    reached = 2 * F.sum(timed).over(day.orderBy("latency_ms")) >= F.sum(timed).over(day)
    return counted.withColumn("reached", reached).groupBy("user_id", "event_date").agg(
        F.sum("n").alias("records"),
        F.count_distinct("action").alias("distinct_actions"),
        F.sum(F.when(F.col("action") == "checkout", F.col("n")).otherwise(0)).alias("checkouts"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
        F.min(F.when(F.col("reached"), F.col("latency_ms"))).cast("bigint").alias("median_latency_ms"),
    )


# --------------------------------------------------------------------------
# Data quality
# --------------------------------------------------------------------------

REPORT_COLUMNS = ["table_name", "rule_name", "action", "checked", "passed", "failed",
                  "pass_rate", "alert"]


def quality_report(order_changes: DataFrame, web_events: DataFrame, crm_exports: DataFrame,
                   stream_records: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Checked, passed and failed rows of every validation rule, with an alert flag.

    Raw rules see every landed row. Clean rules see their table's rows before
    its drop rules: deduplicated events, latest customers, parsed records.
    """
    raw_ev, _ = silver.raw_events(web_events)
    raw_cu, _ = silver.raw_customers(crm_exports)
    raw_st, _ = silver.raw_stream(stream_records)
    deduped_events = silver.type_events(silver.first_deliveries(raw_ev))
    latest_customers = silver.type_customers(silver.latest_customers(raw_cu))
    parsed_stream = silver.parse_payload(raw_st)
    parts = [
        rule_counts(web_events, silver.RAW_EVENT_RULES, "raw_events"),
        rule_counts(stream_records, silver.RAW_STREAM_RULES, "raw_kinesis_stream"),
        rule_counts(order_changes, H.change_rules(), "raw_cdc_orders"),
        rule_counts(crm_exports, silver.RAW_CUSTOMER_RULES, "raw_customers"),
        rule_counts(deduped_events, silver.CLEAN_EVENT_RULES, "silver_events"),
        rule_counts(latest_customers, silver.CLEAN_CUSTOMER_RULES, "silver_customers"),
        rule_counts(parsed_stream, silver.CLEAN_STREAM_RULES, "silver_stream_events"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rate = F.try_divide(F.col("passed").cast("double"), F.col("checked").cast("double"))
    return report.withColumn("pass_rate", rate) \
        .withColumn("alert", F.col("pass_rate") < F.lit(threshold)).select(*REPORT_COLUMNS)


def raise_quality_alerts(report: DataFrame) -> list[str]:
    """Log every rule whose pass rate is below the threshold; return their names."""
    failing = [f"{r.table_name}.{r.rule_name}" for r in
               report.filter("alert").select("table_name", "rule_name").collect()]
    for name in failing:
        log.warning("data-quality alert: rule %s is below its pass-rate threshold", name)
    return failing


# --------------------------------------------------------------------------
# Storage tiers
# --------------------------------------------------------------------------

RAW_TIERS = ((90, "GLACIER_IR"), (30, "INTELLIGENT_TIERING"))
CLEAN_TIERS = ((60, "INTELLIGENT_TIERING"),)
HOT_TIER = "STANDARD"


def _tier(age, tiers):
    expr = None
    for bound, name in tiers:
        expr = F.when(age >= bound, name) if expr is None else expr.when(age >= bound, name)
    return expr.otherwise(HOT_TIER)


def retention_plan(order_changes: DataFrame, web_events: DataFrame, crm_exports: DataFrame,
                   stream_records: DataFrame, clean_events: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Storage tier of every raw and clean date partition by age; moves nothing."""
    def partitions(df, ts_col, zone, name, is_date=False):
        d = F.col(ts_col) if is_date else F.to_date(ts_col)
        return df.filter(d.isNotNull()).groupBy(d.alias("partition_date")) \
            .agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "partition_date", "rows")

    raw = (partitions(order_changes, "landed_at", "raw", "order_changes")
           .unionByName(partitions(web_events, "landed_at", "raw", "web_events"))
           .unionByName(partitions(crm_exports, "exported_at", "raw", "crm_exports"))
           .unionByName(partitions(stream_records, "arrival_ts", "raw", "stream_records")))
    clean = partitions(clean_events, "event_date", "clean", "clean_events", is_date=True)
    age = F.datediff(as_date(as_of), F.col("partition_date"))
    plan = raw.unionByName(clean).withColumn("age_days", age)
    tier = F.when(F.col("zone") == "raw", _tier(F.col("age_days"), RAW_TIERS)) \
        .otherwise(_tier(F.col("age_days"), CLEAN_TIERS))
    return plan.withColumn("tier", tier).select("zone", "table_name", "partition_date", "rows",
                                                 "age_days", "tier")


# --------------------------------------------------------------------------
# Jobs over a landing folder
# --------------------------------------------------------------------------

def _history(spark, data_dir):
    use_utc(spark)
    return silver.order_history(tables.order_changes(spark, data_dir))


def _current(spark, data_dir):
    use_utc(spark)
    return silver.current_orders(tables.order_changes(spark, data_dir))


def _events(spark, data_dir):
    use_utc(spark)
    return silver.clean_events(tables.web_events(spark, data_dir))[0]


def _stream(spark, data_dir):
    use_utc(spark)
    return silver.stream_events(tables.stream_records(spark, data_dir))


def order_status_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_transitions(_history(spark, data_dir))


def order_completion_lag_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_completion_lag_daily(_history(spark, data_dir))


def order_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_cohort_retention(_current(spark, data_dir))


def monthly_active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_customers(_events(spark, data_dir), _current(spark, data_dir))


def hourly_traffic_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic_profile(_events(spark, data_dir))


def session_funnel_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_funnel_daily(_events(spark, data_dir))


def event_redelivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return event_redelivery_report(tables.web_events(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return late_arrival_report(tables.web_events(spark, data_dir))


def approx_daily_unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_unique_customers(_events(spark, data_dir))


def stream_latency_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_latency_percentiles(_stream(spark, data_dir))


def stream_user_activity_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_user_activity_daily(_stream(spark, data_dir))


def quality_report_frame(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    use_utc(spark)
    return quality_report(tables.order_changes(spark, data_dir), tables.web_events(spark, data_dir),
                          tables.crm_exports(spark, data_dir), tables.stream_records(spark, data_dir),
                          threshold)


def quality_report_job(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       threshold: float = 0.95) -> DataFrame:
    """Append today's report to the report history, raise alerts, return the report."""
    store = store or TableStore.for_run(spark)
    run_id = new_run_id()
    report = quality_report_frame(spark, data_dir, threshold) \
        .withColumns({"report_date": F.current_date(), "run_id": F.lit(run_id)})
    path = store.append(report, "quality_report_history", partition_by=("report_date",))
    this_run = spark.read.parquet(path).filter(F.col("run_id") == run_id)
    raise_quality_alerts(this_run)
    return this_run.select(*REPORT_COLUMNS)


def retention_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return retention_plan(tables.order_changes(spark, data_dir), tables.web_events(spark, data_dir),
                          tables.crm_exports(spark, data_dir), tables.stream_records(spark, data_dir),
                          _events(spark, data_dir))
