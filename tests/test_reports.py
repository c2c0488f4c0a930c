"""Approximate reports stay within their error bounds; the refresh is repeatable."""

import math

from pyspark.sql import functions as F

from cartwheel.plans import reports, silver
from cartwheel.sources import tables


def test_approx_unique_customers_bounds(spark, data_dir):
    events = silver.clean_events(tables.web_events(spark, data_dir))[0]
    approx = {r.event_date: r for r in reports.approx_daily_unique_customers(events).collect()}
    exact = {r.event_date: r for r in events.filter(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("event_date").agg(F.count("*").alias("events"),
                                        F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, e in exact.items():
        a = approx[d]
        assert a.events == e.events
        if e.n <= 100:
            assert a.approx_customers == e.n
        assert abs(a.approx_customers - e.n) <= 0.05 * e.n


def test_latency_percentile_ranks(spark, data_dir):
    rows = silver.stream_events(tables.stream_records(spark, data_dir)).filter(F.col("latency_ms").isNotNull())
    by_day = {}
    for r in rows.select("event_date", "latency_ms").collect():
        by_day.setdefault(r.event_date, []).append(r.latency_ms)
    for r in reports.stream_latency_percentiles(rows).collect():
        vals = sorted(by_day[r.event_date])
        assert r.records == len(vals) and r.min_ms == vals[0] and r.max_ms == vals[-1]
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


def test_quality_report_counts_add_up(spark, data_dir):
    report = reports.quality_report_frame(spark, data_dir).collect()
    assert len(report) == 12
    raw = tables.web_events(spark, data_dir).count()
    for r in report:
        assert r.checked == r.passed + r.failed
        assert r.alert == (r.pass_rate < 0.95)
        if r.table_name == "raw_events":
            assert r.checked == raw
