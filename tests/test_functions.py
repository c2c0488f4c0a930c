"""Column functions and single-table rules, on small rows built here."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cartwheel.functions import business, parsing, privacy
from cartwheel.functions.calendar import calendar_parts
from cartwheel.operators.dedupe import first_per_key, latest_per_key
from cartwheel.operators.quality import Rule, WARN, apply_rules, expect_or_drop, rule_counts
from cartwheel.plans import silver
from cartwheel.sources import tables


def test_event_time_forms(spark):
    df = spark.createDataFrame([(s,) for s in [
        "2024-09-22T15:01:16.019+02:00", "2024-09-22T13:01:16.019Z", "2024-09-22T13:01:16Z",
        "2024-09-22 13:01:16", "2024-02-30 10:00:00", "yesterday", "", "N/A", None,
        "2024-09-22T13:01:16.019123Z", "2024-09-22T15:01:16+0200", "2024-02-30T10:00:00Z"]], "s string")
    got = [r.t for r in df.select(parsing.event_time("s").alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 9, 22, 13, 1, 16, 19000)
    assert got[2] == got[3] == dt.datetime(2024, 9, 22, 13, 1, 16)
    assert got[4:9] == [None] * 5
    assert got[9:] == [dt.datetime(2024, 9, 22, 13, 1, 16, 19123), dt.datetime(2024, 9, 22, 13, 1, 16), None]


def test_latest_per_key_breaks_ties_by_second_column(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("c", t, "a", 1), ("c", t, "b", 2), ("d", None, "z", 3)],
                               "k string, ts timestamp, f string, v int")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["ts", "f"]).collect()}
    assert got == {"c": 2, "d": 3}


def test_masks(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("mira.quill@example.org", "(201) 555-0148"), ("z@example.org", "2015550171"),
                                (None, None)], "email string, phone string")
    rows = df.select(privacy.mask_email("email").alias("e"), privacy.mask_phone("phone").alias("p")).collect()
    assert [(r.e, r.p) for r in rows] == [
        ("mi***@example.org", "XXXXXX0148"), ("z***@example.org", "XXXXXX0171"), (None, None)]


def test_payload_cut_inside_a_character_is_still_text(spark):
    df = spark.createDataFrame([(bytearray("né".encode()[:-1]),), (bytearray(b"ok"),), (None,)], "data binary")
    got = [r.t for r in df.select(parsing.utf8_text("data").alias("t")).collect()]
    assert got == ["n\ufffd", "ok", None]


def test_email_shape(spark):
    df = spark.createDataFrame([(e,) for e in ["u@example.com", " U@Example.COM ", "no-at-sign",
                                               "a@@b.c", "a@b", None, "é@exämple.de"]], "e string")
    got = [r.ok for r in df.select(privacy.is_email("e").alias("ok")).collect()]
    assert got == [True, True, False, False, False, None, True]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, quantity bigint, "
                                       "unit_price string, status string, created_at timestamp, updated_at timestamp")


def test_prices_are_plain_decimals(spark):
    df = spark.createDataFrame([(p,) for p in ["12.34", " 12.50 ", "n/a", "", "1,299.00", "12.34 USD",
                                               None, "NULL", "7"]], "p string")
    got = [r.v for r in df.select(parsing.plain_decimal("p").cast("double").alias("v")).collect()]
    assert got == [12.34, 12.5, None, None, None, None, None, None, 7.0]


def test_large_and_long_prices_keep_their_value(spark):
    df = spark.createDataFrame([(3, "1000000000000.00"), (2, "0.1234567"), (None, "4")], "quantity bigint, unit_price string")
    got = [None if r.v is None else str(r.v.normalize().__format__("f"))
           for r in df.select(business.line_revenue().alias("v")).collect()]
    assert got == ["3000000000000", "0.2469134", None]


def test_truncated_ints(spark):
    df = spark.createDataFrame([(s,) for s in ["n/a", "12.7", "-3.9", "99999999999", "150", ""]], "s string")
    assert [r.i for r in df.select(parsing.truncated_int("s").alias("i")).collect()] == [None, 12, -3, None, 150, None]


def test_warnings_keep_rows_and_count(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (0.0,)], "event_value double")
    rules = [Rule("positive_value", "event_value >= 0", WARN)]
    kept, observation = apply_rules(df, rules, observe=True)
    assert kept.count() == 3
    assert observation.get["positive_value"] == 2


def test_rule_counts_add_up(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "event_id string")
    row = rule_counts(df, silver.RAW_EVENT_RULES[:1], "raw_events").first()
    assert (row.checked, row.passed, row.failed) == (3, 2, 1)


def test_latency_drops_arrival_milliseconds(spark):
    arrival = dt.datetime(2024, 1, 1, 0, 0, 10, 900000)
    client = int(dt.datetime(2024, 1, 1, 0, 0, 10, 500000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(arrival, client)], "kinesis_timestamp timestamp, client_timestamp_ms bigint")
    row = df.select(silver.latency_ms().alias("coarse"), silver.latency_ms(precise=True).alias("fine")).first()
    assert (row.coarse, row.fine) == (-500, 400)


def test_cast_columns_and_rankers(spark):
    from cartwheel.functions.parsing import cast_columns
    from cartwheel.operators.ranking import rank_within, top_k
    df = spark.createDataFrame([("12.7", "2024-01-02", "x"), ("n/a", "02/01/2024", "y")],
                               "age string, signup string, k string")
    got = cast_columns(df, {"age": "int", "signup": "date"}).collect()
    assert (got[0].age, got[0].signup) == (12, dt.date(2024, 1, 2)) and (got[1].age, got[1].signup) == (None, None)
    m = spark.createDataFrame([("a", 10), ("a", 10), ("a", 5), ("a", None), ("b", 1)], "g string, v int")
    got = sorted((r.g, r.rank, -1 if r.v is None else r.v) for r in rank_within(m, "g", "v").collect())
    assert got == [("a", 1, 10), ("a", 1, 10), ("a", 3, 5), ("a", 4, -1), ("b", 1, 1)]
    assert [r.v for r in top_k(m, "v", 3, "g").collect()] == [10, 10, 5]


def test_long_fractions_are_cut_toward_zero(spark):
    texts = ["12.9999999999", "-3.99999999999999999999999999999", "2147483647.9", "2147483648", "7."]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    assert [r.i for r in df.select(parsing.truncated_int("s").alias("i")).collect()] == [12, -3, 2147483647, None, 7]


def test_typing_events_changes_no_row_count(spark, small_dir):
    landed = tables.web_events(spark, small_dir)
    typed = silver.type_events(landed)
    assert typed.count() == landed.count()
    assert {c: typed.schema[c].dataType.simpleString() for c in ("event_timestamp", "session_duration_seconds", "event_date")} == {
        "event_timestamp": "timestamp", "session_duration_seconds": "int", "event_date": "date"}


def test_first_delivery_does_not_depend_on_row_order(spark):
    rng = random.Random(21)
    rows = [(f"k{rng.randrange(30)}", dt.datetime(2024, 8, 1) + dt.timedelta(hours=rng.randrange(9)), f"file-{rng.randrange(4)}")
            for _ in range(200)]
    df = spark.createDataFrame(rows, "event_id string, landed_at timestamp, landing_file string").repartition(5)
    got = {r.event_id: (r.landed_at, r.landing_file) for r in first_per_key(df, "event_id", ["landed_at", "landing_file"]).collect()}
    assert got == {key: min(row[1:] for row in rows if row[0] == key) for key in {row[0] for row in rows}}


def test_event_actions_are_the_leading_columns_of_clean_events(spark):
    rng = random.Random(8)
    rows = [(f"e{rng.randrange(40)}" if rng.random() < 0.9 else None, rng.choice(["view", "click", "View", None]), rng.choice(["c1", None]),
             rng.choice(["s1", "s2"]), rng.choice(["2024-05-01T10:00:00Z", "soon", None]), rng.random(), "5", rng.choice("pq"), "ua", None,
             f"f{rng.randrange(2)}", dt.datetime(2024, 5, rng.randrange(1, 3))) for _ in range(400)]
    landed = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'event_value' else 'string'}" for c in silver.EVENT_FIELDS)
                                   + ", landing_file string, landed_at timestamp").repartition(4)
    want = silver.clean_events(landed)[0].select(*silver.ACTION_FIELDS).collect()
    got = silver.clean_event_actions(landed).collect()
    assert 0 < len(got) < 40 and sorted(map(repr, got)) == sorted(map(repr, want))


def test_event_types_count_only_as_written(spark):
    spellings = [change(t) for t in silver.EVENT_TYPES for change in (str, str.title, lambda x: f"{x} ", lambda x: x[:-1])]
    df = spark.createDataFrame([(t,) for t in [*spellings, "", None]], "event_type string")
    assert [r.event_type for r in expect_or_drop(df, silver.CLEAN_EVENT_RULES[1:]).collect()] == list(silver.EVENT_TYPES)


def test_calendar_parts_of_every_hour_around_a_leap_day(spark):
    hours = [dt.datetime(2024, 2, 26) + dt.timedelta(hours=k) for k in range(8 * 24)]
    rows = spark.createDataFrame([(h,) for h in hours], "at timestamp").withColumns(calendar_parts("at")).collect()
    assert [(r.event_date, r.event_hour, r.is_weekend) for r in rows] == [(h.date(), h.hour, h.weekday() > 4) for h in hours]


def test_a_segment_begins_at_its_least_revenue(spark):
    steps = [(-math.inf, "Occasional"), (100.0, "Regular"), (1000.0, "High Value"), (10000.0, "VIP")]
    for (_, below), (least, name) in zip(steps, steps[1:]):
        df = spark.createDataFrame([(math.nextafter(least, 0),), (least,)], "r double")
        assert [r.s for r in df.select(business.segment("r").alias("s")).collect()] == [below, name]


def test_customers_churn_after_a_quarter_without_orders(spark):
    flags = spark.range(200).select("id", business.churn_flag("id").alias("churned"))
    assert flags.filter("churned").agg(F.min("id"), F.count("*")).first() == (91, 109)
    assert spark.sql("select cast(null as int) as d").select(business.churn_flag("d").alias("c")).first().c is None
