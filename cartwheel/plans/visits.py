"""Reports that tie site and app visits to orders: durations, abandoned carts, channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.functions.business import as_money, line_revenue, ratio
from cartwheel.functions.calendar import month_start
from cartwheel.functions.parsing import event_time, truncated_int
from cartwheel.operators import history as H
from cartwheel.plans import silver
from cartwheel.session import use_utc
from cartwheel.sources import tables
from cartwheel.sources.store import TableStore

UNKNOWN_DEVICE = "unknown"


def device_class(device) -> F.Column:
    """Device in lower case without outer spaces; missing or empty gives ``unknown``."""
    return F.coalesce(F.nullif(F.lower(F.trim(device)), F.lit("")), F.lit(UNKNOWN_DEVICE))


def session_duration_profile(landed: DataFrame) -> DataFrame:
    """Per day and device: readable and unreadable durations, exact median and 95th percentile.

    A redelivered reading counts once. A session lasts as long as its greatest
    reading. Percentiles are ranks over counts per distinct duration, so a busy
    day is reduced before it meets in one place.
    """
    readings = (landed.filter("event_id IS NOT NULL AND session_id IS NOT NULL "
                              "AND session_duration_seconds IS NOT NULL")
                .select("event_id", "session_id", F.to_date(event_time("event_timestamp")).alias("event_date"),
                        device_class(F.col("device")).alias("device"), "session_duration_seconds")
                .filter("event_date IS NOT NULL").distinct()
                .withColumn("seconds", truncated_int("session_duration_seconds")))
    sessions = readings.groupBy("event_date", "device", "session_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("seconds").isNull()).alias("unparseable"),
        F.max("seconds").alias("seconds"))
    durations = sessions.groupBy("event_date", "device", "seconds").agg(
        F.sum("readings").alias("readings"), F.sum("unparseable").alias("unparseable"),
        F.count("seconds").alias("n"))
    day = Window.partitionBy("event_date", "device")
    ranked = durations.withColumns({"upto": F.sum("n").over(day.orderBy("seconds")), "of": F.sum("n").over(day)})

    def at_share(percent: int):
        reached = F.col("upto") * 100 >= F.col("of") * percent
        return F.min(F.when(reached, F.col("seconds")))

    return ranked.groupBy("event_date", "device").agg(
        F.sum("readings").alias("readings"), F.sum("unparseable").alias("unparseable"),
        ratio(F.sum("unparseable"), F.sum("readings")).alias("unparseable_share"),
        F.sum("n").alias("sessions"),
        at_share(50).alias("median_seconds"), at_share(95).alias("p95_seconds"))


def cart_abandonment_daily(app_events: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day and device: app visits with something in the cart, and those without an order.

    A visit is abandoned on a day when none of its cart users ordered that day;
    an order that was cancelled or deleted later still counts.
    """
    carts = (app_events.filter(F.col("action") == "add_to_cart")
             .select("event_date", "user_id", F.col("properties")["session_id"].alias("session_id"),
                     device_class(F.col("properties")["device"]).alias("device"))
             .filter("session_id IS NOT NULL").distinct())
    buyers = (changes.filter(F.col("operation").isin(H.INSERT, H.UPDATE) & F.col("order_id").isNotNull())
              .select(F.col("customer_id").alias("user_id"), F.to_date("created_at").alias("event_date"))
              .filter("user_id IS NOT NULL AND event_date IS NOT NULL").distinct()
              .withColumn("ordered", F.lit(True)))
    visits = carts.join(buyers, ["user_id", "event_date"], "left").groupBy("event_date", "session_id").agg(
        F.collect_set("device").alias("devices"), F.max(F.coalesce("ordered", F.lit(False))).alias("ordered"))
    return (visits.select("event_date", F.explode("devices").alias("device"), "ordered")
            .groupBy("event_date", "device").agg(
                F.count(F.lit(1)).alias("cart_sessions"), F.count_if(~F.col("ordered")).alias("abandoned_sessions"))
            .withColumn("abandonment_rate", ratio(F.col("abandoned_sessions"), F.col("cart_sessions"))))


def credited_orders(current: DataFrame, stream_events: DataFrame) -> DataFrame:
    """Every order with the channel and time of its customer's latest earlier touch.

    Orders and touches of a customer lie in one ordered sequence, and each order
    takes the last touch before it. Only the touch that wins a moment is kept,
    and a window spills, so a busy customer needs no memory of its own.
    """
    touches = (stream_events.select(F.col("user_id").alias("customer_id"), F.col("kinesis_timestamp").alias("at"),
                                    "sequence_number", F.col("properties")["ref"].alias("channel"))
               .filter("channel IS NOT NULL").groupBy("customer_id", "at")
               .agg(F.max(F.struct("sequence_number", "channel")).alias("best"))
               .select("customer_id", "at", F.struct(F.col("best.channel").alias("channel"),
                                                     F.col("at").alias("touched_at")).alias("touch")))
    placeable = F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
    orders = current.withColumns({"at": F.col("created_at"), "is_order": F.lit(True)})
    both = orders.filter(placeable).unionByName(touches, allowMissingColumns=True)
    before = Window.partitionBy("customer_id").orderBy("at", F.col("is_order").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("touch", F.last("touch", ignorenulls=True).over(before)).filter("is_order")
    out = placed.unionByName(orders.filter(~placeable), allowMissingColumns=True)
    return out.select(*current.columns, "touch.channel", "touch.touched_at")


def order_channel_attribution(credited: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per order month and channel; NULL is no known channel."""
    return credited.groupBy(month_start("created_at").alias("order_month"), "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"),
        as_money(F.sum(line_revenue())).alias("revenue"))


def session_duration_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return session_duration_profile(tables.web_events(spark, data_dir))


def cart_abandonment_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    app_events = silver.stream_events(tables.app_stream_records(spark, data_dir))
    return cart_abandonment_daily(app_events, tables.order_changes(spark, data_dir))


def order_channel_attribution_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the channel of every order as table ``order_channels`` and sum it up."""
    use_utc(spark)
    store = store or TableStore.for_run(spark)
    credited = credited_orders(silver.current_orders(tables.order_changes(spark, data_dir)),
                               silver.stream_events(tables.stream_records(spark, data_dir)))
    path = store.replace(credited, "order_channels", comment="Orders with the channel that last brought the customer")
    return order_channel_attribution(spark.read.parquet(path))
