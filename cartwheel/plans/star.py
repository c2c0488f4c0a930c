"""Star schema over current orders: one fact table and three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.functions.calendar import date_key, iso_day_of_week
from cartwheel.functions.parsing import plain_decimal
from cartwheel.operators.keys import surrogate_key
from cartwheel.plans import gold, silver
from cartwheel.session import use_utc
from cartwheel.sources import tables


def dim_customers(c360: DataFrame) -> DataFrame:
    return c360.select(surrogate_key("customer_id").alias("customer_key"), "customer_id",
                       "country", "signup_date", "age", "customer_segment")


def dim_products(current: DataFrame) -> DataFrame:
    agg = current.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"))
    return agg.select(surrogate_key("product_id").alias("product_key"), "product_id",
                      "first_order_at", "last_order_at", "orders")


def dim_dates(current: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order day, inclusive."""
    bounds = current.agg(F.min(F.to_date("created_at")).alias("lo"),
                         F.max(F.to_date("created_at")).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        iso_day_of_week(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start"))


def fact_order_lines(current: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per current order with keys into the customer, product and date dimensions."""
    known = customers.select("customer_id", surrogate_key("customer_id").alias("customer_key"))
    price = plain_decimal("unit_price")
    joined = current.join(known, "customer_id", "left")
    return joined.select(
        "order_id", "customer_key",
        surrogate_key("product_id").alias("product_key"),
        date_key("created_at").alias("date_key"),
        "quantity",
        price.cast("double").alias("unit_amount"),
        (F.col("quantity") * price).cast("double").alias("revenue"),
        "status")


def _current(spark, data_dir):
    use_utc(spark)
    return silver.current_orders(tables.order_changes(spark, data_dir))


def dim_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_customers(gold.customer_360_frame(spark, data_dir))


def dim_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_products(_current(spark, data_dir))


def dim_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_dates(_current(spark, data_dir))


def fact_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, _ = silver.clean_customers(tables.crm_exports(spark, data_dir))
    return fact_order_lines(_current(spark, data_dir), customers)
