"""Customer master, change feeds, point-in-time lookups and role-shaped views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.functions.calendar import as_timestamp
from cartwheel.operators import history as H
from cartwheel.operators.changes import change_feed, point_in_time_join, upsert
from cartwheel.operators.governance import ANALYST, ML_ENGINEER, secure_view
from cartwheel.plans import silver
from cartwheel.session import use_utc
from cartwheel.sources import tables

MASTER_COLUMNS = silver.CUSTOMER_FIELDS + ["last_export_at"]
ORDER_FEED_COLUMNS = list(H.ORDER_COLUMNS)

DEFAULT_CUSTOMER_T1, DEFAULT_CUSTOMER_T2 = "2024-07-01 00:00:00", "2025-01-01 00:00:00"
DEFAULT_ORDER_T1, DEFAULT_ORDER_T2 = "2024-06-01 00:00:00", "2024-07-01 00:00:00"

# Which roles may read clean-zone customer data.
CLEAN_ZONE_ACCESS = {ANALYST: True, ML_ENGINEER: False}
SECURE_CUSTOMER_COLUMNS = ["customer_id", "country", "signup_date", "age", "lifetime_value",
                           "email_masked", "phone_masked"]


def export_rows(crm: DataFrame) -> DataFrame:
    """CRM export rows keyed for the master: raw text fields and export time."""
    return crm.filter(F.col("customer_id").isNotNull()).select(
        *silver.CUSTOMER_FIELDS, F.col("exported_at").alias("last_export_at"), "export_file")


def merge_exports(master: DataFrame | None, exports: DataFrame) -> DataFrame:
    """Merge export rows into the master; newer exports win, repeats are no-ops."""
    cols = MASTER_COLUMNS + ["export_file"]
    return upsert(master, exports, "customer_id", ["last_export_at", "export_file"], cols)


def customer_master(crm: DataFrame, before=None) -> DataFrame:
    """The master after merging every export (or those exported before ``before``)."""
    rows = export_rows(crm)
    if before is not None:
        rows = rows.filter(F.col("last_export_at") < as_timestamp(before))
    return merge_exports(None, rows)


def customer_change_feed(crm: DataFrame, t1=DEFAULT_CUSTOMER_T1, t2=DEFAULT_CUSTOMER_T2) -> DataFrame:
    """Inserts, deletes and update images of the master between ``t1`` and ``t2``."""
    before = customer_master(crm, t1)
    after = customer_master(crm, t2)
    return change_feed(before, after, "customer_id", silver.CUSTOMER_FIELDS)


def order_change_feed(changes: DataFrame, t1=DEFAULT_ORDER_T1, t2=DEFAULT_ORDER_T2) -> DataFrame:
    """Orders added, removed and changed between two instants of the history."""
    before = silver.orders_as_of(changes, t1)
    after = silver.orders_as_of(changes, t2)
    return change_feed(before, after, "order_id", ORDER_FEED_COLUMNS)


def point_in_time_customer_orders(current: DataFrame, crm: DataFrame) -> DataFrame:
    """Each current order with the customer's CRM values known at order time."""
    spine = current.select("order_id", "customer_id", "created_at")
    feats = crm.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "exported_at", "export_file", "country", "lifetime_value", "email")
    joined = point_in_time_join(spine, feats, "customer_id", "created_at", "exported_at",
                                ["export_file"], ["country", "lifetime_value", "email"])
    return joined.select("order_id", "customer_id", "created_at", "known_at", "country",
                         "lifetime_value", "email")


def secure_customers(customers: DataFrame, role: str) -> DataFrame:
    """Masked customer records for analysts; nothing for roles without clean-zone access."""
    return secure_view(customers, role, SECURE_CUSTOMER_COLUMNS, CLEAN_ZONE_ACCESS)


# --------------------------------------------------------------------------
# Jobs over a landing folder
# --------------------------------------------------------------------------

def customer_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return customer_master(tables.crm_exports(spark, data_dir)).select(*MASTER_COLUMNS)


def customer_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return customer_change_feed(tables.crm_exports(spark, data_dir))


def order_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return order_change_feed(tables.order_changes(spark, data_dir))


def point_in_time_customer_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    current = silver.current_orders(tables.order_changes(spark, data_dir))
    return point_in_time_customer_orders(current, tables.crm_exports(spark, data_dir))


def secure_customer_view_job(spark: SparkSession, data_dir: str, role: str = ANALYST) -> DataFrame:
    use_utc(spark)
    customers, _ = silver.clean_customers(tables.crm_exports(spark, data_dir))
    return secure_customers(customers, role)
