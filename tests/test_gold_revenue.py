from cartwheel.plans import reference_sql, silver
from tests.conftest import assert_same_rows, duck

DAILY_COLUMNS = ["order_date", "total_revenue", "total_orders", "unique_customers",
                 "avg_order_value", "completed_revenue", "refunded_revenue", "refund_count",
                 "refund_rate"]


def test_current_orders_match_sql(spark, data_dir):
    df = silver.current_orders_job(spark, data_dir)
    assert_same_rows(df, duck(data_dir), reference_sql.load_sql("current_orders"))
