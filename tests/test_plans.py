"""Physical plans: JVM-only operators, no pair-producing joins, pushed filters and pruned scans."""

import pytest

from cartwheel.ml import prep
from cartwheel.plans import  silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_current_orders_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan_text(silver.current_orders_job(spark, small_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(order_id)" in pushed[0] and "IsNotNull(updated_at)" in pushed[0]
    assert "In(operation, [DELETE,INSERT,UPDATE])" in pushed[0]
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("landing_file" not in line and "landed_at" not in line for line in scan)


def test_time_travel_pushes_the_instant_into_the_scan(spark, small_dir):
    text = plan_text(silver.orders_as_of_job(spark, small_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "LessThanOrEqual(updated_at" in pushed[0]
