"""The value forecast knows nothing from after its cutoff, and ranks customers well."""

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwheel.ml import value_forecast as V
from cartwheel.sources import tables
from cartwheel.sources.store import TableStore, list_dir


def test_later_rows_never_change_the_inputs(spark, data_dir):
    crm, changes, events = (tables.read_table(spark, data_dir, t) for t in (tables.CRM_EXPORTS, tables.ORDER_CHANGES, tables.WEB_EVENTS))
    before = F.lit(V.DEFAULT_CUTOFF).cast("timestamp")
    known = V.features_known_at(
        crm.filter(F.col("exported_at") < before), changes.filter(F.col("landed_at") < before),
        events.filter(F.col("landed_at") < before), V.DEFAULT_CUTOFF).drop("feature_timestamp")
    with_later = V.features_known_at(crm, changes, events, V.DEFAULT_CUTOFF).drop("feature_timestamp")
    assert known.count() > 100 and known.exceptAll(with_later).isEmpty() and with_later.exceptAll(known).isEmpty()


def test_revenue_of_the_following_quarter_only(spark):
    orders = spark.createDataFrame(
        [("a", "2024-10-01 00:00:00", 2, " 3.50 "), ("a", "2024-10-01 00:00:01", 2, " 3.50 "), ("a", "2025-01-01 00:00:00", 1, "1"),
         ("a", "2025-01-01 00:00:01", 1, "9"), ("b", "2024-12-01 00:00:00", 1, "n/a"), ("c", None, 1, "5")],
        "customer_id string, at string, quantity long, unit_price string").withColumn("created_at", F.col("at").cast("timestamp"))
    assert {r.customer_id: r.actual_revenue for r in V.revenue_after(orders, V.DEFAULT_CUTOFF).collect()} == {"a": 8.0, "b": None}


def test_the_best_fifth_holds_much_of_the_revenue(spark, scratch):
    store = TableStore(spark, scratch)
    rows = V.customer_value_forecast_job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", store=store).collect()
    test = sorted((r for r in rows if r.split == "test"), key=lambda r: -r.predicted_revenue)
    assert len(test) == math.ceil(0.2 * len(rows)) >= 500 and min(r.predicted_revenue for r in rows) >= 0
    assert sum(r.actual_revenue for r in test[: len(test) // 5]) >= 0.3 * sum(r.actual_revenue for r in test)
    (run,) = list_dir(spark, store.path("value_models"))
    assert len(PipelineModel.load(f"{store.path('value_models')}/{run}").stages) == 6
    error = store.read("value_model_errors").first().mean_absolute_error
    assert math.isclose(error, sum(abs(r.predicted_revenue - r.actual_revenue) for r in test) / len(test))


def test_few_odd_rows(spark, odd_dir):
    rows = V.customer_value_forecast_job(spark, odd_dir).collect()
    assert rows and all(r.predicted_revenue is not None and r.actual_revenue is not None for r in rows)
