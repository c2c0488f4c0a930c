"""What each customer will spend in the quarter after a cutoff, from what was known at that time.

Inputs are the customer features as they stood at the cutoff: only rows that had landed by then count, so
changes and events that came late don't leak into them. Most customers spend nothing in a quarter, and a
few spend much. A random forest takes that as it is: its forecasts are means of what similar customers
spent. Returns can make those negative; the forecast is 0 then.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.functions.business import line_revenue
from cartwheel.ml import prep
from cartwheel.ml.train import preparation, sized
from cartwheel.plans import gold, silver
from cartwheel.session import use_utc
from cartwheel.sources import tables
from cartwheel.sources.store import TableStore, new_run_id, written

DEFAULT_CUTOFF = "2024-10-01"
HORIZON_DAYS = 92
TREES, DEPTH, LEAF_ROWS = 100, 6, 10


def features_known_at(crm: DataFrame, changes: DataFrame, events: DataFrame, cutoff: str) -> DataFrame:
    """Customer features as of the cutoff's date, from rows that had landed before it (UTC)."""
    before = F.lit(cutoff).cast("timestamp")
    customers, _ = silver.clean_customers(crm.filter(F.col("exported_at") < before))
    clean, _ = silver.clean_events(events.filter(F.col("landed_at") < before))
    current = silver.current_orders(changes.filter(F.col("landed_at") < before))
    return gold.customer_features(gold.customer_360(customers, current, clean, cutoff), cutoff)


def revenue_after(current: DataFrame, cutoff: str, days: int = HORIZON_DAYS) -> DataFrame:
    """(customer_id, actual_revenue) of orders placed after the cutoff and at most ``days`` days later."""
    start = F.lit(cutoff).cast("timestamp")
    placed = (F.col("created_at") > start) & (F.col("created_at") <= start + F.make_dt_interval(F.lit(days)))
    return current.filter(placed).groupBy("customer_id").agg(F.sum(line_revenue()).cast("double").alias("actual_revenue"))


def forecast_rows(features: DataFrame, revenue: DataFrame) -> DataFrame:
    """The features with ``actual_revenue`` and ``split``: a fifth of the customers, chosen by a hash, for the test."""
    parts = prep.stratified_split(features.withColumn("is_churned", F.lit(False))).select("customer_id", "split")
    return features.join(parts, "customer_id").join(revenue, "customer_id", "left").withColumn(
        "actual_revenue", F.coalesce("actual_revenue", F.lit(0.0)))


def fit_forecast(rows: DataFrame, seed: int = prep.SEED) -> PipelineModel:
    """Preparation and forest as one model, fitted to the rows for training."""
    forest = RandomForestRegressor(
        labelCol="actual_revenue", predictionCol="predicted_revenue", numTrees=TREES, maxDepth=DEPTH,
        minInstancesPerNode=LEAF_ROWS, seed=seed)
    return Pipeline(stages=[*preparation(), forest]).fit(sized(rows.filter("split = 'train'")))


def customer_value_forecast_job(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                                store: TableStore | None = None) -> DataFrame:
    """Fit and save the model, keep its mean absolute error, and forecast every customer's spending."""
    use_utc(spark)
    store = store or TableStore.for_run(spark)
    changes = tables.order_changes(spark, data_dir)
    features = features_known_at(tables.crm_exports(spark, data_dir), changes, tables.web_events(spark, data_dir), cutoff)
    rows = written(forecast_rows(features, revenue_after(silver.current_orders(changes), cutoff)), "forecast-rows")
    run = new_run_id()
    model = fit_forecast(rows)
    model.save(f"{store.path('value_models')}/{run}")
    forecast = written(model.transform(rows).select(
        "customer_id", "split", "actual_revenue",
        F.greatest("predicted_revenue", F.lit(0.0)).alias("predicted_revenue")), "value-forecast")
    error = forecast.filter("split = 'test'").agg(
        F.lit(run).alias("run_id"), F.avg(F.abs(F.col("predicted_revenue") - F.col("actual_revenue"))).alias("mean_absolute_error"))
    store.append(error, "value_model_errors")
    return forecast
