"""Churn-model jobs over a landing folder: one function per step of the training run.

The training jobs, cross-validation and the run log always train anew. The jobs that show
one step (evaluation, scoring, importances, registration) look at the latest
run of this process when it was trained on exactly the same feature values,
and train when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.ml import prep, train
from cartwheel.sources.store import TableStore, written

# The latest run and the contents of the features that it was trained on.
_latest: tuple[tuple, train.TrainingRun] | None = None


def _contents(features: DataFrame) -> tuple:
    """Row count and sum of row hashes over the columns that training reads."""
    columns = ["customer_id", "is_churned", *prep.NUMERIC, *prep.CATEGORICAL]
    row_hash = F.xxhash64(*columns).cast("decimal(20,0)")
    return tuple(features.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written once: training reads it several times."""
    return written(prep.features_frame(spark, data_dir), "customer-features")


def _new_run(spark: SparkSession, features: DataFrame, store: TableStore) -> train.TrainingRun:
    global _latest
    contents = _contents(features)
    run = train.train_run(spark, features, store)
    _latest = (contents, run)
    return run


def _run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> train.TrainingRun:
    features = _features(spark, data_dir)
    if _latest is not None and _latest[0] == _contents(features):
        return _latest[1]
    return _new_run(spark, features, store or TableStore.for_run(spark))


def churn_gbt_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _new_run(spark, _features(spark, data_dir), TableStore.for_run(spark))
    return train.train_summary(spark, run)


def churn_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _new_run(spark, _features(spark, data_dir), TableStore.for_run(spark))
    cv = train.run_cross_validation(run)
    return spark.createDataFrame(cv, "fold INT, validation_rows BIGINT, roc_auc DOUBLE")


def churn_batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    scored = train.score(run.model, prep.features_frame(spark, data_dir))
    return scored.select("customer_id", "prediction", "probability")


def churn_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = train.evaluate(_run(spark, data_dir))
    rows = [(k, None if v is None else float(v)) for k, v in metrics.items()]
    return spark.createDataFrame(rows, "metric STRING, value DOUBLE")


def churn_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.for_run(spark)
    run = _run(spark, data_dir, store)
    train.write_importances(spark, run, store)
    return train.importance_table(spark, run.model)


def training_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.for_run(spark)
    run = _new_run(spark, _features(spark, data_dir), store)
    cv = train.run_cross_validation(run)
    rows = train.run_log_rows(run, cv, train.evaluate(run), train.importances(run.model))
    return train.append_run_log(spark, store, rows)


def model_version_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.for_run(spark)
    run = _run(spark, data_dir, store)
    train.register_version(spark, store, run)
    return train.versions_table(spark, store).select(
        "model_name", "version", "run_id", "input_schema", "output_schema", "stage", "registered_at")


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.for_run(spark)
    run = _run(spark, data_dir, store)
    train.register_version(spark, store, run)
    train.promote(spark, store, run, train.evaluate(run)["roc_auc"])
    return train.versions_table(spark, store).select("model_name", "version", "run_id", "stage")


RUN_SCHEMA = ("run_id STRING, training_rows BIGINT, test_rows BIGINT, cv_roc_auc_mean DOUBLE, "
              "cv_roc_auc_std DOUBLE, roc_auc DOUBLE, f1 DOUBLE, precision DOUBLE, recall DOUBLE, "
              "model_version INT, stage STRING")


def churn_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.for_run(spark)
    out = train.training_job(spark, _features(spark, data_dir), store)
    cols = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(out[c] for c in cols)], RUN_SCHEMA)


def baseline_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    results = train.select_baseline(run)
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    rows = [(t, d, m, (t, d) == best[:2]) for t, d, m in results]
    return spark.createDataFrame(rows, "trees INT, max_depth INT, cv_roc_auc_mean DOUBLE, chosen BOOLEAN")
