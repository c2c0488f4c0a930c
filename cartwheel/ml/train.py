"""Churn model: fit, cross-validate, evaluate, record, register and promote.

The model is one Spark ML ``PipelineModel``: category indexing, exact median
imputation, population scaling, vector assembly and gradient-boosted trees,
all fitted on training rows only and saved together. Fold fits run as
concurrent Spark jobs from driver threads; no step gathers rows onto the
driver. ``train_run`` always fits anew and returns a ``TrainingRun``; the
evaluation, scoring and registration steps take that run as an argument.
"""

from __future__ import annotations

import json
import statistics
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.ml import prep, stats
from cartwheel.ml.stages import MedianImputer, PopulationScaler
from cartwheel.sources.store import TableStore, path_exists

MODEL_NAME = "customer_churn_classifier"
# Boosting checkpoints its running predictions this often, into the shared
# checkpoint folder, so the lineage of 200 rounds stays short.
CHECKPOINT_EVERY = 20
PROMOTION_AUC = 0.80
STAGING, NO_STAGE = "Staging", "None"


@dataclass(frozen=True)
class GbtSettings:
    trees: int = 200
    depth: int = 5
    rate: float = 0.05
    subsample: float = 0.8
    min_split: int = 20
    seed: int = 42


def preparation() -> list:
    """Stages that turn a customer's thirteen inputs into one vector ``features``."""
    filled = ", ".join(f"coalesce({c}, '{prep.UNKNOWN}') AS {c}__filled" for c in prep.CATEGORICAL)
    fill = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    index = StringIndexer(inputCols=[f"{c}__filled" for c in prep.CATEGORICAL], outputCols=prep.ENCODED,
                          stringOrderType="alphabetAsc", handleInvalid="keep")
    imputed = [f"{c}__imp" for c in prep.FEATURES]
    scaled = [f"{c}__std" for c in prep.FEATURES]
    impute = MedianImputer(inputCols=prep.FEATURES, outputCols=imputed)
    scale = PopulationScaler(inputCols=imputed, outputCols=scaled)
    return [fill, index, impute, scale, VectorAssembler(inputCols=scaled, outputCol="features", handleInvalid="keep")]


def churn_pipeline(settings: GbtSettings = GbtSettings()) -> Pipeline:
    """The churn model's preparation and classifier as one estimator."""
    gbt = GBTClassifier(featuresCol="features", labelCol=prep.LABEL, maxIter=settings.trees,
                        maxDepth=settings.depth, stepSize=settings.rate,
                        subsamplingRate=settings.subsample,
                        minInstancesPerNode=max(1, settings.min_split // 2), seed=settings.seed,
                        checkpointInterval=CHECKPOINT_EVERY)
    return Pipeline(stages=[*preparation(), gbt])


def _training_rows(df: DataFrame) -> DataFrame:
    """Training input with the label as double."""
    return df.withColumn(prep.LABEL, F.col(prep.LABEL).cast("double"))


ROWS_PER_PARTITION = 100_000


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in about one partition per ``rows_per_partition`` rows.

    Boosting runs several small jobs per tree; on inputs that fit one task,
    fewer partitions mean fewer tasks per job, and concurrent fits stop
    competing for cores. Large inputs still spread over the cluster.
    """
    n = df.count()
    return df.repartition(max(1, -(-n // rows_per_partition)))


def fit(train: DataFrame, settings: GbtSettings = GbtSettings()) -> PipelineModel:
    return churn_pipeline(settings).fit(_training_rows(train))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``probability`` of churn and ``prediction`` (1 above one half) per row."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability", prob) \
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def auc_of(scored: DataFrame) -> float | None:
    return stats.roc_auc(scored, "probability", prep.LABEL)[2]


def first_trees(model: PipelineModel, trees: int) -> PipelineModel:
    """The model that a fit with fewer trees gives: each tree depends only on those before it."""
    gbt = model.stages[-1]
    fewer = GBTClassificationModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.GBTClassificationModel", gbt.uid,
        gbt._java_obj.trees()[:trees], gbt._java_obj.treeWeights()[:trees]))
    return PipelineModel([*model.stages[:-1], fewer])


def cross_validate_sizes(train: DataFrame, settings: GbtSettings, sizes: list[int], folds: int = prep.FOLDS,
                         parallelism: int = prep.FOLDS) -> dict[int, list[tuple[int, int, float]]]:
    """Cross-validation for several numbers of trees, with one fit for each fold."""
    dealt = sized(prep.stratified_folds(train, folds)).cache()

    def one(k: int):
        model = fit(dealt.filter(F.col("fold") != k).drop("fold"), replace(settings, trees=max(sizes)))
        held = dealt.filter(F.col("fold") == k).drop("fold")
        rows = held.count()
        return {n: (k, rows, auc_of(score(model if n == max(sizes) else first_trees(model, n), held))) for n in sizes}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, range(1, folds + 1)))
    dealt.unpersist()
    return {n: sorted(result[n] for result in results) for n in sizes}


def cross_validate(train: DataFrame, settings: GbtSettings = GbtSettings(),
                   folds: int = prep.FOLDS, parallelism: int = prep.FOLDS) -> list[tuple[int, int, float]]:
    """(fold, validation rows, ROC AUC) of fits on the other folds, preparation refitted."""
    return cross_validate_sizes(train, settings, [settings.trees], folds, parallelism)[settings.trees]


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Split-gain importance of each feature, normalised to sum to one."""
    gbt = model.stages[-1]
    values = gbt.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    return [(name, v / total) for name, v in zip(prep.FEATURES, values)]


def importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    ranked = sorted(importances(model), key=lambda kv: (-kv[1], kv[0]))
    rows = [(name, float(v), i + 1, f"fi_{name}" if i < 10 else None,
             round(float(v), 4) if i < 10 else None) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE, rank INT, "
                                       "metric_name STRING, metric_value DOUBLE")


# --------------------------------------------------------------------------
# One training run
# --------------------------------------------------------------------------

@dataclass
class TrainingRun:
    run_id: str
    model: PipelineModel
    model_path: str
    split: DataFrame
    training_rows: int
    test_rows: int
    settings: GbtSettings
    # Cross-validation results by the settings of their fits.
    validated: dict[GbtSettings, list[tuple[int, int, float]]] = field(default_factory=dict)


def train_run(spark: SparkSession, features: DataFrame, store: TableStore,
              settings: GbtSettings = GbtSettings()) -> TrainingRun:
    """Split, fit on the training part and save the model, under a new run id."""
    split = prep.stratified_split(features)
    split_path = store.replace(split, "churn_split")
    split = spark.read.parquet(split_path)
    train = sized(split.filter(F.col("split") == "train")).cache()
    test_rows = split.filter(F.col("split") == "test").count()
    model = fit(train, settings)
    run_id = uuid.uuid4().hex
    model_path = store.path(f"models/{run_id}")
    model.save(model_path)
    run = TrainingRun(run_id, PipelineModel.load(model_path), model_path, split, train.count(), test_rows,
                      settings)
    train.unpersist()
    return run


def run_cross_validation(run: TrainingRun, settings: GbtSettings | None = None) -> list[tuple[int, int, float]]:
    """Cross-validation of a run's training part, computed once per run and settings."""
    settings = settings or run.settings
    if settings not in run.validated:
        run.validated[settings] = cross_validate(run.split.filter(F.col("split") == "train"), settings)
    return run.validated[settings]


def train_summary(spark: SparkSession, run: TrainingRun) -> DataFrame:
    train = run.split.filter(F.col("split") == "train")
    auc = auc_of(score(run.model, train))
    return spark.createDataFrame(
        [(run.settings.trees, run.settings.depth, run.settings.rate, run.training_rows, auc)],
        "trees INT, max_depth INT, learning_rate DOUBLE, training_rows BIGINT, train_roc_auc DOUBLE")


def evaluate(run: TrainingRun) -> dict:
    """Held-out ROC AUC, precision, recall, F1 and row count."""
    test = score(run.model, run.split.filter(F.col("split") == "test")).cache()
    auc = auc_of(test)
    c = stats.confusion(test, F.col("prediction") == 1, prep.LABEL)
    precision, recall, f1 = stats.precision_recall_f1(c)
    test.unpersist()
    return {"roc_auc": auc, "precision": precision, "recall": recall, "f1": f1,
            "test_rows": float(run.test_rows)}


def write_importances(spark: SparkSession, run: TrainingRun, store: TableStore) -> str:
    """Write the sorted importances as a CSV file with a header."""
    table = importance_table(spark, run.model).orderBy("rank").select("feature", "importance")
    path = store.path(f"feature_importance/{run.run_id}")
    table.coalesce(1).write.mode("errorifexists").option("header", "true").csv(path)
    return path


# --------------------------------------------------------------------------
# Run log, registry, promotion
# --------------------------------------------------------------------------

def run_log_rows(run: TrainingRun, cv: list[tuple[int, int, float]], evaluation: dict,
                 top: list[tuple[str, float]]) -> list[tuple[str, str, str, str]]:
    params = {"n_estimators": run.settings.trees, "max_depth": run.settings.depth,
              "learning_rate": run.settings.rate, "training_rows": run.training_rows,
              "test_rows": run.test_rows, "features": ",".join(prep.FEATURES)}
    aucs = [a for _, _, a in cv]
    metrics = {"cv_roc_auc_mean": statistics.fmean(aucs) if aucs else None,
               "cv_roc_auc_std": statistics.pstdev(aucs) if aucs else None}
    metrics.update({k: evaluation[k] for k in ("roc_auc", "f1", "precision", "recall")})
    ranked = sorted(top, key=lambda kv: (-kv[1], kv[0]))[:10]
    metrics.update({f"fi_{name}": round(v, 4) for name, v in ranked})
    rows = [(run.run_id, "param", k, str(v)) for k, v in params.items()]
    rows += [(run.run_id, "metric", k, None if v is None else repr(float(v))) for k, v in metrics.items()]
    return rows


def append_run_log(spark: SparkSession, store: TableStore, rows) -> DataFrame:
    df = spark.createDataFrame(rows, "run_id STRING, kind STRING, name STRING, value STRING")
    store.append(df, "training_run_log")
    return spark.read.parquet(store.path("training_run_log"))


VERSION_SCHEMA = ("model_name STRING, version INT, run_id STRING, input_schema STRING, "
                  "output_schema STRING, stage STRING, registered_at TIMESTAMP")
STAGE_SCHEMA = "model_name STRING, version INT, run_id STRING, stage STRING, changed_at TIMESTAMP"


def _table_or_empty(spark: SparkSession, store: TableStore, name: str, schema: str) -> DataFrame:
    if path_exists(spark, store.path(name)):
        return spark.read.parquet(store.path(name))
    return spark.createDataFrame([], schema)


def register_version(spark: SparkSession, store: TableStore, run: TrainingRun) -> int:
    """Append a new version of the model with its input and output schema."""
    versions = _table_or_empty(spark, store, "model_versions", VERSION_SCHEMA)
    latest = versions.filter(F.col("model_name") == MODEL_NAME).agg(F.max("version")).first()[0] or 0
    version = int(latest) + 1
    inputs = json.dumps([{"name": c, "type": "double"} for c in prep.FEATURES])
    outputs = json.dumps([{"name": "prediction", "type": "integer"}])
    run.model.save(store.path(f"registry/{MODEL_NAME}/{version}"))
    row = spark.createDataFrame([(MODEL_NAME, version, run.run_id, inputs, outputs, NO_STAGE)],
                                "model_name STRING, version INT, run_id STRING, input_schema STRING, "
                                "output_schema STRING, stage STRING") \
        .withColumn("registered_at", F.current_timestamp())
    store.append(row, "model_versions")
    return version


def versions_table(spark: SparkSession, store: TableStore) -> DataFrame:
    """Registered versions with their current stage (latest stage change wins)."""
    versions = _table_or_empty(spark, store, "model_versions", VERSION_SCHEMA)
    changes = _table_or_empty(spark, store, "model_stage_changes", STAGE_SCHEMA)
    latest = changes.groupBy("model_name", "version").agg(
        F.max_by("stage", "changed_at").alias("__stage"))
    return versions.join(latest, ["model_name", "version"], "left") \
        .withColumn("stage", F.coalesce("__stage", "stage")).drop("__stage")


def promote(spark: SparkSession, store: TableStore, run: TrainingRun, roc_auc: float | None,
            threshold: float = PROMOTION_AUC) -> str:
    """Move this run's version to Staging when its held-out AUC is above the threshold."""
    if roc_auc is None or not roc_auc > threshold:
        return NO_STAGE
    mine = versions_table(spark, store).filter(F.col("run_id") == run.run_id) \
        .select("model_name", "version", "run_id")
    store.append(mine.withColumn("stage", F.lit(STAGING)).withColumn("changed_at", F.current_timestamp()),
                 "model_stage_changes")
    return STAGING


def training_job(spark: SparkSession, features: DataFrame, store: TableStore,
                 settings: GbtSettings = GbtSettings()) -> dict:
    """The daily training job; returns the run's summary values."""
    run = train_run(spark, features, store, settings)
    with ThreadPoolExecutor(max_workers=2) as pool:
        cv_future = pool.submit(run_cross_validation, run)
        evaluation = evaluate(run)
        cv = cv_future.result()
    write_importances(spark, run, store)
    append_run_log(spark, store, run_log_rows(run, cv, evaluation, importances(run.model)))
    version = register_version(spark, store, run)
    stage = promote(spark, store, run, evaluation["roc_auc"])
    aucs = [a for _, _, a in cv]
    return {"run_id": run.run_id, "training_rows": run.training_rows, "test_rows": run.test_rows,
            "cv_roc_auc_mean": statistics.fmean(aucs), "cv_roc_auc_std": statistics.pstdev(aucs),
            "roc_auc": evaluation["roc_auc"], "f1": evaluation["f1"], "precision": evaluation["precision"],
            "recall": evaluation["recall"], "model_version": version, "stage": stage}


def select_baseline(run: TrainingRun, grid=((50, 3), (50, 5), (200, 3), (200, 5)),
                    parallelism: int = 4) -> list[tuple[int, int, float]]:
    """Mean cross-validated AUC of each (trees, depth) candidate on a run's training part.

    Candidates of one depth share their fits, as the smaller ones are the first trees of the largest.
    """
    candidates = [replace(run.settings, trees=trees, depth=depth) for trees, depth in grid]

    def validate(depth: int) -> None:
        missing = [s for s in candidates if s.depth == depth and s not in run.validated]
        if missing:
            found = cross_validate_sizes(run.split.filter(F.col("split") == "train"), missing[0], [s.trees for s in missing])
            run.validated.update({s: found[s.trees] for s in missing})

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(validate, {s.depth for s in candidates}))
    return [(s.trees, s.depth, statistics.fmean(a for _, _, a in run.validated[s])) for s in candidates]
