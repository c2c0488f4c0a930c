"""Preparation and evaluation of the churn data, as DataFrame jobs.

These steps are deterministic given the feature table: class balance,
categorical codes, the stratified split and folds, medians and scaling,
and metrics of fixed scores.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.ml import stats
from cartwheel.plans import gold, silver
from cartwheel.session import use_utc
from cartwheel.sources import tables

LABEL = "label"
UNKNOWN = "Unknown"
CATEGORICAL = list(gold.FEATURE_CATEGORICAL)
NUMERIC = list(gold.FEATURE_NUMERIC)
ENCODED = [f"{c}_enc" for c in CATEGORICAL]
# The thirteen model inputs, categorical codes last.
FEATURES = NUMERIC + ENCODED
SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


def labelled(features: DataFrame) -> DataFrame:
    """Rows with a churn label, with ``label`` 1 for churned and 0 otherwise."""
    return features.filter(F.col("is_churned").isNotNull()) \
        .withColumn(LABEL, F.col("is_churned").cast("int"))


def class_balance(features: DataFrame) -> DataFrame:
    rows = labelled(features).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return rows.select(F.col(LABEL).alias("label"), "rows",
                       (F.col("rows").cast("double") / total.cast("double")).alias("share"))


def filled_categories(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL})


def category_codes(df: DataFrame) -> DataFrame:
    """Codes 0..k-1 of each categorical feature's distinct values, in code-point order."""
    filled = filled_categories(df)
    parts = [filled.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("feature", F.lit(c)) for c in CATEGORICAL]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    code = F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1
    return values.select("feature", "value", code.cast("int").alias("code"), "rows")


def encode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``<feature>_enc`` columns from a codes table (one row per category value)."""
    out = filled_categories(df)
    for c in CATEGORICAL:
        lookup = codes.filter(F.col("feature") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"{c}_enc"))
        out = out.join(F.broadcast(lookup), c, "left")
    return out


def _order_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("customer_id"))


def stratified_split(features: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Seeded hold-out split with each class's share kept in both parts.

    ``ceil(test_share * n)`` rows go to test, allotted to the classes in
    proportion to their sizes (largest remainder). Within a class, rows are
    ordered by a seeded hash of the customer id, so the split depends only on
    the seed and the ids, not on partitioning.
    """
    rows = labelled(features)
    sizes = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = math.ceil(test_share * sum(sizes.values()))
    quota = stats.allocate(total, sizes)
    ranked = stats.positions(rows.withColumn("__h", _order_key(seed)), [LABEL], ["__h", "customer_id"])
    limit = F.lit(None).cast("long")
    for label, q in quota.items():
        limit = F.when(F.col(LABEL) == label, F.lit(q)).otherwise(limit)
    split = F.when(F.col(stats.POSITION) < limit, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("__h", stats.POSITION)


def stratified_folds(train: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` (1..folds): each class is dealt round-robin in seeded hash order."""
    ranked = stats.positions(train.withColumn("__h", _order_key(seed + 1)), [LABEL], ["__h", "customer_id"])
    return ranked.withColumn("fold", (F.col(stats.POSITION) % folds + 1).cast("int")) \
        .drop("__h", stats.POSITION)


def prepared(features: DataFrame) -> DataFrame:
    """Labelled rows with both categorical codes (codes fitted on these rows)."""
    rows = labelled(features)
    return encode(rows, category_codes(rows))


def median_table(spark: SparkSession, df: DataFrame, exact: bool = True) -> DataFrame:
    found = stats.exact_medians(df, FEATURES) if exact else stats.approx_medians(df, FEATURES)
    rows = [(c, None if found[c][0] is None else float(found[c][0]), int(found[c][1])) for c in FEATURES]
    return spark.createDataFrame(rows, "feature STRING, median DOUBLE, nulls_filled BIGINT")


def imputed(df: DataFrame, medians: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) if medians[c] is not None
                           else F.col(c).cast("double") for c in FEATURES})


def standardization_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    medians = {c: m for c, (m, _) in stats.exact_medians(df, FEATURES).items()}
    ms = stats.mean_std(imputed(df, medians), FEATURES)
    rows = [(c, ms[c][0], ms[c][1], ms[c][1] if ms[c][1] else 1.0) for c in FEATURES]
    return spark.createDataFrame(rows, "feature STRING, mean DOUBLE, std DOUBLE, scale DOUBLE")


def roc_auc_table(spark: SparkSession, features: DataFrame, score: str = "account_age_days") -> DataFrame:
    p, n, auc = stats.roc_auc(labelled(features), score, LABEL)
    return spark.createDataFrame([(score, p, n, auc)],
                                 "score_column STRING, positives BIGINT, negatives BIGINT, roc_auc DOUBLE")


def threshold_metrics(spark: SparkSession, features: DataFrame, score: str = "days_since_last_order",
                      threshold: float = 60.0) -> DataFrame:
    c = stats.confusion(labelled(features), F.col(score) >= F.lit(threshold), LABEL)
    precision, recall, f1 = stats.precision_recall_f1(c)
    return spark.createDataFrame(
        [(score, float(threshold), c["tp"], c["fp"], c["fn"], c["tn"], precision, recall, f1)],
        "score_column STRING, threshold DOUBLE, tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT, "
        "precision DOUBLE, recall DOUBLE, f1 DOUBLE")


PSI_BINS = 10
PSI_FLOOR = 0.0001
PSI_ALERT = 0.2


def feature_drift(features: DataFrame, customers: DataFrame, split_date: str = "2024-01-01",
                  end_date: str = "2025-01-01") -> DataFrame:
    """Population stability index per numeric feature: current vs baseline signups.

    Without customers in one of the groups there is nothing to compare: psi and ``drifted`` are NULL.
    """
    signup = customers.select("customer_id", "signup_date")
    rows = features.join(signup, "customer_id").filter(F.col("signup_date").isNotNull())
    group = F.when(F.col("signup_date") < F.to_date(F.lit(split_date)), F.lit("baseline")) \
        .when(F.col("signup_date") < F.to_date(F.lit(end_date)), F.lit("current"))
    long = rows.withColumn("__g", group).filter(F.col("__g").isNotNull()).select(
        "__g", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                                   for c in NUMERIC])).alias("kv")).select("__g", "kv.feature", "kv.v")
    bounds = long.filter(F.col("__g") == "baseline").groupBy("feature").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width * F.lit(PSI_BINS))
    bin_ = F.when(F.col("v").isNull(), F.lit(-1)) \
        .when(F.col("lo").isNull() | (F.col("hi") == F.col("lo")), F.lit(0)) \
        .otherwise(F.least(F.greatest(raw_bin, F.lit(0)), F.lit(PSI_BINS - 1))).cast("int")
    binned = long.join(F.broadcast(bounds), "feature", "left").withColumn("bin", bin_)
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("__g") == "baseline").alias("b"), F.count_if(F.col("__g") == "current").alias("c"))
    sizes = long.groupBy("feature").agg(F.count_if(F.col("__g") == "baseline").alias("baseline_rows"),
                                        F.count_if(F.col("__g") == "current").alias("current_rows"))
    grid = sizes.select("feature", "baseline_rows", "current_rows",
                        F.explode(F.sequence(F.lit(-1), F.lit(PSI_BINS - 1))).alias("bin"))
    full = grid.join(counts, ["feature", "bin"], "left").fillna(0, ["b", "c"])
    share_b = F.try_divide(F.col("b").cast("double"), F.col("baseline_rows").cast("double"))
    share_c = F.try_divide(F.col("c").cast("double"), F.col("current_rows").cast("double"))
    sb = F.when(share_b == 0, F.lit(PSI_FLOOR)).otherwise(share_b)
    sc = F.when(share_c == 0, F.lit(PSI_FLOOR)).otherwise(share_c)
    terms = full.withColumn("term", (sc - sb) * F.log(sc / sb))
    out = terms.groupBy("feature", "baseline_rows", "current_rows").agg(F.sum("term").alias("psi"))
    return out.withColumn("drifted", F.col("psi") > F.lit(PSI_ALERT)) \
        .select("feature", "baseline_rows", "current_rows", "psi", "drifted")


def ab_comparison(features: DataFrame) -> DataFrame:
    """Churn by hash-assigned variant with a pooled two-proportion z statistic."""
    rows = labelled(features)
    variant = F.when(F.substring(F.md5(F.col("customer_id")), 1, 1).isin(*"01234567"), F.lit("A")) \
        .otherwise(F.lit("B"))
    per = rows.groupBy(variant.alias("variant")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(LABEL).cast("bigint").alias("churned"))
    per = per.withColumn("churn_rate", F.col("churned").cast("double") / F.col("customers").cast("double"))
    w = Window.partitionBy()
    n_a = F.sum(F.when(F.col("variant") == "A", F.col("customers"))).over(w)
    n_b = F.sum(F.when(F.col("variant") == "B", F.col("customers"))).over(w)
    r_a = F.max(F.when(F.col("variant") == "A", F.col("churn_rate"))).over(w)
    r_b = F.max(F.when(F.col("variant") == "B", F.col("churn_rate"))).over(w)
    pooled = F.sum("churned").over(w).cast("double") / F.sum("customers").over(w).cast("double")
    z = (r_b - r_a) / F.sqrt(pooled * (1 - pooled) * (1.0 / n_a.cast("double") + 1.0 / n_b.cast("double")))
    ok = n_a.isNotNull() & n_b.isNotNull() & (pooled > 0) & (pooled < 1)
    return per.withColumn("z", F.when(ok, z)).select("variant", "customers", "churned", "churn_rate", "z")


# --------------------------------------------------------------------------
# Jobs over a landing folder
# --------------------------------------------------------------------------

def features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return gold.customer_features_frame(spark, data_dir)


def churn_class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(features_frame(spark, data_dir))


def churn_categorical_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_codes(labelled(features_frame(spark, data_dir)))


def churn_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(features_frame(spark, data_dir)).select("customer_id", "is_churned", "split")


def churn_median_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_table(spark, prepared(features_frame(spark, data_dir)).cache())


def approx_median_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_table(spark, prepared(features_frame(spark, data_dir)).cache(), exact=False)


def churn_feature_standardization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardization_table(spark, prepared(features_frame(spark, data_dir)).cache())


def score_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc_table(spark, features_frame(spark, data_dir))


def threshold_rule_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_metrics(spark, features_frame(spark, data_dir))


def feature_drift_psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, _ = silver.clean_customers(tables.crm_exports(spark, data_dir))
    return feature_drift(features_frame(spark, data_dir), customers)


def churn_ab_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab_comparison(features_frame(spark, data_dir))
