"""Churn-model preparation and evaluation, checked against brute force and exact laws."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwheel.ml import jobs, prep, stats, train
from cartwheel.sources.store import TableStore


def _labelled(spark, n, seed=1, churn_share=0.4):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        churned = rnd.random() < churn_share
        rows.append((f"C{i:05d}", churned, rnd.choice([None, 1, 2, 3, 5, 8]),
                     None if rnd.random() < 0.1 else rnd.gauss(100, 30) + (80 if churned else 0),
                     rnd.choice(["FR", "DE", None, "fr"]), rnd.choice(["VIP", "Regular", "Occasional"]),
                     rnd.randint(0, 400) + (120 if churned else 0)))
    return spark.createDataFrame(rows, "customer_id string, is_churned boolean, total_orders int, "
                                       "total_revenue double, customer_country string, customer_segment string, "
                                       "days_since_last_order int")


def test_split_law(spark):
    df = _labelled(spark, 503)
    split = prep.stratified_split(df).cache()
    n = split.count()
    test = split.filter("split = 'test'")
    assert n == 503 and test.count() == math.ceil(0.2 * 503)
    sizes = {r.label: r.n for r in split.groupBy("label").agg(F.count("*").alias("n")).collect()}
    got = {r.label: r.n for r in test.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, size in sizes.items():
        assert abs(got.get(label, 0) - math.ceil(0.2 * 503) * size / n) < 1
    again = prep.stratified_split(df.repartition(7)).filter("split = 'test'")
    assert sorted(r.customer_id for r in again.collect()) == sorted(r.customer_id for r in test.collect())


def test_folds_are_balanced_and_cover(spark):
    df = prep.labelled(_labelled(spark, 211))
    folds = prep.stratified_folds(df).cache()
    assert folds.count() == 211 and folds.select("customer_id").distinct().count() == 211
    for label in (0, 1):
        counts = [r.n for r in folds.filter(F.col("label") == label).groupBy("fold")
                  .agg(F.count("*").alias("n")).collect()]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


@pytest.mark.parametrize("n", [1, 2, 7, 10, 1001])
def test_exact_medians_match_numpy(spark, n):
    rnd = random.Random(n)
    vals = [rnd.choice([None, rnd.randint(0, 5), rnd.random() * 100]) for _ in range(n)]
    df = spark.createDataFrame([(v if v is None else float(v),) for v in vals], "x double")
    got, nulls = stats.exact_medians(df, ["x"])["x"]
    present = [v for v in vals if v is not None]
    assert nulls == n - len(present)
    assert got == (float(np.median(present)) if present else None)


def test_approx_median_rank_bound(spark):
    df = spark.range(20000).select(((F.col("id") * 7919) % 20000).cast("double").alias("x"))
    m, _ = stats.approx_medians(df, ["x"])["x"]
    rank = df.filter(F.col("x") <= m).count()
    assert abs(rank - math.ceil(20000 / 2)) <= 0.001 * 20000 + 1


def test_roc_auc_matches_pairs(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 9), rnd.random() < 0.4) for _ in range(300)] + [(None, True)]
    df = spark.createDataFrame([(s, int(y)) for s, y in rows], "s int, label int")
    p, n, auc = stats.roc_auc(df, "s", "label")
    pos = [s for s, y in rows if y and s is not None]
    neg = [s for s, y in rows if not y and s is not None]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert (p, n) == (len(pos), len(neg)) and abs(auc - brute) < 1e-12
    empty = spark.createDataFrame([(1, 1)], "s int, label int")
    assert stats.roc_auc(empty, "s", "label")[2] is None


def test_positions_are_dense_ranks(spark):
    df = spark.range(997).select(((F.col("id") * 31) % 997).alias("v"), (F.col("id") % 3).alias("g"))
    ranked = stats.positions(df.repartition(5), ["g"], ["v"]).collect()
    for g in range(3):
        mine = sorted((r.v, r[stats.POSITION]) for r in ranked if r.g == g)
        assert [p for _, p in mine] == list(range(len(mine)))


def test_allocation_is_within_one_of_proportion():
    sizes = {0: 278, 1: 182}
    alloc = stats.allocate(92, sizes)
    assert sum(alloc.values()) == 92
    assert all(abs(alloc[k] - 92 * v / 460) < 1 for k, v in sizes.items())


def test_psi_is_zero_for_identical_groups(spark):
    rows = [(f"C{i}", float((i // 2) % 10)) for i in range(200)]
    feats = spark.createDataFrame(rows, "customer_id string, total_orders double")
    for c in prep.NUMERIC:
        if c != "total_orders":
            feats = feats.withColumn(c, F.lit(1.0))
    signups = spark.createDataFrame([(f"C{i}", "2023-06-01" if i % 2 else "2024-06-01") for i in range(200)],
                                    "customer_id string, signup_date string") \
        .withColumn("signup_date", F.to_date("signup_date"))
    out = {r.feature: r for r in prep.feature_drift(feats, signups).collect()}
    assert abs(out["total_orders"].psi) < 1e-12 and out["total_orders"].drifted is False
    assert out["total_orders"].baseline_rows == 100 and out["total_orders"].current_rows == 100


def test_drift_without_a_baseline_group_is_unknown(spark):
    feats = _labelled(spark, 40).withColumns({c: F.lit(1) for c in prep.NUMERIC if c not in (
        "total_orders", "total_revenue", "days_since_last_order")})
    signups = feats.select("customer_id", F.lit("2024-05-01").cast("date").alias("signup_date"))
    rows = prep.feature_drift(feats, signups).collect()
    assert len(rows) == 11 and {(r.baseline_rows, r.current_rows, r.psi, r.drifted) for r in rows} == {(0, 40, None, None)}


def test_promotion_threshold_is_strict(spark, scratch):
    class Run:
        run_id = "r1"
    store = TableStore(spark, f"{scratch}/store")
    assert train.promote(spark, store, Run(), 0.80) == train.NO_STAGE
    assert train.promote(spark, store, Run(), None) == train.NO_STAGE


def test_pipeline_fits_saves_and_scores_unseen_values(spark, scratch):
    df = prep.labelled(_labelled(spark, 300))
    for c in prep.NUMERIC:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    model = train.fit(df, train.GbtSettings(trees=5, depth=3))
    model.write().save(f"{scratch}/model")
    loaded = PipelineModel.load(f"{scratch}/model")
    fresh = df.limit(3).withColumn("customer_country", F.lit("never seen")).withColumn("total_revenue", F.lit(None))
    scored = train.score(loaded, fresh).collect()
    assert len(scored) == 3 and all(0.0 <= r.probability <= 1.0 for r in scored)
    imp = train.importances(loaded)
    assert len(imp) == 13 and abs(sum(v for _, v in imp) - 1.0) < 1e-9


def test_ranks_and_auc_are_exact_with_many_distinct_scores(spark):
    """Every branch of the plan must see the same range bounds."""
    rows = spark.range(200_000).select(
        "id", (F.xxhash64("id") / 1e10).alias("score"), (F.pmod(F.hash("id"), F.lit(5)) == 0).cast("int").alias("label"))
    pdf = rows.toPandas()
    ranks = pdf["score"].rank()
    n = int(pdf["label"].sum())
    expected = (ranks[pdf["label"] == 1].sum() - n * (n + 1) / 2) / (n * (len(pdf) - n))
    assert abs(stats.roc_auc(rows, "score", "label")[2] - expected) < 1e-9
    placed = stats.positions(rows, ["label"], ["score", "id"])
    groups = placed.groupBy("label").agg(
        F.count("*").alias("n"), F.countDistinct(stats.POSITION).alias("distinct"), F.max(stats.POSITION).alias("last"))
    assert all(g.n == g["distinct"] == g["last"] + 1 for g in groups.collect())


def test_runs_are_new_and_pass_through_registration_and_promotion(spark, scratch):
    """Every training has its own id, and the promoted version is that of the run."""
    df = _labelled(spark, 300)
    for c in prep.NUMERIC:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    store = TableStore(spark, f"{scratch}/store")
    settings = train.GbtSettings(trees=3, depth=2)
    first, second = (train.train_run(spark, df, store, settings) for _ in range(2))
    assert first.run_id != second.run_id and first.training_rows == 240 and first.test_rows == 60
    assert [train.register_version(spark, store, run) for run in (first, second)] == [1, 2]
    assert train.promote(spark, store, second, 0.9) == train.STAGING
    stages = {r.run_id: r.stage for r in train.versions_table(spark, store).collect()}
    assert stages == {first.run_id: train.NO_STAGE, second.run_id: train.STAGING}


def test_step_jobs_train_again_when_values_change(spark, scratch, monkeypatch):
    df = _labelled(spark, 40)
    for c in prep.NUMERIC:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    frames = [df, df.repartition(3), df.withColumn("total_revenue", F.col("total_revenue") + 1)]
    monkeypatch.setattr(jobs, "_latest", None)
    monkeypatch.setattr(train, "train_run", lambda *args: object())
    monkeypatch.setattr(prep, "features_frame", lambda *args: frames.pop(0))
    store = TableStore(spark, f"{scratch}/store")
    first, same, changed = (jobs._run(spark, "", store) for _ in range(3))
    assert first is same and changed is not first


def test_candidates_of_one_depth_share_their_fits(spark, monkeypatch):
    df = _labelled(spark, 300)
    df = df.withColumns({c: F.lit(None).cast("double") for c in prep.NUMERIC if c not in df.columns})
    df = prep.labelled(df).withColumn("split", F.lit("train")).coalesce(1).cache()
    long, short = (train.fit(df, train.GbtSettings(trees=n, depth=2)) for n in (6, 3))
    cut = train.first_trees(long, 3)
    values = [[r.probability for r in train.score(m, df).orderBy("customer_id").collect()] for m in (cut, short, long)]
    assert values[0] == values[1] != values[2]

    fits, fit = [], train.fit
    monkeypatch.setattr(train, "fit", lambda rows, settings: fits.append(settings) or fit(rows, settings))
    run = train.TrainingRun("a", long, "", df, 300, 0, train.GbtSettings(trees=6, depth=2))
    found = train.select_baseline(run, ((2, 1), (4, 1), (4, 2)))
    assert [r[:2] for r in found] == [(2, 1), (4, 1), (4, 2)] and all(0 <= r[2] <= 1 for r in found)
    assert sorted((s.trees, s.depth) for s in fits) == [(4, 1)] * 5 + [(4, 2)] * 5
