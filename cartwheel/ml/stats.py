"""Distributed statistics for model preparation and evaluation.

Nothing here gathers rows onto the driver. Order statistics (exact medians,
ranks, ROC AUC) are computed from range-partitioned data: each range
partition is processed locally and the partitions are stitched together by a
table with one row per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.sources.store import new_run_id, shared_root

POSITION = "__position"


def _range_partitions(df: DataFrame) -> int:
    """The number of range partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _in_ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the number of their range partition, ``__split``, written once to the shared folder.

    Spark samples new range bounds each time a plan is evaluated; everything read from the written
    rows agrees on the same ones.
    """
    path = f"{shared_root(df.sparkSession)}/ranges-{new_run_id()}"
    ranged = df.repartitionByRange(_range_partitions(df), *keys).withColumn("__split", F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def _long_form(df: DataFrame, columns) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("kv")).select("kv.feature", "kv.value")


def positions(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``__position``: the 0-based rank of each row within ``group`` by ``order``.

    Rows are range-partitioned and sorted on ``group + order``; a row's rank
    is its place inside its range partition plus the rows of its group in
    earlier partitions, taken from a table of one row per (group, partition).
    ``order`` must make rows unique within a group.
    """
    keys = [*group, *order]
    ranged = _in_ranges(df, keys)
    local = ranged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(*group, "__split").orderBy(*order)) - 1)
    counts = local.groupBy(*group, "__split").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group).orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    joined = local.join(F.broadcast(offsets), [*group, "__split"]) if group else \
        local.join(F.broadcast(offsets), ["__split"])
    return joined.withColumn(POSITION, (F.col("__offset") + F.col("__rn")).cast("long")) \
        .drop("__split", "__rn", "__offset")


def prefix_sums(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows with a smaller ``order`` value.

    ``order`` must be unique. Computed per range partition plus the totals
    of earlier partitions.
    """
    ranged = _in_ranges(df, [order])
    w = Window.partitionBy("__split").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"__l_{c}": F.coalesce(F.sum(c).over(w), F.lit(0)) for c in columns})
    totals = ranged.groupBy("__split").agg(*[F.sum(c).alias(f"__t_{c}") for c in columns])
    wt = Window.orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__split", *[F.coalesce(F.sum(f"__t_{c}").over(wt), F.lit(0)).alias(f"__o_{c}")
                                        for c in columns])
    out = local.join(F.broadcast(offsets), "__split")
    return out.withColumns({f"{c}_before": F.col(f"__l_{c}") + F.col(f"__o_{c}") for c in columns}) \
        .drop("__split", *[f"__l_{c}" for c in columns], *[f"__o_{c}" for c in columns])


# --------------------------------------------------------------------------
# Medians
# --------------------------------------------------------------------------

def exact_medians(df: DataFrame, columns) -> dict[str, tuple[float | None, int]]:
    """Exact median and NULL count of each column.

    The median of an even count is the mean of the two middle values. An
    approximate quantile sketch first brackets the middle ranks; then one pass
    counts the values below the bracket and the values inside it (one row per
    distinct value), which is a small, bounded set, and the middle values are
    read from it. Should a bracket miss the middle ranks, a distributed rank
    of that column decides instead.
    """
    columns = list(columns)
    long = _long_form(df, columns)
    sizes = {r.feature: (r.n, r.nulls) for r in long.groupBy("feature").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("nulls")).collect()}
    biggest = max([n for n, _ in sizes.values()] + [1])
    accuracy = max(10_000, biggest // 10_000)
    eps = 3.0 / accuracy
    qs = [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)]
    brackets = {r.feature: r.q for r in long.groupBy("feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("q")).collect()}
    out: dict[str, tuple[float | None, int]] = {}
    pending = {}
    for c in columns:
        n, nulls = sizes.get(c, (0, 0))
        if n == 0:
            out[c] = (None, nulls)
        else:
            lo, hi = brackets[c]
            pending[c] = (lo, hi)
    if pending:
        below = [F.count_if((F.col("feature") == c) & (F.col("value") < lo)).alias(c)
                 for c, (lo, hi) in pending.items()]
        counts_below = long.agg(*below).first().asDict()
        cond = None
        for c, (lo, hi) in pending.items():
            in_band = (F.col("feature") == c) & (F.col("value") >= lo) & (F.col("value") <= hi)
            cond = in_band if cond is None else cond | in_band
        # At most about 6 n / accuracy distinct values per feature: a bounded set.
        band = long.filter(cond).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("k")) \
            .orderBy("feature", "value").collect()
        values: dict[str, list[tuple[float, int]]] = {}
        for r in band:
            values.setdefault(r.feature, []).append((r.value, r.k))
        for c in pending:
            n, nulls = sizes[c]
            k1, k2 = (n + 1) // 2, n // 2 + 1
            v1, v2 = _kth_pair(values.get(c, []), counts_below[c], k1, k2)
            if v1 is None or v2 is None:
                v1, v2 = _kth_by_rank(long, c, k1, k2)
            out[c] = ((v1 + v2) / 2.0, nulls)
    return out


def _kth_pair(values, seen: int, k1: int, k2: int):
    """The k1-th and k2-th smallest values from sorted (value, count) pairs after ``seen``."""
    if seen >= k1:
        return None, None
    v1 = v2 = None
    for value, k in values:
        if v1 is None and seen + k >= k1:
            v1 = value
        if seen + k >= k2:
            v2 = value
            break
        seen += k
    return v1, v2


def _kth_by_rank(long: DataFrame, feature: str, k1: int, k2: int):
    """The k1-th and k2-th smallest values of one feature by a distributed rank."""
    vals = long.filter((F.col("feature") == feature) & F.col("value").isNotNull()) \
        .withColumn("__tie", F.monotonically_increasing_id())
    ranked = positions(vals, [], ["value", "__tie"])
    picked = {r[POSITION]: r.value for r in
              ranked.filter(F.col(POSITION).isin(k1 - 1, k2 - 1)).select(POSITION, "value").collect()}
    return picked.get(k1 - 1), picked.get(k2 - 1)


def approx_medians(df: DataFrame, columns, accuracy: int = 10_000) -> dict[str, tuple[float | None, int]]:
    """Approximate median (a value of the column) and NULL count of each column."""
    long = _long_form(df, columns)
    rows = long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("m"),
        F.count_if(F.col("value").isNull()).alias("nulls")).collect()
    found = {r.feature: (r.m, r.nulls) for r in rows}
    return {c: found.get(c, (None, 0)) for c in columns}


def mean_std(df: DataFrame, columns) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column."""
    long = _long_form(df, columns)
    rows = long.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    return {r.feature: (r.m, r.s) for r in rows}


# --------------------------------------------------------------------------
# Evaluation
# --------------------------------------------------------------------------

def roc_auc(df: DataFrame, score: str, label: str) -> tuple[int, int, float | None]:
    """Positives, negatives and ROC AUC of ``score`` against a 0/1 ``label``.

    AUC is the share of (positive, negative) pairs where the positive scores
    higher, ties counting one half: per distinct score, positives times
    (twice the negatives below plus the negatives tied), over 2 P N. NULL
    scores and labels are left out.
    """
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(F.col(score).cast("double").alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = prefix_sums(per_score, "__s", ["neg"])
    agg = ranked.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"),
                     F.sum(F.col("pos") * (2 * F.col("neg_before") + F.col("neg"))).alias("u2")).first()
    p, n = int(agg.p or 0), int(agg.n or 0)
    auc = None if p == 0 or n == 0 else float(agg.u2) / (2.0 * p * n)
    return p, n, auc


def confusion(df: DataFrame, flagged, label: str) -> dict[str, int]:
    """tp, fp, fn, tn of a Boolean ``flagged`` column against a 0/1 label."""
    y = F.col(label) == 1
    f = F.coalesce(flagged, F.lit(False))
    r = df.agg(F.count_if(f & y).alias("tp"), F.count_if(f & ~y).alias("fp"),
               F.count_if(~f & y).alias("fn"), F.count_if(~f & ~y).alias("tn")).first()
    return {k: int(r[k]) for k in ("tp", "fp", "fn", "tn")}


def precision_recall_f1(c: dict[str, int]) -> tuple[float, float, float]:
    """Precision, recall and F1 of the positive class; 0.0 for an empty denominator."""
    tp, fp, fn = c["tp"], c["fp"], c["fn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
    return precision, recall, f1


def allocate(total: int, sizes: dict, ) -> dict:
    """Split ``total`` over classes in proportion to ``sizes`` (largest remainder)."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: total * v / n for k, v in sizes.items()}
    alloc = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(alloc.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - alloc[k]), str(k)))[:left]:
        alloc[k] += 1
    return alloc
