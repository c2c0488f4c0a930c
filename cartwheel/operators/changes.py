"""Change feeds, merges and point-in-time lookups between table states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.operators.dedupe import latest_per_key

INSERT, DELETE = "insert", "delete"
PREIMAGE, POSTIMAGE = "update_preimage", "update_postimage"


def change_feed(before: DataFrame, after: DataFrame, keys, columns) -> DataFrame:
    """Rows that turn ``before`` into ``after``, matched on ``keys``.

    Keys only in ``after`` are inserts, keys only in ``before`` deletes, and
    keys in both with any column different (NULLs equal) give an update
    pre-image and post-image. One full outer join of two one-row-per-key
    tables, then one ``explode``; unchanged keys produce nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in columns if c not in keys]
    b = before.select(*keys, *[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("__b"))
    a = after.select(*keys, *[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("__a"))
    joined = b.join(a, keys, "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))

    def image(kind, side):
        return F.struct(F.lit(kind).alias("change_type"),
                        *[F.col(f"{side}_{c}").alias(c) for c in columns])

    rows = (F.when(F.col("__b").isNull(), F.array(image(INSERT, "a")))
            .when(F.col("__a").isNull(), F.array(image(DELETE, "b")))
            .when(~same, F.array(image(PREIMAGE, "b"), image(POSTIMAGE, "a"))))
    exploded = joined.filter(F.col("__a").isNull() | F.col("__b").isNull() | ~same) \
        .select(*keys, F.explode(rows).alias("__r"))
    return exploded.select(*keys, "__r.change_type", *[F.col(f"__r.{c}").alias(c) for c in columns])


def apply_change_feed(before: DataFrame, feed: DataFrame, keys, columns) -> DataFrame:
    """Apply a change feed to a table state; the inverse of ``change_feed``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in columns if c not in keys]
    touched = feed.select(*keys).distinct()
    kept = before.join(touched, keys, "left_anti")
    added = feed.filter(F.col("change_type").isin(INSERT, POSTIMAGE)).select(*keys, *columns)
    return kept.select(*keys, *columns).unionByName(added)


def upsert(target: DataFrame | None, changes: DataFrame, keys, order_by, columns) -> DataFrame:
    """Merge ``changes`` into ``target`` keeping the newest row per key.

    Newer means greater ``order_by`` values; an older change never replaces a
    newer row and a repeated change is a no-op, so merging in any order, or
    twice, gives the same table.
    """
    cols = list(columns)
    incoming = changes.select(*cols)
    merged = incoming if target is None else target.select(*cols).unionByName(incoming)
    return latest_per_key(merged, keys, order_by)


def point_in_time_join(spine: DataFrame, features: DataFrame, key: str, spine_time: str,
                       feature_time: str, tie_break: list[str], values: list[str],
                       bucket: str = "month") -> DataFrame:
    """Attach to each spine row the latest feature row at or before its time.

    Rows are compared within ``(key, time bucket)`` by a window over the
    union of spine and feature rows, so a very busy key is split into one
    window partition per bucket. The feature row in force when a bucket
    starts comes from a table of one row per key and bucket, so no spine row
    is ever paired with more than one feature row. Spine rows with a NULL key
    or no earlier feature row get NULL values. Output: the spine columns,
    ``known_at`` (the chosen feature time) and ``values``.
    """
    def trunc(c):
        return F.date_trunc(bucket, F.col(c))

    spine_cols = spine.columns
    payload = F.struct(F.col(feature_time).alias("known_at"), *[F.col(c) for c in tie_break],
                       *[F.col(c).alias(f"v_{c}") for c in values])
    feats = features.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), trunc(feature_time).alias("__bucket"),
        F.col(feature_time).alias("__t"), F.lit(0).alias("__kind"), payload.alias("__f"))
    keyed = spine.withColumn("__row", F.struct(*[F.col(c) for c in spine_cols]))
    probes = keyed.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), trunc(spine_time).alias("__bucket"),
        F.col(spine_time).alias("__t"), F.lit(1).alias("__kind"), "__row")
    unkeyed = keyed.filter(F.col(key).isNull())

    # Latest feature row inside the same bucket, at or before the spine time.
    both = feats.unionByName(probes, allowMissingColumns=True)
    order = [F.col("__t"), F.col("__kind")] + [F.col(f"__f.{c}") for c in tie_break]
    w = Window.partitionBy("__k", "__bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = both.withColumn("__hit", F.max("__f").over(w)).filter(F.col("__kind") == 1)

    # Feature row in force at the start of each bucket: the greatest of all earlier buckets.
    last_per_bucket = feats.groupBy("__k", "__bucket").agg(F.max("__f").alias("__last"))
    probe_buckets = probes.select("__k", "__bucket").distinct()
    buckets = probe_buckets.join(last_per_bucket, ["__k", "__bucket"], "full_outer")
    wb = Window.partitionBy("__k").orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("__carry", F.max("__last").over(wb)).select("__k", "__bucket", "__carry")

    found = in_bucket.join(carry, ["__k", "__bucket"], "left") \
        .withColumn("__pick", F.coalesce("__hit", "__carry"))
    out_cols = [F.col(f"__row.{c}").alias(c) for c in spine_cols]
    out_cols += [F.col("__pick.known_at").alias("known_at")]
    out_cols += [F.col(f"__pick.v_{c}").alias(c) for c in values]
    matched = found.select(*out_cols)
    nulls = unkeyed.select(*[F.col(c) for c in spine_cols],
                           F.lit(None).cast(features.schema[feature_time].dataType).alias("known_at"),
                           *[F.lit(None).cast(features.schema[c].dataType).alias(c) for c in values])
    return matched.unionByName(nulls)
