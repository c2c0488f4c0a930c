"""One row per key: first delivery, latest record.

Both are aggregations of a struct whose leading fields are the ordering
columns, rather than ``row_number`` windows: the aggregation combines rows
map-side before the shuffle, so a key with millions of copies (a redelivered
event, a busy customer) is reduced in every task instead of landing whole in
one, and the shuffle carries at most one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_PICK = "__pick"


def _pick(df: DataFrame, keys, order_by, agg, columns=None) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    columns = list(columns) if columns is not None else df.columns
    rest = [c for c in columns if c not in keys and c not in order_by]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(rest)]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias(_PICK))
    out = [F.col(k) for k in keys]
    out += [F.col(f"{_PICK}.o{i}").alias(c) for i, c in enumerate(order_by)]
    out += [F.col(f"{_PICK}.v{i}").alias(c) for i, c in enumerate(rest)]
    return picked.select(*out).select(*[c for c in df.columns if c in columns])


def first_per_key(df: DataFrame, keys, order_by, columns=None) -> DataFrame:
    """The row with the smallest ``order_by`` values per key (NULL sorts first).

    Rows still tied on the ordering are broken by the remaining columns, so
    the result is deterministic.
    """
    return _pick(df, keys, order_by, F.min, columns)


def latest_per_key(df: DataFrame, keys, order_by, columns=None) -> DataFrame:
    """The row with the greatest ``order_by`` values per key."""
    return _pick(df, keys, order_by, F.max, columns)


def dedupe(df: DataFrame, keys) -> DataFrame:
    """Streaming or batch dedupe on ``keys``; the first row seen wins."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def dedupe_within_watermark(df: DataFrame, keys, event_time: str, delay: str) -> DataFrame:
    """Streaming dedupe whose state forgets keys once the watermark passes them."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)
