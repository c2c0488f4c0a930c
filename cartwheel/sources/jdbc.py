"""Parallel snapshot of an operational database table.

The table is read over JDBC in key ranges: the key's bounds are queried
first, then Spark reads ``partitions`` ranges concurrently, each its own
query. Used as an alternative source of the current orders when the change
log is not available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of the split column."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def snapshot(spark: SparkSession, url: str, table: str, column: str, partitions: int = 64,
             properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``partitions`` key ranges of a numeric ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props)
