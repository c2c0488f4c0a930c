"""File layout: compaction and clustering keep every row; files are right-sized and narrow."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartwheel.operators import layout
from cartwheel.operators.layout import cluster_by, compact, file_ranges, spread_for_write
from cartwheel.sources.store import TableStore


def _rows(spark, n):
    return spark.range(n).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") % 7 == 0, F.lit("2024-01-02")).otherwise(F.lit("2024-01-01")).cast("date").alias("d"),
        (F.col("id") % 5).alias("v"))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    src = _rows(spark, 2500).repartition(40)
    src.write.partitionBy("d").parquet(f"{scratch}/small")
    small = spark.read.parquet(f"{scratch}/small")
    out = compact(small, f"{scratch}/compacted", ["d"], target_rows=300)
    got = spark.read.parquet(out)
    assert _multiset(got.select("k", "d", "v")) == _multiset(small.select("k", "d", "v"))
    for part in glob.glob(f"{scratch}/compacted/d=*"):
        sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{part}/*.parquet")]
        assert max(sizes) <= 300
        assert sum(1 for s in sizes if s < 150) <= 1
    again = compact(got, f"{scratch}/compacted2", ["d"], target_rows=300)
    assert _multiset(spark.read.parquet(again).select("k", "d", "v")) == _multiset(small.select("k", "d", "v"))


def test_clustering_keeps_rows_and_narrows_files(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    df = spark.range(4000).select(
        F.format_string("C%010d", (F.col("id") * 7919) % 997).alias("customer_id"),
        (F.lit(base).cast("timestamp") + F.make_interval(mins=((F.col("id") * 104729) % 50000).cast("int")))
        .alias("event_timestamp"), F.col("id"))
    path = cluster_by(df, f"{scratch}/clustered", "customer_id", "event_timestamp", rows_per_file=250)
    got = spark.read.parquet(path)
    assert _multiset(got) == _multiset(df)
    ranges = file_ranges(got, ["customer_id"]).collect()
    assert len(ranges) >= 8
    one = got.filter(F.col("customer_id") == "C0000000042")
    assert _multiset(one) == _multiset(df.filter(F.col("customer_id") == "C0000000042"))
    touching = [r for r in ranges if r.min_customer_id <= "C0000000042" <= r.max_customer_id]
    assert len(touching) < len(ranges) / 2


def test_spread_for_write_gives_one_file_per_small_partition(spark, scratch):
    df = _rows(spark, 500)
    spread_for_write(df, ["d"], rows_per_file=10_000).write.partitionBy("d").parquet(f"{scratch}/spread")
    for part in glob.glob(f"{scratch}/spread/d=*"):
        assert len(glob.glob(f"{part}/*.parquet")) == 1


def test_compacting_ingested_events_keeps_partition_counts(spark, small_dir, scratch):
    from cartwheel.sources import tables
    from cartwheel.streaming import ingest
    store = TableStore(spark, f"{scratch}/store")
    ingest.ingest_web_events(spark, tables.table_path(small_dir, tables.WEB_EVENTS), store)
    raw = spark.read.parquet(store.path("raw_events"))
    out = spark.read.parquet(compact(raw, f"{scratch}/compacted", ["ingest_date"], target_rows=200))
    assert _multiset(out.select(*raw.columns)) == _multiset(raw)
    def per_part(df):
        return sorted(tuple(r) for r in df.groupBy("ingest_date").count().collect())

    assert per_part(out) == per_part(raw)


def test_rows_without_partition_value_are_kept_and_spread(spark, scratch):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.lit("a")).alias("day"))
    compact(rows, f"{scratch}/compacted", ["day"], 500)
    assert spark.read.parquet(f"{scratch}/compacted").count() == 3000
    spread = spread_for_write(rows, ["day"], 100)
    assert spread.count() == 3000
    assert spread.where("day is null").select(F.spark_partition_id()).distinct().count() > 1


def test_only_partitions_of_several_files_are_numbered(spark, scratch, monkeypatch):
    numbered, positions = [], layout._positions
    monkeypatch.setattr(layout, "_positions", lambda df, group: numbered.append(df.count()) or positions(df, group))
    compact(_rows(spark, 700), f"{scratch}/compacted", ["d"], target_rows=400)
    assert numbered == [600]
    assert _multiset(spark.read.parquet(f"{scratch}/compacted").select("k", "d", "v")) == _multiset(_rows(spark, 700))
