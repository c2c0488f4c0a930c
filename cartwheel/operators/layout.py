"""File layout of tables: right-sized files and multi-column clustering.

Both operators rewrite rows without changing them and write a new table
version, so readers switch from the old files to the new ones at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import MapType

ROW_POSITION = "__pos"


def _positions(df: DataFrame, group: list[str]) -> DataFrame:
    """A dense 0-based position of each row within its ``group``, computed in parallel.

    Rows are numbered inside each (group, input split) pair, which is bounded
    by the split size, and offset by the counts of earlier splits of the same
    group, taken from a table of one row per (group, split).
    """
    tagged = df.withColumns({"__split": F.spark_partition_id(), "__mono": F.monotonically_increasing_id()})
    local = tagged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(*group, "__split").orderBy("__mono")) - 1)
    counts = local.groupBy(*group, "__split").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(
            Window.partitionBy(*group).orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).drop("__n")
    return _join_with_nulls(local, offsets, [*group, "__split"]) \
        .withColumn(ROW_POSITION, F.col("__offset") + F.col("__rn")) \
        .drop("__split", "__mono", "__rn", "__offset")


def _join_with_nulls(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join a table that has every key of ``rows``, NULL keys included."""
    renamed = table.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    return rows.join(renamed, same).drop(*[f"__key_{k}" for k in keys])


def right_size(df: DataFrame, partition_by: list[str], target_rows: int) -> tuple[DataFrame, int]:
    """Arrange rows so each file holds at most ``target_rows`` rows.

    Every partition value is cut into consecutive files of exactly
    ``target_rows`` rows except its last one, so at most one file per
    partition is smaller than the target. Returns the arranged rows (with a
    ``__file`` column to drop before writing) and the number of files.
    """
    sizes = df.groupBy(*partition_by).agg(F.ceil(F.count(F.lit(1)) / F.lit(target_rows)).alias("__files")).cache()
    files, largest = sizes.agg(F.sum("__files"), F.max("__files")).first()
    files = files or 0
    # A partition value that fits one file needs no row numbers, which cost a shuffle.
    placed = _join_with_nulls(df, F.broadcast(sizes.filter("__files = 1")), partition_by) \
        .withColumn("__file", F.lit(0).cast("long")).drop("__files")
    if (largest or 0) > 1:
        large = _join_with_nulls(df, F.broadcast(sizes.filter("__files > 1")), partition_by).drop("__files")
        placed = placed.unionByName(_positions(large, partition_by).withColumn(
            "__file", F.floor(F.col(ROW_POSITION) / F.lit(target_rows)).cast("long")).drop(ROW_POSITION))
    arranged = placed.repartition(max(int(files), 1), *partition_by, "__file") \
        .sortWithinPartitions(*partition_by, "__file")
    return arranged, int(files)


def compact(df: DataFrame, path: str, partition_by: list[str], target_rows: int = 1_000_000) -> str:
    """Write ``df`` as right-sized files under ``path`` (a new, empty location)."""
    arranged, _ = right_size(df, partition_by, target_rows)
    arranged.drop("__file").write.mode("errorifexists").partitionBy(*partition_by) \
        .option("maxRecordsPerFile", int(target_rows)).parquet(path)
    return path


def interleave_bits(a: Column, b: Column, bits: int = 16) -> Column:
    """Morton (Z-order) code of two non-negative integers below ``2**bits``."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i))
    return z


def _scaled_rank(df: DataFrame, column: str, bits: int) -> DataFrame:
    """Map each distinct value of ``column`` to its rank scaled into ``[0, 2**bits)``."""
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranked = _positions(distinct.repartitionByRange(parts, column).sortWithinPartitions(column), [])
    total = ranked.count()
    scale = (2 ** bits - 1) / max(total - 1, 1)
    return ranked.select(column, F.floor(F.col(ROW_POSITION) * F.lit(scale)).cast("long").alias(f"__r_{column}"))


def z_order(df: DataFrame, text_col: str, time_col: str, bits: int = 16) -> DataFrame:
    """Add ``__z``, a Z-order key over a text column's rank and a time column.

    The text column is ranked over its distinct values (a range-partitioned
    sort, no single task), the time column is scaled between its minimum and
    maximum; NULLs sort first.
    """
    ranks = _scaled_rank(df, text_col, bits)
    bounds = df.agg(F.min(F.unix_micros(time_col)).alias("lo"), F.max(F.unix_micros(time_col)).alias("hi")).first()
    lo, hi = (bounds.lo or 0), (bounds.hi or 0)
    span = max(hi - lo, 1)
    t = F.coalesce(F.floor((F.unix_micros(time_col) - F.lit(lo)) * F.lit((2 ** bits - 1) / span)).cast("long"),
                   F.lit(0).cast("long"))
    with_rank = df.join(ranks, text_col, "left")
    r = F.coalesce(F.col(f"__r_{text_col}"), F.lit(0).cast("long"))
    return with_rank.withColumn("__z", interleave_bits(r, t, bits)).drop(f"__r_{text_col}")


def cluster_by(df: DataFrame, path: str, text_col: str, time_col: str, rows_per_file: int = 1_000_000) -> str:
    """Write ``df`` clustered on two columns: files cover narrow ranges of both."""
    keyed = z_order(df, text_col, time_col)
    total = keyed.count()
    files = max(1, -(-total // rows_per_file))
    keyed.repartitionByRange(files, "__z").sortWithinPartitions("__z").drop("__z") \
        .write.mode("errorifexists").option("maxRecordsPerFile", int(rows_per_file)).parquet(path)
    return path


def file_ranges(df_path_reader: DataFrame, columns: list[str]) -> DataFrame:
    """Per data file: row count and the minimum and maximum of ``columns``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df_path_reader.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def spread_for_write(df: DataFrame, partition_by: list[str], rows_per_file: int = 1_000_000,
                     key: str | None = None) -> DataFrame:
    """Arrange rows for a partitioned write: about ``rows_per_file`` rows per file.

    Each partition value gets ``ceil(rows / rows_per_file)`` slots and rows
    are spread over the slots by a hash of ``key`` (or of the whole row), so
    a large partition value is written by several tasks in parallel and a
    small one by a single task into a single file. The slots are hashed onto
    ``spark.sql.shuffle.partitions`` tasks; the per-value counts are one row
    per partition value. Pair it with ``maxRecordsPerFile`` as a hard cap.
    """
    counts = df.groupBy(*partition_by).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)), F.lit(1)).cast("int").alias("__slots"))
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    spread_key = F.col(key) if key else F.struct(
        *[F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)])  # maps have no hash
    slotted = _join_with_nulls(df, F.broadcast(counts), partition_by) \
        .withColumn("__slot", F.pmod(F.xxhash64(spread_key), F.col("__slots")))
    return slotted.repartition(tasks, *partition_by, "__slot").drop("__slots", "__slot")
