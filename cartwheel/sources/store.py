"""Where jobs write their tables, and how a table is replaced without deleting.

A ``TableStore`` is a folder of tables on a shared file system (HDFS, S3, a
mounted volume). Two kinds of table live in it:

- *replaced* tables (silver customers, gold tables, reports) are written as a
  new immutable version folder per run; a version becomes visible when Spark's
  ``_SUCCESS`` marker is present, and readers take the newest complete version.
  A failed or half-written run is never seen, readers never see a partition
  missing or doubled, and nothing is ever removed: older versions stay for
  time travel until an operator's retention process prunes them.
- *append* tables (raw and streaming tables) are a single folder written by
  Spark's exactly-once file sink or by idempotent batch appends.

The store root comes from an argument, or from the cluster's shared
``spark.checkpoint.dir`` setting. Machine-local temporary folders are never used.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.operators.layout import spread_for_write

VERSION_PREFIX = "version-"
ROWS_PER_FILE = 1_000_000
SUCCESS_MARKER = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir to a folder "
            "that every executor can reach, or pass a store root explicitly")
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique run identifier."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps reuse its rows whatever happens to executors, and start from a short plan.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


@dataclass
class TableStore:
    """A folder of tables with versioned replace and append-only writes."""

    spark: SparkSession
    root: str

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "cartwheel") -> "TableStore":
        """A fresh store under the shared folder, unique to this run."""
        return cls(spark, f"{shared_root(spark)}/{name}/{new_run_id()}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # replaced tables -------------------------------------------------------
    def replace(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (),
                max_records_per_file: int | None = None, comment: str | None = None,
                properties: dict | None = None, arranged: bool = False) -> str:
        """Write ``df`` as the newest version of ``table`` and return its path.

        ``arranged`` rows come from files of the same partition values and are written without a shuffle.
        ``comment`` and ``properties`` (for example a quality tier) are kept
        with the version in ``_table.json``, with the partition columns.
        """
        target = f"{self.path(table)}/{VERSION_PREFIX}{new_run_id()}"
        if partition_by and not arranged:
            df = spread_for_write(df, list(partition_by), max_records_per_file or ROWS_PER_FILE)
        writer = df.write.mode("errorifexists").option(
            "maxRecordsPerFile", int(max_records_per_file or ROWS_PER_FILE))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if comment or properties:
            write_text(self.spark, f"{target}/_table.json", json.dumps(
                {"comment": comment, "properties": properties or {}, "partition_by": list(partition_by)}))
        return target

    def link(self, table: str, location: str, columns: list[str], partition_by: tuple[str, ...] = (),
             comment: str | None = None, properties: dict | None = None) -> str:
        """Make rows that are already written at ``location`` the newest version of ``table``.

        The version holds no rows of its own, only where they are, its ``columns`` of them, and
        what ``replace`` keeps with a version.
        """
        target = f"{self.path(table)}/{VERSION_PREFIX}{new_run_id()}"
        write_text(self.spark, f"{target}/_table.json", json.dumps(
            {"comment": comment, "properties": properties or {}, "partition_by": list(partition_by),
             "location": location, "columns": columns}))
        write_text(self.spark, f"{target}/{SUCCESS_MARKER}", "")
        return target

    def table_metadata(self, table: str) -> dict:
        """Comment, properties and partition columns of the newest version, and where its rows are if elsewhere."""
        path = f"{self.latest(table)}/_table.json"
        return json.loads(read_text(self.spark, path)) if path_exists(self.spark, path) else {}

    def versions(self, table: str) -> list[str]:
        """Complete versions of ``table``, oldest first."""
        base = self.path(table)
        done = []
        for name in list_dir(self.spark, base):
            if name.startswith(VERSION_PREFIX) and path_exists(
                    self.spark, f"{base}/{name}/{SUCCESS_MARKER}"):
                done.append(f"{base}/{name}")
        return done

    def latest(self, table: str) -> str:
        found = self.versions(table)
        if not found:
            raise FileNotFoundError(f"table {table!r} has no complete version in {self.root}")
        return found[-1]

    def read(self, table: str) -> DataFrame:
        """The newest complete version of a replaced table, or an append table."""
        if self.versions(table):
            about = self.table_metadata(table)
            if "location" in about:
                return self.spark.read.parquet(about["location"]).select(*about["columns"])
            return self.spark.read.parquet(self.latest(table))
        return self.spark.read.parquet(self.path(table))

    # per-batch tables --------------------------------------------------------
    BATCH_PREFIX = "batch="
    PUBLISHED = "_published"

    def published_batches(self, table: str, after: int = -1) -> dict[int, str]:
        """The published folder of every micro-batch of a per-batch table whose number is above ``after``."""
        base = self.path(table)
        found: dict[int, str] = {}
        for name in list_dir(self.spark, base):
            if not name.startswith(self.BATCH_PREFIX):
                continue
            batch_id = int(name[len(self.BATCH_PREFIX):].split("-", 1)[0])
            if batch_id > after and batch_id not in found and path_exists(self.spark, f"{base}/{name}/{self.PUBLISHED}"):
                found[batch_id] = f"{base}/{name}"
        return found

    def publish_batch(self, df: DataFrame, table: str, batch_id: int,
                      partition_by: tuple[str, ...] = (), note: str = "") -> str | None:
        """Write one micro-batch's rows exactly once.

        The rows go to a new folder that is published by a marker written
        last. A replayed batch whose folder is already published writes
        nothing, and an unpublished folder left by a failed attempt is never
        read, so the table holds every batch once without deleting anything.
        """
        if batch_id in self.published_batches(table):
            return None
        target = f"{self.path(table)}/{self.BATCH_PREFIX}{batch_id:012d}-{new_run_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        write_text(self.spark, f"{target}/{self.PUBLISHED}", note)
        return target

    def read_batches(self, table: str, schema=None, number: str | None = None, after: int = -1) -> DataFrame:
        """The published micro-batches above ``after``, with the batch number in column ``number``.

        Batch folders sit under one table root as ``batch=<id>-<run>``, so the
        published ones are read together, with the table's own partition
        columns discovered below them. A batch that wrote no rows is skipped.
        """
        paths = [p for _, p in sorted(self.published_batches(table, after).items())
                 if any(not n.startswith(("_", ".")) for n in list_dir(self.spark, p))]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no published batch in {self.root}")
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", self.path(table)).parquet(*paths)
        if number:
            rows = rows.withColumn(number, F.substring_index("batch", "-", 1).cast("long"))
        return rows.drop("batch")

    # tables republished per partition value ---------------------------------
    PARTS_MANIFEST = "_partitions"

    def publish_partitions(self, df: DataFrame, table: str, batch_id: int, column: str, values) -> str:
        """Publish new contents for some values of ``column`` (empty values included).

        The rows go to a new folder partitioned by ``column``; a manifest
        written last lists the values it replaces. Readers take, per value,
        the newest published folder, so a value can also be emptied.
        """
        target = f"{self.path(table)}/v-{batch_id:012d}-{new_run_id()}"
        spread_for_write(df, [column]).write.mode("errorifexists").option(
            "maxRecordsPerFile", ROWS_PER_FILE).partitionBy(column).parquet(target)
        write_text(self.spark, f"{target}/{self.PARTS_MANIFEST}",
                   json.dumps({"column": column, "values": sorted(str(v) for v in values)}))
        return target

    def published_partitions(self, table: str) -> dict[str, str | None]:
        base = self.path(table)
        latest: dict[str, str | None] = {}
        for name in list_dir(self.spark, base):
            manifest = f"{base}/{name}/{self.PARTS_MANIFEST}"
            if not name.startswith("v-") or not path_exists(self.spark, manifest):
                continue
            spec = json.loads(read_text(self.spark, manifest))
            present = set(list_dir(self.spark, f"{base}/{name}"))
            for v in spec["values"]:
                folder = f"{spec['column']}={v}"
                latest[v] = f"{base}/{name}/{folder}" if folder in present else None
        return latest

    def read_partitions(self, table: str, values=None, schema=None) -> DataFrame | None:
        """Rows of the newest published folder of each value (or of the given values)."""
        wanted = None if values is None else {str(v) for v in values}
        paths = [p for v, p in sorted(self.published_partitions(table).items())
                 if p and (wanted is None or v in wanted)]
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.option("recursiveFileLookup", "true").parquet(*paths)

    # append tables ---------------------------------------------------------
    def append(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
        if partition_by:
            df = spread_for_write(df, list(partition_by))
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.path(table)
