"""Incremental ingestion of landing files and message streams into raw tables.

Every raw table is an append-only Parquet table written by Spark's file sink,
which records committed files in ``_spark_metadata``: a stopped or failed
query restarts from its checkpoint without losing or doubling rows, and any
split of the input into micro-batches gives the same table. Rows failing a
drop rule are counted per rule with ``observe`` while the batch is written.

Each ``ingest_*`` function reads all that has landed and returns its totals. With
an interval ``every``, such as "1 minute", it goes on until the returned
``RunningIngestion`` is stopped.
"""

from __future__ import annotations

import csv
import json
import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType, TimestampType

from cartwheel.functions.parsing import utf8_text
from cartwheel.operators import history as H
from cartwheel.operators.quality import passes_all, violation_metrics
from cartwheel.plans import silver
from cartwheel.sources.store import TableStore, is_file, list_dir, path_exists, read_text, write_text
from cartwheel.streaming.totals import IngestResult, RunningIngestion, drain

DEFAULT_MAX_FILES = 1000


class ResetRefused(RuntimeError):
    """Raised when a protected raw table would be rebuilt from scratch."""


# --------------------------------------------------------------------------
# Schemas kept between runs
# --------------------------------------------------------------------------

def infer_schema(spark: SparkSession, path: str, fmt: str, location: str,
                 options: dict | None = None) -> StructType:
    """The landing files' schema, inferred once and kept at ``location``.

    The first call infers it with a batch read and stores ``StructType.json()``
    in a small file; later calls reuse the stored schema, so incremental reads
    do not depend on which files happen to be present. CSV fields stay text, as
    delivered: guessed types would drop leading zeros and trailing digits.
    """
    stored = f"{location.rstrip('/')}/schema.json"
    if path_exists(spark, stored):
        return StructType.fromJson(json.loads(read_text(spark, stored)))
    schema = spark.read.format(fmt).options(**(options or {})).load(path).schema
    write_text(spark, stored, schema.json())
    return schema


def declared_first(declared: StructType, inferred: StructType) -> StructType:
    """The declared fields, then whatever else the landing files were found to hold.

    A declared field is read from every file that has it, even if the files seen
    when the schema was inferred did not, and its type never depends on them.
    """
    names = set(declared.fieldNames())
    return StructType(declared.fields + [f for f in inferred.fields if f.name not in names])


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows: position, column name, type and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN")


# --------------------------------------------------------------------------
# Readers and the sink
# --------------------------------------------------------------------------

def stream_location(spark: SparkSession, path: str) -> str:
    """A file stream location for ``path``: folders and patterns as given, and a
    single file as a pattern that matches only that file."""
    path = path.rstrip("/")
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_landing(spark: SparkSession, path: str, fmt: str, schema: StructType,
                 max_files: int | None = DEFAULT_MAX_FILES, options: dict | None = None) -> DataFrame:
    """Stream the files of a landing folder (or file pattern), oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(stream_location(spark, path))


def _file_key(path):
    """A file's address with one slash after ``file:``, since Spark writes both forms."""
    return re.sub("^file:/+", "file:/", path) if isinstance(path, str) else F.regexp_replace(path, "^file:/+", "file:/")


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header): the column names in the first line of every CSV file of a landing folder."""
    jvm, conf, rows = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for address in spark.read.text(path).inputFiles():
        file = jvm.org.apache.spark.paths.SparkPath.fromUrlString(address).toPath()
        stream = file.getFileSystem(conf).open(file)
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        rows.append((_file_key(address), next(csv.reader([(line or "").lstrip("\ufeff")]), [])))
    return spark.createDataFrame(rows, "file string, header array<string>")


def read_csv_landing(spark: SparkSession, path: str, fields: list[str],
                     max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """Stream CSV exports with header rows as text columns ``fields``, each found by its name.

    Files may have the columns in any order. One that a file lacks is NULL in its rows, and others are
    left out. A file that lands while the query starts fails its batch, which the next run repeats.
    """
    headers = csv_headers(spark, path)
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    schema = StructType([StructField(f"_{k}", StringType()) for k in range(width)])
    rows = read_landing(spark, path, "csv", schema, max_files, {"header": "true"}).withColumn(
        "file", _file_key(F.col("_metadata.file_path"))).join(headers, "file", "left")
    header = F.coalesce("header", F.raise_error(F.concat(F.lit("no header read yet: "), "file")).cast("array<string>"))
    values = F.map_from_arrays(header, F.slice(F.array(*schema.fieldNames()), 1, F.size(header)))
    return rows.withColumn("__row", values).select(*(F.col("__row")[name].alias(name) for name in fields), "file")


def append_stream(df: DataFrame, path: str, checkpoint: str, partition_by=(),
                  protected: bool = False, available_now: bool = True,
                  processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start an append-only Parquet sink.

    ``protected`` tables refuse a reset: if the table already holds committed
    files but its checkpoint is gone, starting again would reload everything
    and double the table, so the start is refused.
    """
    if protected and path_exists(spark_of(df), f"{path}/_spark_metadata") \
            and not path_exists(spark_of(df), f"{checkpoint}/offsets"):
        raise ResetRefused(f"{path} holds committed data but has no checkpoint; refusing a full reset")
    writer = df.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def ingest(rows: DataFrame, store: TableStore, table: str, every: str | None, partition_by=(),
           protected: bool = False) -> IngestResult | RunningIngestion:
    """Append a stream to a raw table: until all is read, or in batches ``every`` interval until stopped."""
    path = store.path(table)

    def start(name: str | None = None) -> StreamingQuery:
        return append_stream(rows, path, store.checkpoint(table), partition_by, protected, processing_time=every, name=name)

    if every:
        return RunningIngestion(rows.sparkSession, start, IngestResult(table, path))
    return drain(start(), table, path)


def _with_rule_counts(df: DataFrame, rules, name: str) -> DataFrame:
    observed = df.observe(name, F.count(F.lit(1)).alias("rows"), *violation_metrics(rules))
    return observed.filter(passes_all(rules))


# --------------------------------------------------------------------------
# Raw tables
# --------------------------------------------------------------------------

# The declared change schema plus the landing file name the collector adds.
ORDER_LANDING_SCHEMA = StructType(silver.ORDER_CHANGE_SCHEMA.fields + [
    StructField("landing_file", StringType()), StructField("landed_at", TimestampType())])

# Event fields as every landing file may deliver them; a file without one gives NULL in it.
EVENT_LANDING_SCHEMA = StructType([
    StructField(name, DoubleType() if name == "event_value" else StringType()) for name in silver.EVENT_FIELDS])

STREAM_RECORD_SCHEMA = StructType([
    StructField("partition_key", StringType()), StructField("sequence_number", StringType()),
    StructField("arrival_ts", TimestampType()), StructField("data", BinaryType()), StructField("shard_id", StringType())])

RAW_ORDER_COLUMNS = silver.CHANGE_COLUMNS + ["ingest_timestamp", "ingest_date", "source_file"]
RAW_EVENT_COLUMNS = [c for c in silver.EVENT_FIELDS] + ["ingest_timestamp", "ingest_date", "source_file"]
#: What an export says about itself.
EXPORT_LINEAGE = ["export_file", "exported_at"]
RAW_CUSTOMER_COLUMNS = silver.CUSTOMER_FIELDS + ["ingest_timestamp", "ingest_date", "source_file"]
RAW_STREAM_COLUMNS = ["partition_key", "sequence_number", "kinesis_timestamp", "data",
                      "ingest_timestamp", "ingest_date"]


def _source(df: DataFrame, column: str):
    return F.col(column) if column in df.columns else F.col("_metadata.file_path")


def ingest_order_changes(spark: SparkSession, landing: str, store: TableStore,
                         max_files: int | None = DEFAULT_MAX_FILES, fmt: str = "parquet",
                         every: str | None = None) -> IngestResult | RunningIngestion:
    """Append landed order changes with lineage; drop unknown operations and missing ids."""
    stream = read_landing(spark, landing, fmt, ORDER_LANDING_SCHEMA, max_files)
    ts = F.current_timestamp()
    stamped = stream.select(*silver.CHANGE_COLUMNS, ts.alias("ingest_timestamp"),
                            F.to_date(ts).alias("ingest_date"),
                            _source(stream, "landing_file").alias("source_file"))
    kept = _with_rule_counts(stamped, H.change_rules(), "raw_cdc_orders")
    return ingest(kept, store, "raw_cdc_orders", every, ("ingest_date",), protected=True)


def ingest_web_events(spark: SparkSession, landing: str, store: TableStore,
                      max_files: int | None = DEFAULT_MAX_FILES, fmt: str = "parquet",
                      every: str | None = None) -> IngestResult | RunningIngestion:
    """Append landed events with lineage; keep rows with an id and a timestamp.

    Event fields are read as declared, so it does not matter which files come first; files from
    before a column existed give NULL in it. Only the lineage columns follow the inferred schema.
    """
    schema = declared_first(
        EVENT_LANDING_SCHEMA, infer_schema(spark, landing, fmt, store.path("_schemas/web_events")))
    stream = read_landing(spark, landing, fmt, schema, max_files)
    ts = F.current_timestamp()
    stamped = stream.select(
        *[F.col(c) for c in silver.EVENT_FIELDS],
        F.col("landed_at").try_cast("timestamp").alias("landed_at") if "landed_at" in stream.columns else ts.alias("landed_at"),
        F.col("landing_file") if "landing_file" in stream.columns
        else F.col("_metadata.file_path").alias("landing_file"),
        ts.alias("ingest_timestamp"), F.to_date(ts).alias("ingest_date"),
        _source(stream, "landing_file").alias("source_file"))
    kept = _with_rule_counts(stamped, silver.RAW_EVENT_RULES, "raw_events")
    return ingest(kept, store, "raw_events", every, ("ingest_date",), protected=True)


def ingest_crm_exports(spark: SparkSession, landing: str, store: TableStore,
                       max_files: int | None = DEFAULT_MAX_FILES, fmt: str = "parquet",
                       every: str | None = None) -> IngestResult | RunningIngestion:
    """Append CRM export rows with lineage; keep rows with an id and a well-formed email.

    CSV exports have a header row, and each file's columns are found by their names in it. Headers are
    read when a run starts, so CSV exports are ingested by runs that end, one for each delivery.
    """
    if fmt == "csv":
        if every:
            raise ValueError("CSV exports need a run for each delivery: leave out the interval")
        stream = read_csv_landing(spark, landing, silver.CUSTOMER_FIELDS + EXPORT_LINEAGE, max_files)
        source = F.coalesce("export_file", "file")
    else:
        schema = infer_schema(spark, landing, fmt, store.path("_schemas/crm_exports"))
        stream = read_landing(spark, landing, fmt, schema, max_files)
        source = _source(stream, "export_file")
    ts = F.current_timestamp()
    exported = F.col("exported_at").try_cast("timestamp") if "exported_at" in stream.columns else F.lit(None)
    stamped = stream.select(
        *[F.col(c).cast("string") for c in silver.CUSTOMER_FIELDS],
        F.coalesce(exported, ts).alias("exported_at"), source.alias("export_file"),
        ts.alias("ingest_timestamp"), F.to_date(ts).alias("ingest_date"), source.alias("source_file"))
    kept = _with_rule_counts(stamped, silver.RAW_CUSTOMER_RULES, "raw_customers")
    return ingest(kept, store, "raw_customers", every, ("ingest_date",))


def ingest_stream_records(spark: SparkSession, stream_name: str | None, store: TableStore,
                          max_files: int | None = DEFAULT_MAX_FILES, fmt: str = "parquet",
                          every: str | None = None) -> IngestResult | RunningIngestion:
    """Read a message stream from its oldest retained record into the raw stream table.

    ``stream_name`` locates the stream's retained records; a missing name is
    an error. ``ingest_date`` is the arrival date of each record.
    """
    if not stream_name:
        raise ValueError("no stream named: give the location of the stream's records")
    stream = read_landing(spark, stream_name, fmt, STREAM_RECORD_SCHEMA, max_files,
                          {"latestFirst": "false"})
    envelopes = stream.select(
        "partition_key", "sequence_number", F.col("arrival_ts").alias("kinesis_timestamp"),
        utf8_text("data").alias("data"),
        F.current_timestamp().alias("ingest_timestamp"),
        F.to_date("arrival_ts").alias("ingest_date"))
    kept = _with_rule_counts(envelopes, silver.RAW_STREAM_RULES, "raw_kinesis_stream")
    return ingest(kept, store, "raw_kinesis_stream", every)


def committed_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a table folder (for inspection and tests)."""
    return list_dir(spark, path)
