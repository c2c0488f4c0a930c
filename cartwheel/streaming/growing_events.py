"""Event files whose columns change over time, landed in one table that grows with them.

Landing files are JSON lines. Each micro-batch first finds the fields and types of its lines. Fields that
the table lacks are added to its schema, and a number that was whole so far becomes fractional when a
file needs it; types never narrow, and fields of mixed kinds become text. A batch keeps the schema that it
was written with, so no older file is rewritten: readers convert each batch to the newest schema, and a
field that a batch did not have is NULL in its rows.

A line that is no JSON object has no fields, and is dropped like other rows without an id or a time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType, DataType, DecimalType, DoubleType, FloatType, LongType, NullType, StringType, StructField, StructType)

from cartwheel.operators.governance import SchemaChangeRejected
from cartwheel.operators.quality import passes_all
from cartwheel.plans.silver import RAW_EVENT_RULES
from cartwheel.sources.store import TableStore, read_text
from cartwheel.streaming.ingest import DEFAULT_MAX_FILES, stream_location

TABLE = "raw_growing_events"
ADOPT, REJECT = "adopt", "reject"
#: Fields that say where a line came from. They never become columns of their own.
LINEAGE = ("landing_file", "landed_at")
#: Columns that every version of the table has.
REQUIRED = StructType([StructField("event_id", StringType()), StructField("event_timestamp", StringType())])


def _column_type(found: DataType) -> DataType:
    """The table's type for a field: whole or fractional number, truth value, else text."""
    if isinstance(found, (DecimalType, DoubleType, FloatType)):
        return LongType() if isinstance(found, DecimalType) and found.scale == 0 and found.precision < 19 else DoubleType()
    return found if isinstance(found, (LongType, BooleanType, NullType)) else StringType()


def wider(one: DataType, two: DataType) -> DataType:
    """A type that holds the values of both."""
    if one == two or isinstance(two, NullType):
        return one
    if isinstance(one, NullType):
        return two
    return DoubleType() if {type(one), type(two)} == {LongType, DoubleType} else StringType()


def fields_of(lines: DataFrame) -> StructType:
    """The fields and types of JSON lines in the column ``value``."""
    found = lines.agg(F.schema_of_variant_agg(F.try_parse_json("value"))).first()[0] or ""
    if not found.startswith("OBJECT<"):  # no line is an object, or not all are
        objects = lines.filter(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT<"))
        found = objects.agg(F.schema_of_variant_agg(F.try_parse_json("value"))).first()[0] or "OBJECT<>"
    schema = StructType.fromDDL(f"row {found.replace('OBJECT<', 'STRUCT<')}")["row"].dataType
    return StructType([StructField(f.name, _column_type(f.dataType)) for f in schema.fields if f.name not in LINEAGE])


def grown(table: StructType, found: StructType) -> StructType:
    """The table's schema once it also holds the fields found."""
    new = {f.name: f.dataType for f in found.fields}
    kept = [StructField(f.name, wider(f.dataType, new.pop(f.name, f.dataType))) for f in table.fields]
    return StructType(kept + [StructField(name, kind) for name, kind in new.items() if not isinstance(kind, NullType)])


class GrowingEvents:
    """The raw table of events, kept as one folder for each batch with its own schema."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store

    def _versions(self) -> dict[str, list[str]]:
        """Batch folders by the schema that they were written with, oldest first."""
        found: dict[str, list[str]] = {}
        for _, path in sorted(self.store.published_batches(TABLE).items()):
            found.setdefault(read_text(self.spark, f"{path}/{self.store.PUBLISHED}"), []).append(path)
        return found

    def schema(self) -> StructType | None:
        """The present schema, or None before the first batch."""
        schema = None
        for text in self._versions():
            version = StructType.fromJson(json.loads(text))
            schema = version if schema is None else grown(schema, version)
        return schema

    def read(self) -> DataFrame:
        """All rows, in the present schema and with their lineage columns."""
        schema = self.schema() or REQUIRED
        lineage = "ingest_timestamp timestamp, ingest_date date, source_file string"
        rows = self.spark.createDataFrame([], StructType(schema.fields + StructType.fromDDL(lineage).fields))
        for text, paths in self._versions().items():
            written = StructType(StructType.fromJson(json.loads(text)).fields + StructType.fromDDL(lineage).fields)
            part = self.spark.read.schema(written).option("basePath", self.store.path(TABLE)).parquet(*paths)
            has = set(written.fieldNames())
            rows = rows.unionByName(part.select(*(
                F.col(f.name).cast(f.dataType) if f.name in has else F.lit(None).cast(f.dataType).alias(f.name)
                for f in rows.schema.fields)))
        return rows

    def refuse_new_columns(self, found: StructType) -> None:
        table = self.schema()
        new = [] if table is None else sorted(set(grown(table, found).fieldNames()) - set(table.fieldNames()))
        if new:
            raise SchemaChangeRejected("new columns not in the table: " + ", ".join(new))

    def land(self, lines: DataFrame, batch_id: int, mode: str) -> None:
        """Write a batch of lines (``value``, ``file``), once."""
        found = fields_of(lines)
        if mode == REJECT:
            self.refuse_new_columns(found)
        schema = grown(self.schema() or REQUIRED, found)
        fields = StructType(schema.fields + [StructField("landing_file", StringType())])
        now = F.current_timestamp()
        rows = lines.select(F.from_json("value", fields).alias("row"), "file").select(
            *(F.col("row")[name].alias(name) for name in schema.fieldNames()), now.alias("ingest_timestamp"),
            F.to_date(now).alias("ingest_date"), F.coalesce("row.landing_file", "file").alias("source_file"))
        self.store.publish_batch(rows.filter(passes_all(RAW_EVENT_RULES)), TABLE, batch_id, ("ingest_date",), schema.json())


def start_growing_events(spark: SparkSession, landing: str, store: TableStore, mode: str = ADOPT,
                         max_files: int | None = DEFAULT_MAX_FILES, every: str | None = None) -> StreamingQuery:
    """Start landing the files of a folder or pattern, in batches ``every`` interval or until all are read.

    With ``mode`` reject, files with a column that the table lacks are refused before anything is written,
    and so is a batch with such a file that lands later.
    """
    if mode not in (ADOPT, REJECT):
        raise ValueError(f"unknown mode {mode!r}: expected {ADOPT!r} or {REJECT!r}")
    table = GrowingEvents(spark, store)
    if mode == REJECT:
        table.refuse_new_columns(fields_of(spark.read.text(landing)))
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.load(stream_location(spark, landing)).select("value", F.col("_metadata.file_path").alias("file"))
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: table.land(batch, batch_id, mode)).option(
        "checkpointLocation", store.checkpoint(TABLE))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
