"""Reading corpus tables and cutting long plans with tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.sources.store import new_run_id, shared_root
from cartwheel.sources.tables import read_table

#: Python workers get and return texts in batches of about so many bytes, whatever their number of rows.
BATCH_BYTES = 4 << 20


#: Bytes that a writer gathers before it writes; every core holds so many, with whole texts in them.
ROW_GROUP_BYTES = 16 << 20


def in_batches(df: DataFrame, run: Callable[..., pa.Array], kind: str):
    """A function of columns of `df` that calls `run` with batches bounded as below.

    Only its own columns go to Python; the others stay where they are.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return F.arrow_udf(run, kind)


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema
) -> DataFrame:
    """`df.mapInArrow(run, schema)` with batches bounded by bytes, so long texts don't fill the memory.

    Spark has this bound as a setting of the session, which stays at BATCH_BYTES afterwards.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a corpus folder: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back.

    Later steps then reuse the rows instead of computing them again, see the same rows whatever
    happens to executors, and start from a short plan.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
