"""Tables kept as small deltas that readers merge, and that are folded from time to time.

Each micro-batch writes only its own rows, once. A reader unites them with the last folded part and
merges them by the table's own rule, so a batch costs what it brings and not what the table holds.
After ``fold_after`` batches the merged table is written as the new folded part. Nothing is removed:
older folders stay until a retention process prunes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from cartwheel.sources.store import TableStore

BATCH = "__batch"


class DeltaTable:
    """A table of batches whose rows ``merge`` turns into the table's present rows.

    ``merge`` gets all rows with the number of their batch in ``BATCH``, folded ones with the lowest, and
    must give the same result when its own earlier result stands for the rows merged into it. With
    ``merged_batches``, every batch is such a result, and a single one is read as it is.
    """

    def __init__(self, store: TableStore, name: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 partition_by: tuple[str, ...] = (), fold_after: int = 50, merged_batches: bool = False):
        self.store, self.name, self.schema, self.merge = store, name, schema, merge
        self.partition_by, self.fold_after, self.merged_batches = partition_by, fold_after, merged_batches

    def _folded(self) -> tuple[int, str | None]:
        parts = self.store.published_batches(f"{self.name}_folded")
        return max(parts.items(), default=(-1, None))

    def rows(self) -> DataFrame:
        """The rows as written, with the batch that they came with."""
        through, path = self._folded()
        rows = self.store.read_batches(self.name, f"{self.schema}, {BATCH} BIGINT", BATCH, after=through)
        if path:
            folded = self.store.spark.read.schema(self.schema).parquet(path).withColumn(BATCH, F.lit(-1).cast("bigint"))
            rows = rows.unionByName(folded)
        return rows

    def read(self) -> DataFrame:
        through, path = self._folded()
        parts = len(self.store.published_batches(self.name, after=through)) + bool(path)
        return self.rows().drop(BATCH) if self.merged_batches and parts == 1 else self.merge(self.rows())

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Publish a batch's rows; a batch that was published before changes nothing."""
        self.store.publish_batch(rows, self.name, batch_id, self.partition_by)
        through, _ = self._folded()
        if len(self.store.published_batches(self.name, after=through)) >= self.fold_after:
            self.store.publish_batch(self.read(), f"{self.name}_folded", batch_id, self.partition_by)
