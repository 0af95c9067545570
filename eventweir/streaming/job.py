"""Base classes for jobs that derive a table from a message stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventweir.sinks.table import Batch, KeyedTable, MergeFunction, Table
from eventweir.sinks.warehouse import Warehouse
from eventweir.streaming.batches import start_foreach_batch


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in the warehouse under ``name``."""

    name: ClassVar[str]

    # Number of batches that keyed tables accumulate before compaction. Use None when keys rarely
    # repeat, since compaction would rewrite a growing table for little benefit.
    compact_after: ClassVar[int | None] = 100

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the input stream to the rows and columns that :meth:`write` needs."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. After a crash, this is called again with the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process available input and stop."""
        checkpoint = self.warehouse.checkpoint(self.name)
        return start_foreach_batch(
            self.prepare(stream), self.write, checkpoint, interval
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(self, table_name: str, schema: str, day_of: str | None = None) -> Table:
        path = self.warehouse.path(f"{self.name}/{table_name}")
        return Table(self.warehouse.spark, path, schema, day_of)

    def _keyed_table(
        self, table_name: str, schema: str, merge: MergeFunction
    ) -> KeyedTable:
        path = self.warehouse.path(f"{self.name}/{table_name}")
        return KeyedTable(self.warehouse.spark, path, schema, merge, self.compact_after)


class UpsertJob(StreamJob):
    """A job that aggregates each batch to one row per key and upserts the result into a table.

    Use this for results that accept arbitrarily late data. A watermark could never evict their
    keys, so keeping them in the state store would cause unbounded state growth.
    """

    schema: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = self._keyed_table("rows", self.schema, self.merge)

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge table rows into one row per key. The result must not depend on row order."""

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch to one row per key, matching the table's schema."""
        return self.merge(batch_df)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert(self.summarise(batch_df), batch)

    def result(self) -> DataFrame:
        return self.table.current()
