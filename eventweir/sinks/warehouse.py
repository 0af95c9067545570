"""The inputs, outputs and checkpoints of one deployment, under a single root directory."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventweir import schemas
from eventweir.operators.cells import (
    break_ties,
    aggregate_by_row_key,
    leading_versions,
    surviving_updates,
)
from eventweir.operators.merging import add_up
from eventweir.operators.rollups import PARTIAL_COUNTS_SCHEMA
from eventweir.operators.skew import lookup_join
from eventweir.schemas import BUCKET
from eventweir.session import materialize, parallelism, scratch_path, stored
from eventweir.sinks.table import KeyedTable, Log, Table


class CellTable(KeyedTable):
    """A wide-column table, stored as one row per update and read as one row per current cell.

    Every load is bucketed and sorted by row key. ``buckets`` defaults to the parallelism of the
    cluster that creates the table, with a minimum of 8. A point lookup opens only one bucket's
    files and skips the Parquet pages that cannot contain the key.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        bucket_spec = {
            "bucket_by": "row_key",
            "buckets": buckets or max(parallelism(spark), 8),
        }
        super().__init__(
            spark, path, schemas.CELL_UPDATES, surviving_updates, **bucket_spec
        )

    def current(self) -> DataFrame:
        """Return each cell's current ``value``, ``written_at`` time and number of ``versions``."""
        updates = self.read()
        return break_ties(self._leading(updates), updates)

    def row(self, row_key: str) -> DataFrame:
        """Return the current cells for one row key."""
        in_bucket = col(BUCKET) == self.bucket_of(lit(row_key))
        updates = self.read(BUCKET).where(in_bucket & (col("row_key") == row_key))
        return break_ties(leading_versions(updates), updates)

    def rows(self, keys: DataFrame) -> DataFrame:
        """Return the current cells for each distinct ``row_key`` in ``keys``, however many.

        Only buckets that the keys hash to are read. A key with no cells yields one row with
        nulls in all other columns.
        """
        keys = materialize(keys.select("row_key").dropna().distinct())
        bucket_ids = [
            row[0]
            for row in keys.select(self.bucket_of("row_key")).distinct().collect()
        ]
        candidates = self.read(BUCKET).where(col(BUCKET).isin(bucket_ids))
        updates = lookup_join(candidates, keys, ["row_key"], "left_semi")
        # The aggregation scans the updates several times; store them to avoid repeating the join.
        latest_versions = self._leading(stored(updates.drop("payload"), "updates"))
        return keys.join(break_ties(latest_versions, updates), "row_key", "left")

    def _leading(self, updates: DataFrame) -> DataFrame:
        return stored(aggregate_by_row_key(updates, leading_versions), "cells")


class Warehouse:
    """Derives every location from ``root``. Tables are created on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, query_name: str) -> str:
        return self.path(f"checkpoints/{query_name}")

    @property
    def bucket_root(self) -> str:
        """The parent directory of all upload buckets."""
        return self.path("buckets")

    @cached_property
    def messages(self) -> Log:
        """The log of live messages."""
        return Log(self.spark, self.path("messages"), schemas.MESSAGES)

    @cached_property
    def notices(self) -> Log:
        """The log of file upload notices."""
        return Log(self.spark, self.path("notices"), schemas.NOTICES)

    @cached_property
    def raw(self) -> Table:
        """One typed row per record that conforms to the schema."""
        return Table(
            self.spark, self.path("raw"), schemas.table_schema(schemas.RAW_FIELDS)
        )

    @cached_property
    def cells(self) -> CellTable:
        """Every field of every event as a string, keyed by event ID."""
        return CellTable(self.spark, self.path("cells"))

    @cached_property
    def rollups(self) -> KeyedTable:
        """Counts per event name and window. Corrections are added to the stored count."""
        schema = schemas.table_schema(schemas.ROLLUP_FIELDS)
        merge = partial(add_up, keys=["event", "timestamp"])
        return KeyedTable(self.spark, self.path("rollups"), schema, merge)

    @cached_property
    def dead_letters(self) -> Table:
        """Records rejected by any pipeline stage."""
        return Table(self.spark, self.path("dead_letters"), schemas.DEAD_LETTERS)

    @cached_property
    def unusable_notices(self) -> Table:
        """Notices that were incomplete, matched no file or referenced a corrupt file."""
        return Table(
            self.spark, self.path("unusable_notices"), schemas.UNUSABLE_NOTICES
        )

    @cached_property
    def matched_files(self) -> Table:
        """The files that each batch of notices matched on its first attempt."""
        return Table(self.spark, self.path("matched_files"), schemas.MATCHED_FILES)

    @cached_property
    def progress(self) -> KeyedTable:
        """Ingestion offsets and input metrics for each broker partition."""
        sum_cols = ["inputs", "input_bytes", "valid_records"]
        merge = partial(add_up, keys=["topic", "partition_id"], sums=sum_cols)
        path = self.path("progress")
        return KeyedTable(self.spark, path, schemas.PROGRESS, merge, compact_after=100)

    @cached_property
    def accounts(self) -> KeyedTable:
        """One row per user. Upserts sum likes, keep the latest timestamps and ignore nulls."""
        merge = partial(add_up, keys=["user_uuid"], sums=["likes"])
        return KeyedTable(self.spark, self.path("accounts"), schemas.ACCOUNTS, merge)

    @cached_property
    def tallies(self) -> Log:
        """Per-batch partial counts that feed the rollups."""
        return Log(self.spark, self.path("tallies"), PARTIAL_COUNTS_SCHEMA)
