"""Parquet tables with exactly-once batch writes.

Table directory layout::

    _declarations/000001.json                        metadata (schema, data path); latest applies
    data-<id>/_writer=<name>/_batch=<n>/*.parquet    one directory per batch
    _staging/                                        writes in progress

Everything is written under ``_staging`` and then renamed into place, so readers never see partial
batches, and a batch whose directory exists is not written again. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames. No file is ever replaced or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from eventweir.filesystem import Location
from eventweir.functions.text import quoted
from eventweir.functions.times import utc_day
from eventweir.schemas import BATCH, BUCKET, DAY, WRITER
from eventweir.sinks.retry import with_retries
from eventweir.sources.logs import ROW_GROUP_BYTES, read_log


@dataclass(frozen=True, order=True)
class Batch:
    """The idempotency key of a write: a writer name and that writer's batch number."""

    writer: str
    number: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.writer, re.ASCII):
            raise ValueError(
                f"a writer's name takes letters, digits, '_', '.' and '-': {self}"
            )

    def __truediv__(self, name: str) -> Batch:
        """Derive a sub-batch key for one of several writes this batch makes to the same table."""
        return Batch(f"{self.writer}.{name}", self.number)


MergeFunction = Callable[[DataFrame], DataFrame]

# The batch that holds a table's seed data.
INITIAL_BATCH = Batch("initial")


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    day_of: str | None
    version: int = 1
    data: str = "data-initial"
    # Per writer, the inclusive [first, last] ranges of batch numbers compacted by rewrites.
    absorbed: dict[str, list[list[int]]] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 1

    def bucket_of(self, key: Column | str) -> Column:
        return pmod(xxhash64(key), lit(self.buckets)).cast("int")

    def absorbing(self, batches: Iterable[Batch]) -> _TableMetadata:
        intervals = [
            (writer, *r) for writer, ranges in self.absorbed.items() for r in ranges
        ]
        intervals += [(batch.writer, batch.number, batch.number) for batch in batches]
        merged_ranges: dict[str, list[list[int]]] = {}
        for writer, first, last in sorted(intervals):
            ranges = merged_ranges.setdefault(writer, [])
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], last)
            else:
                ranges.append([first, last])
        return replace(self, absorbed=merged_ranges)


class Table:
    """An append-only table.

    The table is created with ``schema`` if it does not exist. It can be partitioned by ``day``,
    derived from the timestamp column ``day_of``, and hash-partitioned into ``buckets`` buckets on
    ``bucket_by``, which is also the sort key within files. An existing table keeps its metadata.
    """

    _file_options: ClassVar[dict[str, int]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_of: str | None = None,
        bucket_by: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._declarations = self.location / "_declarations"
        if not self._declarations.names():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            metadata = _TableMetadata(
                parsed_schema.jsonValue(), day_of, bucket_by=bucket_by, buckets=buckets
            )
            (self.location / metadata.data).make_folder()
            # Another process may be creating the table concurrently; the first commit wins.
            with suppress(FileExistsError):
                self._declare(metadata)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._declaration().schema)

    @property
    def day_of(self) -> str | None:
        return self._declaration().day_of

    def bucket_of(self, key: Column | str) -> Column:
        """Return the ``_bucket`` that this key hashes to."""
        return self._declaration().bucket_of(key)

    def read(self, *partition_cols: str) -> DataFrame:
        """Read all rows.

        ``partition_cols`` may add ``_writer``, ``_batch``, ``day`` and ``_bucket``.
        """
        metadata = self._declaration()
        schema = StructType.fromJson(metadata.schema)
        columns = [*schema.names, *partition_cols]
        schema.add(WRITER, "string").add(BATCH, "long")
        if metadata.day_of:
            schema.add(DAY, "date")
        if metadata.bucket_by:
            schema.add(BUCKET, "integer")
        df = self.spark.read.schema(schema).parquet(
            f"{self.location.path}/{metadata.data}"
        )
        return df.selectExpr(*map(quoted, columns))

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read one of the batches listed by :meth:`batches`."""
        metadata = self._declaration()
        reader = self.spark.read.schema(StructType.fromJson(metadata.schema))
        return reader.parquet(
            self._folder(metadata, batch).path, recursiveFileLookup=True
        )

    def batches(self) -> list[Batch]:
        """List the separately stored batches: those from the last rewrite onward."""
        data_dir = self.location / self._declaration().data
        return sorted(
            Batch(writer_dir.partition("=")[2], int(batch_dir.partition("=")[2]))
            for writer_dir in data_dir.names()
            for batch_dir in (data_dir / writer_dir).names()
        )

    def has(self, batch: Batch) -> bool:
        """Return whether this batch has been committed to the table."""
        metadata = self._declaration()
        ranges = metadata.absorbed.get(batch.writer, [])
        is_compacted = any(first <= batch.number <= last for first, last in ranges)
        return is_compacted or self._folder(metadata, batch).exists()

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append ``df`` unless the batch is already committed. Missing columns become null."""

        def write() -> None:
            if not self.has(batch):
                self._write(df, self._declaration(), batch)

        with_retries(write)

    def append_computing(self, df: DataFrame, batch: Batch) -> None:
        """Like :meth:`append`, but evaluate ``df`` even if the batch is already committed.

        A stateful stream commits its state for a replayed batch only if the batch is evaluated.
        """
        if self.has(batch):
            df.write.format("noop").mode("append").save()
        else:
            self.append(df, batch)

    def rewrite(
        self, func: Callable[[DataFrame], DataFrame], day_of: str | None = None
    ) -> None:
        """Overwrite the table with ``func(df)``, partitioning by ``day_of`` from now on if given.

        Readers see the old rows until the rewrite commits. Pause the table's writers first:
        a rewrite that detects a concurrent write fails and leaves the table unchanged.
        """
        old_metadata = self._declaration()
        batches = self.batches()
        new_metadata = replace(
            old_metadata.absorbing(batches),
            day_of=day_of or old_metadata.day_of,
            version=old_metadata.version + 1,
            data=f"data-{uuid.uuid4().hex}",
        )
        df = func(self.read())
        with_retries(lambda: self._write(df, new_metadata, Batch("rewrite")))
        if self._declaration() != old_metadata or self.batches() != batches:
            raise RuntimeError(
                f"{self.location.path} changed while it was being rewritten"
            )
        self._declare(new_metadata)

    def widen(self, schema: StructType) -> None:
        """Append columns to the schema without rewriting data. They are null in existing rows."""
        if schema.fields[: len(self.schema)] != self.schema.fields:
            raise ValueError(
                "a wider schema must begin with the table's present columns"
            )
        metadata = self._declaration()
        self._declare(
            replace(metadata, schema=schema.jsonValue(), version=metadata.version + 1)
        )

    def retired_folders(self) -> list[str]:
        """List directories superseded by rewrites. They can be deleted once no job reads them."""
        current_dir = self._declaration().data
        names = (name for name in self.location.names() if name.startswith("data-"))
        return [f"{self.location.path}/{name}" for name in names if name != current_dir]

    def _write(self, df: DataFrame, metadata: _TableMetadata, batch: Batch) -> None:
        df = _align_to_schema(df, StructType.fromJson(metadata.schema))
        part_cols = []
        if metadata.day_of:
            df = df.withColumn(DAY, utc_day(metadata.day_of))
            part_cols = [DAY]
        if key := metadata.bucket_by:
            df = df.withColumn(BUCKET, metadata.bucket_of(key))
            part_cols = [*part_cols, BUCKET]
            # Rebalance to write each small bucket as one file and split large or skewed ones.
            df = df.hint("rebalance", *part_cols).sortWithinPartitions(*part_cols, key)
        staging_dir = self.location.staging()
        df.write.options(**self._file_options).partitionBy(*part_cols).parquet(
            staging_dir.path
        )
        staging_dir.move_to(self._folder(metadata, batch))

    def _folder(self, metadata: _TableMetadata, batch: Batch) -> Location:
        return (
            self.location
            / f"{metadata.data}/{WRITER}={batch.writer}/{BATCH}={batch.number}"
        )

    def _declaration(self) -> _TableMetadata:
        latest_file = self._declarations / self._declarations.names()[-1]
        return _TableMetadata(**json.loads(latest_file.read_text()))

    def _declare(self, metadata: _TableMetadata) -> None:
        staging_file = self.location.staging()
        staging_file.write_text(json.dumps(asdict(metadata), indent=2))
        staging_file.move_to(self._declarations / f"{metadata.version:06}.json")


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    source_types = {column.name: column.dataType for column in df.schema}
    select_exprs = []
    for column in schema:
        name = expr = quoted(column.name)
        if source_types.get(column.name) != column.dataType:
            source = name if column.name in source_types else "NULL"
            expr = f"CAST({source} AS {column.dataType.simpleString()}) AS {name}"
        select_exprs.append(expr)
    return df.selectExpr(*select_exprs)


class Log(Table):
    """A streaming source table. Other programs may add Parquet files anywhere in its directory."""

    _file_options = {"parquet.block.size": ROW_GROUP_BYTES}

    def retained(self) -> DataFrame:
        """Read all rows, including those from external writers."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.location.path, recursiveFileLookup=True)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and future rows."""
        return read_log(
            self.spark, self.location.path, self.schema, max_bytes_per_batch
        )

    def rewrite(
        self, func: Callable[[DataFrame], DataFrame], day_of: str | None = None
    ) -> None:
        raise TypeError(
            "a log cannot be rewritten: its readers would take the rows for new ones"
        )


class KeyedTable(Table):
    """A merge-on-read table with one current row per key.

    Upsert cost depends on the batch size, not the table size. ``merge`` reduces the changes for
    each key to one row; see :mod:`eventweir.operators.merging`. With ``compact_after``, which
    requires a single writer, the table is compacted whenever its batch count exceeds that value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction,
        compact_after: int | None = None,
        bucket_by: str | None = None,
        buckets: int = 1,
    ):
        super().__init__(spark, path, schema, bucket_by=bucket_by, buckets=buckets)
        self.merge = merge
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Insert new keys and merge into existing ones, unless the batch is already committed."""
        self.append(df, batch)
        if self.compact_after and len(self.batches()) > self.compact_after:
            self.compact()

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.read())

    def compact(self) -> None:
        """Replace the stored changes with the merged current rows."""
        self.rewrite(self.merge)
