"""Streaming jobs that process only uploaded files."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, current_timestamp

from eventweir import schemas
from eventweir.functions.times import period_end
from eventweir.loading.parts import read_uploads
from eventweir.loading.records import quarantine_unusable_notices
from eventweir.operators.dead_letters import failures, build_dead_letters
from eventweir.operators.decode import decode, is_valid
from eventweir.operators.merging import add_up
from eventweir.session import cached
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.buckets import notices_to_uploads
from eventweir.streaming.job import StreamJob


class FileJob(StreamJob):
    """Base class for jobs that read files from a watched folder or a notification stream.

    Notification paths are resolved under ``bucket_root``. About ``part_bytes`` are read at a time.
    An unusable upload fails the job in ``strict`` mode and is quarantined otherwise.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        bucket_root: str | None = None,
        strict: bool = True,
        part_bytes: int | None = None,
    ):
        super().__init__(warehouse)
        self.bucket_root = bucket_root or warehouse.bucket_root
        self.strict, self.part_bytes = strict, part_bytes

    def reduce_lines(self, lines: DataFrame) -> DataFrame:
        """Select the columns that :meth:`write_lines` needs. The caller caches the result."""
        return lines

    @abstractmethod
    def write_lines(self, lines: DataFrame, part: Batch) -> None:
        """Write one part of a batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            notices_to_uploads(stream, self.bucket_root)
            if "attributes" in stream.columns
            else stream
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        for lines, part in read_uploads(
            batch_df, self.warehouse, batch, self.strict, self.part_bytes
        ):
            with cached(self.reduce_lines(lines)) as projected_df:
                self.write_lines(
                    quarantine_unusable_notices(projected_df, self.warehouse, part),
                    part,
                )


class FileLog(FileJob):
    """Appends each file line to a message log with the ID and timestamp of its upload."""

    name = "file_log"

    def __init__(self, warehouse: Warehouse, **options):
        super().__init__(warehouse, **options)
        self.log = self._table("log", schemas.FILE_LINES)

    def write_lines(self, lines: DataFrame, part: Batch) -> None:
        self.log.append(lines, part)

    def result(self) -> DataFrame:
        return self.log.read()


class FileCounts(FileJob):
    """Counts the valid lines of each file by event name and dead-letters invalid lines.

    Counts are timestamped with the file's upload minute. Copying or restoring a file changes its
    modification time, so ``upload_times`` can supply the original ``modified_at`` per ``file_path``.
    """

    name = "file_counts"
    compact_after = None

    def __init__(
        self, warehouse: Warehouse, upload_times: DataFrame | None = None, **options
    ):
        super().__init__(warehouse, **options)
        self.upload_times = upload_times
        # Large files are read in several parts, so their partial counts must be summed.
        self.counts = self._keyed_table(
            "counts",
            "file_path string, event string, total bigint, timestamp timestamp",
            partial(add_up, keys=["file_path", "event", "timestamp"]),
        )

    def reduce_lines(self, lines: DataFrame) -> DataFrame:
        metadata_cols = (name for name in lines.columns if name != "payload")
        return decode(lines).select(
            *metadata_cols, "event", failures({}).alias("failures")
        )

    def write_lines(self, lines: DataFrame, part: Batch) -> None:
        self.warehouse.dead_letters.append(
            build_dead_letters(lines, current_timestamp()), part
        )
        counts = (
            lines.where(is_valid())
            .groupBy("file_path", "publish_time", "event")
            .agg(count("*").alias("total"))
        )
        upload_time = col("publish_time")
        if self.upload_times is not None:
            counts = counts.join(self.upload_times, "file_path", "left")
            upload_time = coalesce("modified_at", upload_time)
        self.counts.upsert(
            counts.withColumn("timestamp", period_end(upload_time)), part
        )

    def result(self) -> DataFrame:
        return self.counts.current().select(self.counts.schema.names)
