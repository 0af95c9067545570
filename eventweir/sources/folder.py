"""Poll a directory for new files when upload notices are not available."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from eventweir import schemas
from eventweir.filesystem import Location
from eventweir.session import materialize, scratch_path
from eventweir.sinks.table import Batch, Log
from eventweir.sources.buckets import list_files
from eventweir.sources.logs import batch_bytes

# Hadoop's naming conventions for files and directories that are still being written.
_TEMP_FILE_PATTERN = r"(\A|/)[._]|\._COPYING_\z"


class WatchedFolder:
    """Logs each new file under ``path`` as an upload, timestamped with its modification time.

    Files must be created atomically, and are logged once even if overwritten later. All names are
    included, unless ``skip_unfinished`` excludes those starting with ``_`` or ``.`` or ending in
    ``._COPYING_``. Executors list the directory and anti-join it against the log at ``log_path``,
    so no single process has to hold the full listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log_path: str,
        skip_unfinished: bool = False,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.skip_unfinished = skip_unfinished
        self.log = Log(spark, log_path, schemas.UPLOADS)

    def stream(self) -> DataFrame:
        """Scan once for new files, then return a stream of all uploads."""
        self.scan()
        return self.log.stream(batch_bytes(self.spark))

    def follow(self, interval: str) -> StreamingQuery:
        """Start a query that scans every ``interval``, alongside the job reading :meth:`stream`."""
        ticks = self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        return (
            ticks.writeStream.foreachBatch(lambda batch_df, batch_id: self.scan())
            .trigger(processingTime=interval)
            .start(checkpointLocation=scratch_path(self.spark, "ticks"))
        )

    def scan(self) -> None:
        """Append new files to the log. Only one watcher may scan a directory at a time."""
        files = list_files(self.spark, self.folder.path).withColumnRenamed(
            "path", "target"
        )
        if self.skip_unfinished:
            files = files.where(~col("target").rlike(_TEMP_FILE_PATTERN))
        new_files = materialize(files.join(self.log.read(), "target", "left_anti"))
        if new_files.isEmpty():
            return
        columns = {
            "message_id": xxhash64("target"),
            "publish_time": col("modified_at"),
            "root": lit(self.folder.uri()),
            "is_literal": lit(True),
            "is_finished": lit(True),
        }
        self.log.append(
            new_files.withColumns(columns).hint("rebalance"), Batch(uuid.uuid4().hex)
        )
