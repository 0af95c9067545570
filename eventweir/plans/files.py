"""Jobs that process uploaded files and their notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    element_at,
    get_json_object,
    octet_length,
    percentile_approx,
    split,
)

from eventweir.analytics.audits import build_file_report
from eventweir.operators.notices import resolve_notices
from eventweir.sinks.publish import export_files
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.buckets import read_announced_lines, write_files
from eventweir.sources.dataset import read_table, stream_table
from eventweir.sources.folder import WatchedFolder
from eventweir.streaming.files import FileCounts, FileLog


def read_noticed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notices and log the lines of the files they match, with the notice's timestamp.

    A duplicate notice reloads its file. Notices that match no file are recorded and skipped.
    """
    warehouse = Warehouse.scratch(spark)
    write_files(read_table(spark, data_dir, "bucket_files"), warehouse.bucket_root)
    notices = stream_table(spark, data_dir, "file_notices")
    return FileLog(warehouse, strict=False).catch_up(notices).drop("compression")


def resolve_file_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the file source, labeling each notice ignored, incomplete, unmatched or matched."""
    notices = read_table(spark, data_dir, "file_notices")
    return resolve_notices(notices, read_table(spark, data_dir, "bucket_files"))


def watch_upload_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per file as the files land in a watched folder.

    The older half is written first. The watcher is then restarted and reads only the new files.
    """
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "bucket_files")
    job = FileCounts(warehouse, upload_times=files.select("file_path", "modified_at"))
    folder = WatchedFolder(spark, warehouse.bucket_root, warehouse.path("uploads"))
    is_older = (
        col("modified_at") <= files.agg(percentile_approx("modified_at", 0.5)).scalar()
    )
    for batch_filter in (is_older, ~is_older):
        write_files(files.where(batch_filter), warehouse.bucket_root)
        job.catch_up(folder.stream())
    return job.result()


def export_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the outbox as JSON Lines files with upload notices, and return stats per daily folder.

    The files are read back through their notices, the same way ingestion would read them.
    """
    warehouse = Warehouse.scratch(spark)
    outbox = read_table(spark, data_dir, "outbox_events")
    export_files(outbox, warehouse, "exports", Batch("outbox"))
    return (
        read_announced_lines(warehouse.notices.read(), warehouse.bucket_root)
        .groupBy(element_at(split("file_path", "/"), -2).alias("folder"))
        .agg(
            count("*").alias("lines"),
            count_distinct(get_json_object("payload", "$.UUID")).alias("event_uuids"),
            F.sum(octet_length("payload") + len("\n")).alias("text_bytes"),
            count_distinct("file_path").alias("files"),
        )
    )


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load count, amount of valid data and event age."""
    notices = read_table(spark, data_dir, "file_notices")
    return build_file_report(notices, read_table(spark, data_dir, "bucket_files"))
