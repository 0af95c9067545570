"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir import schemas
from eventweir.sources.logs import batch_bytes, read_log

TABLE_SCHEMAS = {
    "messages": schemas.MESSAGES,
    "file_notices": schemas.NOTICES,
    "bucket_files": "file_path string, modified_at timestamp, file_text string",
    "outbox_events": (
        "event_uuid string, event_name string, user_uuid string, event_time timestamp, "
        "event_metadata map<string,string>"
    ),
    "app_users": schemas.ACCOUNTS,
    "raw_history": (
        "event_uuid string, event_name string, user_uuid string, event_time timestamp, "
        "event_tag string"
    ),
    "cell_history": (
        "row_key string, cell_family string, qualifier string, cell_value string, "
        "written_at timestamp"
    ),
    "dead_letter_history": "failed_at timestamp, failed_data string",
    "rollup_history": "event_name string, total bigint, window_stamp timestamp",
    "sink_schemas": "schema_name string, field_name string, field_type string",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, in micro-batches sized for the cluster."""
    # The streaming source rejects a single file path, but accepts a glob that matches one file.
    return read_log(
        spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name], batch_bytes(spark)
    )
