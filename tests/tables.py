"""Helpers for building small, synthetic test inputs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.sources.dataset import TABLE_SCHEMAS
from eventweir.sources.logs import read_log

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START, which is midnight UTC on a Monday."""
    return START + timedelta(seconds=seconds)


def make_event_payload(name, event_uuid="e", user="u", **extra_fields) -> str:
    """Build an event payload in the JSON wire format."""
    return json.dumps(
        {"Name": name, "UUID": event_uuid, "UserUUID": user, **extra_fields}
    )


def make_message(message_id, seconds, payload, delay=0, publisher="p") -> tuple:
    return (
        message_id,
        timestamp_at(seconds),
        timestamp_at(seconds + delay),
        publisher,
        payload,
    )


def make_notification(message_id, seconds, path, event_type="OBJECT_FINALIZE") -> tuple:
    bucket, _, object_id = path.partition("/")
    return (
        message_id,
        timestamp_at(seconds),
        {"eventType": event_type, "bucketId": bucket, "objectId": object_id},
    )


def wrap_payload(payload, depth=1) -> str:
    for _ in range(depth):
        payload = json.dumps({"json": payload})
    return payload


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. `name` is an input table name or DDL."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(name, name)))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS.get(name, name)
    )


def write_dataset(data_dir: Path, tables: dict[str, Sequence[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class AppendOnlyLog:
    """A file-based log for streaming tests that writes one Parquet file per append."""

    def __init__(self, spark: SparkSession, folder: Path | str, name: str = "messages"):
        self.spark = spark
        self.folder = Path(folder)
        self.name = name
        self.folder.mkdir(parents=True, exist_ok=True)

    def add(self, rows: Sequence[tuple]) -> DataFrame:
        """Append the rows and return the log as a streaming DataFrame."""
        temp_path = self.folder / "_unfinished"
        pq.write_table(make_arrow_table(self.name, rows), temp_path)
        temp_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")
        return self.stream()

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        return read_log(
            self.spark, str(self.folder), TABLE_SCHEMAS[self.name], max_bytes_per_batch
        )


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
