"""Decode and validate payloads. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from eventweir.functions.exact_json import to_exact_text_map
from eventweir.functions.json_values import (
    as_identifier,
    as_string,
    as_timestamp,
    parse_record,
)

EVENT_KEY = "Name"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer inlines a regular column's expression into every filter that uses it. A generator
    acts as an optimization barrier, and exploding a single-element array preserves the rows.
    """
    return rows.withColumn(name, explode(array(value)))


def with_record(rows: DataFrame, json_col: Column | str = "payload") -> DataFrame:
    """Parse the JSON object in ``json_col`` into ``record``, and add its text values as ``texts``.

    Both are null if the input is not a JSON object. ``texts`` is computed only if a plan uses it.
    """
    allow_duplicate_keys(rows.sparkSession)
    json_col = col(json_col) if isinstance(json_col, str) else json_col
    parsed = with_column_computed_once(rows, "record", parse_record(json_col))
    return parsed.withColumn("texts", to_exact_text_map(json_col, col("record")))


def decode_failure(record: Column, event_key: str = EVENT_KEY) -> Column:
    """Return the reason a parsed payload is invalid, or null if it is a valid record."""
    return (
        when(record.isNull(), "malformed_json")
        .when(record[event_key].isNull(), "missing_key")
        .when(as_string(record[event_key]).isNull(), "invalid_key")
    )


def decode(messages: DataFrame, event_key: str = EVENT_KEY) -> DataFrame:
    """Parse each ``payload`` with :func:`with_record` and validate it; no row is dropped.

    A payload is valid if it is a JSON object with a string under ``event_key``. That string
    becomes ``event``. Otherwise ``event`` is null and ``reason`` holds the decode error.
    """
    record = col("record")
    rows = with_column_computed_once(
        with_record(messages), "event", as_string(record[event_key])
    )
    return rows.withColumn(
        "reason", when(~is_valid(), decode_failure(record, event_key))
    )


def is_valid() -> Column:
    """Return whether a decoded row is a valid record."""
    return col("event").isNotNull()


def valid_records(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only the valid records."""
    return decode(messages).where(is_valid()).drop("reason")


def user_records(messages: DataFrame) -> DataFrame:
    """Return the valid records that have a user ID, adding it as ``user_uuid``."""
    return with_identifier(valid_records(messages), "UserUUID", "user_uuid")


def with_identifier(records: DataFrame, key: str, name: str) -> DataFrame:
    """Keep the decoded rows with a non-empty string under ``key``, adding it as column ``name``."""
    return with_column_computed_once(
        records, name, as_string(col("record")[key])
    ).where(col(name) != "")


def identifier(key: str) -> Column:
    """Return a decoded row's value for ``key`` if it is a non-empty string, else null."""
    return as_identifier(col("record")[key])


@cache
def producer_time() -> Column:
    """Return a decoded row's producer timestamp, or null if it is missing or invalid."""
    return as_timestamp(col("record")["Timestamp"])


def route_messages(messages: DataFrame) -> DataFrame:
    """Label each message ``valid`` with its event name, or ``bad`` with reason and payload."""
    return decode(messages).select(
        "message_id",
        when(is_valid(), "valid").otherwise("bad").alias("route"),
        "reason",
        "event",
        when(~is_valid(), col("payload")).alias("bad_payload"),
    )
