"""The JSON wire format in which producers send events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    unix_seconds,
)


def encode_json_object(*fields: Column) -> Column:
    """Serialize columns as a compact JSON object, preserving field order and null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def encode_event_payload() -> Column:
    """Serialize a typed event as a JSON payload.

    Reads ``event_name``, ``event_uuid``, ``user_uuid``, ``event_time`` and the string map
    ``event_metadata``. The time is rounded down to epoch seconds, and the map's keys are sorted so
    that equal events serialize identically.
    """
    return encode_json_object(
        col("event_name").alias("Name"),
        col("event_uuid").alias("UUID"),
        col("user_uuid").alias("UserUUID"),
        unix_seconds("event_time").alias("Timestamp"),
        map_from_entries(sort_array(map_entries("event_metadata"))).alias("Metadata"),
    )
