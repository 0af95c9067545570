"""Messages and notices as the records of a partitioned broker, in the columns of Kafka."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    element_at,
    lit,
    make_valid_utf8,
    map_entries,
    map_from_arrays,
    shiftleft,
    shiftright,
    transform,
    when,
)

LIVE, NOTICES = "live", "notices"

# A message id holds the offset in its low bits and the partition above them.
_OFFSET_BITS = 48


def from_messages(messages: DataFrame) -> DataFrame:
    """Replace each ``payload`` by a record's ``value``."""
    return messages.withColumn("value", col("payload").cast("binary")).drop("payload")


def from_notices(notices: DataFrame) -> DataFrame:
    """Replace the ``attributes`` by a record's ``headers``, and give it no ``value``."""
    headers = map_entries("attributes").cast(
        "array<struct<key: string, value: binary>>"
    )
    record = {"headers": headers, "value": lit(None).cast("binary")}
    return notices.withColumns(record).drop("attributes")


def as_messages(records: DataFrame) -> DataFrame:
    """Live messages from Kafka records whose value is the payload."""
    return records.select(
        *_envelope_columns(), _decode_utf8(col("value")).alias("payload")
    )


def as_notices(records: DataFrame) -> DataFrame:
    """Notices from Kafka records whose headers are the attributes. Of repeats, the last wins."""
    headers = col("headers")
    keys = array_distinct(headers["key"])

    def last_value(key: Column) -> Column:
        return _decode_utf8(
            element_at(F.filter(headers, lambda h: h["key"] == key), -1)["value"]
        )

    attributes = map_from_arrays(keys, transform(keys, last_value))
    return records.select(*_envelope_columns(), attributes.alias("attributes"))


def partition_key(is_notice: Column) -> list[Column]:
    """The ``topic`` and ``partition_id`` of the record that a row's ``message_id`` stands for."""
    topic = when(is_notice, NOTICES).otherwise(LIVE)
    partition = shiftright("message_id", _OFFSET_BITS).cast("int")
    return [topic.alias("topic"), partition.alias("partition_id")]


def positions(consumed: DataFrame, is_notice: Column) -> DataFrame:
    """The ``next_offset`` and ``last_time`` of each partition after these messages and notices."""
    offset = col("message_id").bitwiseAND((1 << _OFFSET_BITS) - 1)
    return consumed.groupBy(*partition_key(is_notice)).agg(
        (F.max(offset) + 1).alias("next_offset"),
        F.max("publish_time").alias("last_time"),
    )


def _envelope_columns() -> list[Column]:
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return [message_id.alias("message_id"), col("timestamp").alias("publish_time")]


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))
