"""Stream and table schemas, and declarations that map JSON fields to table columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGES = (
    "message_id bigint, publish_time timestamp, delivery_time timestamp, publisher string, "
    "payload string"
)
NOTICES = "message_id bigint, publish_time timestamp, attributes map<string,string>"
UPLOADS = (
    "message_id bigint, publish_time timestamp, root string, target string, is_literal boolean, "
    "is_finished boolean"
)
MATCHED_FILES = (
    "message_id bigint, publish_time timestamp, root string, target string, file_path string, "
    "file_size bigint, part_bytes bigint"
)
FILE_LINES = (
    "message_id bigint, publish_time timestamp, file_path string, payload string, "
    "compression string"
)
BROKER_RECORDS = (
    "partition int, offset bigint, timestamp timestamp, value binary, "
    "headers array<struct<key: string, value: binary>>"
)
PROGRESS = (
    "topic string, partition_id int, next_offset bigint, last_time timestamp, inputs bigint, "
    "input_bytes bigint, valid_records bigint"
)
UNUSABLE_NOTICES = "message_id bigint, publish_time timestamp, target string, file_path string, problem string"
DEAD_LETTERS = "timestamp timestamp, stage string, reason string, data string"
CELL_UPDATES = (
    "row_key string, family string, cells map<string,string>, written_at timestamp, "
    "message_id bigint, payload string"
)
ACCOUNTS = (
    "user_uuid string, username string, created_at timestamp, last_login_at timestamp, "
    "updated_at timestamp, gender int, locale string, likes bigint"
)

STRING = "STRING"
INTEGER = "INTEGER"
TIMESTAMP = "TIMESTAMP"
JSON = "JSON"
UNSUPPORTED = "UNSUPPORTED"

# Types allowed in a declaration. JSON columns are only created by schema evolution.
DECLARABLE_TYPES = (STRING, INTEGER, TIMESTAMP)

# Partition columns derived from a table's directory layout. Their names are reserved.
WRITER = "_writer"
BATCH = "_batch"
DAY = "day"
BUCKET = "_bucket"

# Holds the overflow columns of a very wide row until it is written to the table.
EXTRA_FIELDS = "_rest"

_COLUMN_TYPES = {INTEGER: LongType(), TIMESTAMP: TimestampType()}


@dataclass(frozen=True)
class Field:
    """A top-level JSON key that a table accepts, with its declared type and target column."""

    key: str
    type: str
    column: str


Fields = tuple[Field, ...]

RAW_FIELDS = (
    Field("event", STRING, "event_tag"),
    Field("Name", STRING, "event_name"),
    Field("UUID", STRING, "event_uuid"),
    Field("UserUUID", STRING, "user_uuid"),
    Field("Timestamp", TIMESTAMP, "event_time"),
)
ROLLUP_FIELDS = (
    Field("event", STRING, "event"),
    Field("total", INTEGER, "total"),
    Field("timestamp", TIMESTAMP, "timestamp"),
)
RAW_COLUMNS = tuple(field.column for field in RAW_FIELDS)


def declare_fields(types: Mapping[str, str]) -> Fields:
    """Build fields from a key-to-type mapping. A field of an unsupported type accepts only null."""
    return extend(
        (),
        {
            key: dtype if dtype in DECLARABLE_TYPES else UNSUPPORTED
            for key, dtype in types.items()
        },
    )


def extend(fields: Fields, types: Mapping[str, str]) -> Fields:
    """Return ``fields`` with a new field appended for each key in ``types``.

    JSON keys are case-sensitive and column names are not, so each column is named after its key
    with underscores appended until the name is unique.
    """
    extended = list(fields)
    used_names = {
        "",
        WRITER,
        BATCH,
        DAY,
        BUCKET,
        EXTRA_FIELDS,
        *(field.column.casefold() for field in extended),
    }
    for key, dtype in types.items():
        column = key
        while column.casefold() in used_names:
            column += "_"
        used_names.add(column.casefold())
        extended.append(Field(key, dtype, column))
    return tuple(extended)


def table_schema(fields: Fields) -> StructType:
    """Build a schema of nullable columns, with each field's key and type in the column metadata."""
    return StructType(
        [
            StructField(
                field.column,
                _COLUMN_TYPES.get(field.type, StringType()),
                metadata={"key": field.key, "type": field.type},
            )
            for field in fields
        ]
    )


def declared_fields(schema: StructType) -> Fields:
    """Recover the field declarations from a schema built by :func:`table_schema`."""
    return tuple(
        Field(column.metadata["key"], column.metadata["type"], column.name)
        for column in schema
    )
