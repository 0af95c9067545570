"""Parsing and type conversion for untrusted JSON.

A *record* is a ``map<string, variant>``. Unlike parsing with a fixed schema, it keeps every key and
distinguishes a missing field from a null one, and the number ``7`` from the string ``"7"``. These
expressions never raise: a value that cannot be converted yields null.

Casting a variant to a string is by far the most expensive operation here, so the type conversions
accept the precomputed string as an optional ``text`` argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    create_map,
    floor,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    timestamp_micros,
    to_json,
    try_multiply,
    try_parse_json,
    unix_micros,
    when,
)

from eventweir.functions.control import let
from eventweir.functions.times import MICROS_PER_SECOND, MINUTE

RECORD_TYPE = "map<string,variant>"

# Maps the first three letters of a parsed value's SQL type to its JSON type.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}

# Epoch seconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z.
_MIN_EPOCH_SECOND = -62_135_596_800
_MAX_EPOCH_SECOND_EXCLUSIVE = 253_402_300_800

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMEZONE_PATTERN = rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
_DATETIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?{_TIMEZONE_PATTERN}?\z"

# Enough optional fraction digits for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 325


def parse_record(text: Column | str) -> Column:
    """Parse the first JSON value in ``text`` as a record; null unless it is a well-formed object.

    Duplicate keys require :func:`eventweir.operators.decode.allow_duplicate_keys`.
    """
    return try_parse_json(text).try_cast(RECORD_TYPE)


def is_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a value is a JSON string; null if it is missing."""
    return schema_of_variant(value) == "STRING"


def json_type(value: Column) -> Column:
    """Return a value's JSON type, or null if it is missing.

    The type is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return type_map[substring(schema_of_variant(value), 1, 3)]


def as_text(value: Column) -> Column:
    """Cast any value to text: strings unquoted, ``1.0`` as ``1``, containers as compact JSON."""
    return value.try_cast("string")


def as_text_map(record: Column) -> Column:
    """Cast a record to a string map, converting JSON nulls to SQL nulls."""
    return record.try_cast("map<string,string>")


def as_json(value: Column) -> Column:
    """Serialize a value to JSON; null if it is missing or JSON null."""
    return when(is_present(value), to_json(value))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(is_string(value), as_text(value))


def as_identifier(value: Column, text: Column | None = None) -> Column:
    """Return the value if it is a non-empty JSON string, otherwise null."""
    text = _resolve_text(value, text)
    return when(is_string(value) & (text != ""), text)


def as_scalar_text(value: Column, text: Column | None = None) -> Column:
    """Convert a string, number or boolean to text. Numbers have no exponent or trailing zeros."""
    text = _resolve_text(value, text)
    sql_type = schema_of_variant(value)
    plain_number = call_function(
        "format_number", text.try_cast("double"), lit(_PLAIN_DECIMAL_FORMAT)
    )
    is_container = sql_type.endswith(">")
    has_double_notation = (sql_type == "DOUBLE") & (
        text.contains("E") | text.endswith(".0")
    )
    return when(has_double_notation, plain_number).when(~is_container, text)


def as_integer(value: Column, text: Column | None = None) -> Column:
    """Convert a whole number in the signed 64-bit range, such as ``7`` or ``7.0``, to a bigint."""
    text = _resolve_text(value, text)
    sql_type = schema_of_variant(value)
    double = text.try_cast("double")
    double_as_bigint = when(
        (double % 1 == 0) & (double < 2.0**63), double.try_cast("bigint")
    )
    return when(sql_type == "DOUBLE", double_as_bigint).when(
        sql_type != "STRING", text.try_cast("bigint")
    )


def as_timestamp(value: Column, text: Column | None = None) -> Column:
    """Convert epoch seconds or an ISO datetime string to a timestamp in the years 1 to 9999.

    The range check rejects epoch milliseconds, which would parse to beyond the year 50,000.
    """

    def to_timestamp_if_in_range(micros: Column) -> Column:
        in_range = micros.between(
            _MIN_EPOCH_SECOND * MICROS_PER_SECOND,
            _MAX_EPOCH_SECOND_EXCLUSIVE * MICROS_PER_SECOND - 1,
        )
        return when(in_range, timestamp_micros(micros))

    text = _resolve_text(value, text)
    sql_type = schema_of_variant(value)
    decimal_seconds = floor(text.try_cast("decimal(38,26)"), lit(6))
    micros = (
        when(
            sql_type == "BIGINT",
            try_multiply(text.try_cast("bigint"), lit(MICROS_PER_SECOND)),
        )
        .when(sql_type == "STRING", let(text, _parse_datetime_micros))
        .otherwise((decimal_seconds * MICROS_PER_SECOND).try_cast("bigint"))
    )
    return let(micros, to_timestamp_if_in_range)


def _resolve_text(value: Column, text: Column | None) -> Column:
    return as_text(value) if text is None else text


def _parse_datetime_micros(text: Column) -> Column:
    # Spark's built-in cast is too lenient about the format, and rejects offsets beyond 18 hours.
    as_utc = concat(
        regexp_replace(text, rf"{_TIMEZONE_PATTERN}\z", ""), lit("Z")
    ).try_cast("timestamp")
    sign = substring(text, -6, 1)
    hours = substring(text, -6, 3).try_cast("bigint")
    minutes = concat(sign, substring(text, -2, 2)).try_cast("bigint")
    offset_minutes = when(sign.isin("+", "-"), hours * 60 + minutes).otherwise(0)
    return when(
        text.rlike(_DATETIME_PATTERN),
        unix_micros(as_utc) - offset_minutes * MINUTE * MICROS_PER_SECOND,
    )
