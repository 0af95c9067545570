"""Conform schemaless JSON records to a table's declared schema.

A Spark write succeeds or fails as a whole, so rows are validated before the write and can be
rejected individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    map_concat,
    map_filter,
    map_keys,
    parse_json,
    struct,
    to_json,
    transform_values,
    when,
)

from eventweir import schemas
from eventweir.functions.json_values import (
    as_integer,
    as_json,
    as_scalar_text,
    as_timestamp,
)
from eventweir.operators.decode import with_column_computed_once
from eventweir.schemas import EXTRA_FIELDS, Fields, table_schema

_CONVERSIONS = {
    schemas.STRING: as_scalar_text,
    schemas.INTEGER: as_integer,
    schemas.TIMESTAMP: as_timestamp,
    schemas.JSON: lambda value, text: as_json(value),
    schemas.UNSUPPORTED: lambda value, text: lit(None).cast("string"),
}

# Maximum number of fields that get their own expression. The rest share a loop over the record's
# keys, so that neither the plan size nor the per-record cost grows with the width of the table.
MAX_FIELD_EXPRESSIONS = 64


# Cached because building these expressions takes longer than running a small batch.
@cache
def typed_row(fields: Fields) -> Column:
    """Cast a decoded row to a struct for :func:`table_rows`. Mismatched values become null."""
    record, texts = col("record"), col("texts")
    columns = [
        _CONVERSIONS[field.type](record[field.key], texts[field.key]).alias(
            field.column
        )
        for field in fields[:MAX_FIELD_EXPRESSIONS]
    ]
    if extra_fields := fields[MAX_FIELD_EXPRESSIONS:]:
        columns.append(
            to_json(_typed_values(extra_fields), {"timeZone": "UTC"}).alias(
                EXTRA_FIELDS
            )
        )
    return struct(*columns)


def table_rows(conformed: DataFrame, fields: Fields) -> DataFrame:
    """Expand the typed ``row`` struct into the table's columns."""
    rows = conformed.select("row.*")
    extra_fields = fields[MAX_FIELD_EXPRESSIONS:]
    if not extra_fields:
        return rows
    extra_schema = table_schema(
        tuple(replace(field, column=field.key) for field in extra_fields)
    )
    unpacked = inline(array(parse_json(EXTRA_FIELDS).cast(extra_schema)))
    return rows.select("*", unpacked.alias(*(field.column for field in extra_fields)))


@cache
def _typed_values(fields: Fields) -> Column:
    """Return a map of a decoded row's typed values for ``fields``, with null for type mismatches."""

    def cast_values(type_name: str) -> Column:
        is_declared_sql = _is_declared_key_sql(
            [field for field in fields if field.type == type_name]
        )
        values_sql = f"map_filter(record, (key, value) -> {is_declared_sql} AND NOT is_variant_null(value))"
        return transform_values(
            expr(values_sql),
            lambda key, value: _CONVERSIONS[type_name](value, None).cast("variant"),
        )

    return map_concat(*map(cast_values, sorted({field.type for field in fields})))


def _is_declared_key_sql(fields: Sequence[Field]) -> str:
    """Build the predicate as SQL text, which takes one JVM call instead of several per literal."""
    keys = ", ".join(f"string(X'{field.key.encode().hex()}')" for field in fields)
    return f"key IN ({keys})"


@cache
def _undeclared_keys(fields: Fields) -> Column:
    """Return the keys of a decoded row that have a value but no column, and so would be lost."""
    is_undeclared_sql = f"NOT {_is_declared_key_sql(fields)} AND text IS NOT NULL"
    return map_keys(expr(f"map_filter(texts, (key, text) -> {is_undeclared_sql})"))


@cache
def _first_type_mismatch(fields: Fields) -> Column:
    row, texts = col("row"), col("texts")
    first_mismatch = coalesce(
        *(
            when(row[field.column].isNull() & texts[field.key].isNotNull(), field.key)
            for field in sorted(
                fields[:MAX_FIELD_EXPRESSIONS], key=lambda field: field.key
            )
        )
    )
    if extra_fields := fields[MAX_FIELD_EXPRESSIONS:]:
        extra_mismatches = map_filter(
            _typed_values(extra_fields), lambda key, value: value.isNull()
        )
        return least(first_mismatch, array_min(map_keys(extra_mismatches)))
    return first_mismatch


def conform(records: DataFrame, fields: Fields) -> DataFrame:
    """Validate each decoded row against ``fields``; no row is dropped.

    Adds ``row``, the typed values; ``refusal``, which is ``unknown_field``, ``type_mismatch`` or
    null if the record matches the schema; and ``field``, the first offending key by code point.
    """
    unknown_key = col("_unknown")
    mismatched_key = col("_mismatched")
    rejection_reason = when(unknown_key.isNotNull(), "unknown_field").when(
        mismatched_key.isNotNull(), "type_mismatch"
    )
    typed = records.withColumns(
        {"row": typed_row(fields), "_unknown": array_min(_undeclared_keys(fields))}
    )
    return (
        with_column_computed_once(typed, "_mismatched", _first_type_mismatch(fields))
        .withColumns(
            {
                "refusal": rejection_reason,
                "field": coalesce(unknown_key, mismatched_key),
            }
        )
        .drop("_unknown", "_mismatched")
    )
