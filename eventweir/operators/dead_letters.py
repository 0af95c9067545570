"""Build dead letters from failed records, and unwrap their payloads.

A payload that cannot be decoded is stored verbatim inside a *wrapper*, ``{"json": "<payload>"}``.
A record rejected by a table is stored as its own JSON, so dead-letter data is always valid JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, size, struct, when

from eventweir.functions.control import iterate, let
from eventweir.functions.exact_json import to_exact_json
from eventweir.functions.json_values import as_string, parse_record
from eventweir.functions.wire import encode_json_object
from eventweir.operators.decode import (
    allow_duplicate_keys,
    is_valid,
    with_column_computed_once,
)

WRAPPER_KEY = "json"


def wrap_payload(payload: Column) -> Column:
    """Wrap a payload verbatim in a JSON object."""
    return encode_json_object(payload.alias(WRAPPER_KEY))


def failures(rejection_reasons: Mapping[str, Column]) -> Column:
    """Return a decoded row's failures as an array of ``stage``, ``reason`` and ``data`` structs.

    An invalid payload has a single entry, for the ``decode`` stage. A valid record has an entry
    for every stage in ``rejection_reasons``, where a non-null reason marks a failure. Returns null
    in the common case of a row with no failures.
    """

    def build_failure(stage: str, reason: Column, data: Column) -> Column:
        return struct(
            lit(stage).alias("stage"), reason.alias("reason"), data.alias("data")
        )

    decode_failures = when(
        ~is_valid(),
        array(build_failure("decode", col("reason"), wrap_payload(col("payload")))),
    )
    if not rejection_reasons:
        return decode_failures
    data = to_exact_json(col("payload"), col("record"))
    rejections = (
        build_failure(stage, reason, when(reason.isNotNull(), data))
        for stage, reason in rejection_reasons.items()
    )
    return decode_failures.when(
        coalesce(*rejection_reasons.values()).isNotNull(), array(*rejections)
    )


def build_dead_letters(rows: DataFrame, timestamp: Column) -> DataFrame:
    """Build a dead letter, with ``timestamp``, for each ``failures`` entry that has a reason."""
    exploded = rows.select(timestamp.alias("timestamp"), inline("failures"))
    # Each task has only a few dead letters; rebalance to avoid writing many small files.
    return exploded.where(col("reason").isNotNull()).hint("rebalance")


def is_wrapper(record: Column) -> Column:
    """Return whether a record's only key is the wrapper key, regardless of its value."""
    return record.isNotNull() & (size(record) == 1) & record[WRAPPER_KEY].isNotNull()


def wrapped_text(record: Column) -> Column:
    """Return the wrapped text if the record is a wrapper around a string, else null."""
    return when(is_wrapper(record), as_string(record[WRAPPER_KEY]))


def unwrap_payloads(
    dead_letters: DataFrame, data_col: str = "failed_data"
) -> DataFrame:
    """Unwrap each dead letter, adding its innermost ``payload`` and its ``wrappers`` count.

    A dead letter is wrapped again on every failed replay, so wrappers can nest to any depth. They
    are all removed by a bounded per-row loop: each wrapper escapes the quotes of those inside it,
    so no string is long enough for its nesting depth to exceed the iteration limit.
    """
    allow_duplicate_keys(dead_letters.sparkSession)

    def parse_layer(text: Column, depth: Column) -> Column:
        inner = let(parse_record(text), wrapped_text)
        return struct(
            text.alias("payload"), depth.alias("wrappers"), inner.alias("inner")
        )

    innermost = iterate(
        start=parse_layer(col(data_col), lit(0)),
        unfinished=lambda layer: layer["inner"].isNotNull(),
        step=lambda layer: parse_layer(layer["inner"], layer["wrappers"] + 1),
    )
    return (
        with_column_computed_once(dead_letters, "_innermost", innermost)
        .select("*", "_innermost.payload", "_innermost.wrappers")
        .drop("_innermost")
    )
