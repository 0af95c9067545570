"""Lossless serialization of the rare records that Spark's JSON parser would alter.

Spark parses numbers of more than 38 digits as doubles, and sorts keys by UTF-16 code unit, which
puts U+E000 to U+FFFF after all supplementary characters. When a cheap check detects either case,
the payload is reparsed with markers that protect the affected values and are stripped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    octet_length,
    regexp_replace,
    to_json,
    try_parse_json,
    when,
)

from eventweir.functions.json_values import as_text_map, parse_record

_LONG_NUMBER_PATTERN = r"[\d.]{39}"
_EXPONENT_PATTERN = r"[:,\[]\s*+-?[\d.]++[eE]"
_HIGH_BMP_CHAR_PATTERN = r"[\x{E000}-\x{FFFF}]|\\u[eEfF]"

# To preserve its digits, a number is encoded as a string with this marker on both sides.
_NUMBER_MARKER = "5f1c8e0b-number-4d27a96e"
_MARKED_NUMBER_PATTERN = rf"{_NUMBER_MARKER}~([-+.\deE]+)~{_NUMBER_MARKER}"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Noncharacter prefix that makes a character above U+FFFF, literal or escaped, sort last.
_SORT_LAST = "\uffff" * 4
_SUPPLEMENTARY_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_ESCAPED_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]"


def to_exact_text_map(payload: Column, record: Column) -> Column:
    """Convert ``record`` to a string map, with full precision and nested keys in code point order."""
    short_or_exponent = r"-?(?:[\d.]++[eE][-+]?\d++|[\d.]{1,38}+(?![\d.]))"
    without_trailing_zeros = r"(-?\d++)(?:(\.\d*[1-9])0*+|\.0++)?"
    marked_payload = regexp_replace(
        _quote_numbers(payload, without_trailing_zeros, skipping=short_or_exponent),
        rf"(?<!\\)((?:\\\\)*+)({_SUPPLEMENTARY_CHAR_PATTERN}|{_ESCAPED_SURROGATE_PAIR_PATTERN})",
        f"$1{_SORT_LAST}$2",
    )
    # In this JSON, quotes are escaped around nested numbers but not around top-level values.
    text_map_json = regexp_replace(
        to_json(as_text_map(parse_record(marked_payload))),
        rf'(?:\\")?{_MARKED_NUMBER_PATTERN}(?:\\")?|{_SORT_LAST}(?={_SUPPLEMENTARY_CHAR_PATTERN})',
        "$1",
    )
    may_have_non_ascii = (octet_length(payload) > length(payload)) | payload.contains(
        "\\u"
    )
    may_be_missorted = may_have_non_ascii & payload.rlike(_HIGH_BMP_CHAR_PATTERN)
    needs_reparse = record.isNotNull() & (
        payload.rlike(_LONG_NUMBER_PATTERN) | may_be_missorted
    )
    # Avoid ``from_json``: it disables whole-stage code generation even in a branch no row takes.
    exact_map = try_parse_json(text_map_json).try_cast("map<string,string>")
    return when(needs_reparse, exact_map).otherwise(as_text_map(record))


def may_lose_precision(payload: Column) -> Column:
    """Check whether a payload may contain a number that parsing would round."""
    return payload.rlike(f"{_LONG_NUMBER_PATTERN}|{_EXPONENT_PATTERN}")


def to_exact_json(payload: Column, record: Column) -> Column:
    """Serialize ``record`` to JSON, preserving the exact value of every number in the payload.

    ``payload`` is required only when :func:`may_lose_precision` is true, and may otherwise be null.
    """
    marked_json = to_json(parse_record(_quote_numbers(payload, r"(-?\d)([-+.\deE]*+)")))
    exact_json = regexp_replace(marked_json, f'"{_MARKED_NUMBER_PATTERN}"', "$1")
    return when(may_lose_precision(payload), exact_json).otherwise(to_json(record))


def _quote_numbers(
    payload: Column, number_pattern: str, skipping: str = "(?!)"
) -> Column:
    """Replace numbers outside string literals with marker-delimited strings.

    Keeps the two capture groups of ``number_pattern``. Matches of ``skipping`` are left unchanged.
    """
    prefix_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|{skipping})*+)'
    return regexp_replace(
        payload,
        prefix_pattern + number_pattern,
        f'$1"{_NUMBER_MARKER}~$2$3~{_NUMBER_MARKER}"',
    )
