"""Pure-Python, row-at-a-time reference implementation of the payload rules."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
RAW_KEYS = ("event", "Name", "UUID", "UserUUID", "Timestamp")

_DATE_TIME = re.compile(
    r"(\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_json_constant
)


def parse(payload):
    try:
        value, _ = _DECODER.raw_decode((payload or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_decode_error(record):
    if record is None:
        return "malformed_json"
    if "Name" not in record:
        return "missing_key"
    return None if isinstance(record["Name"], str) else "invalid_key"


def compact_json(value):
    if isinstance(value, dict):
        members = (
            f"{compact_json(key)}:{compact_json(value[key])}" for key in sorted(value)
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    if isinstance(value, Decimal):
        digits = f"{value:f}" if value else "0"
        return digits.rstrip("0").rstrip(".") if "." in digits else digits
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


def to_cell_text(value):
    return value if isinstance(value, str) else compact_json(value)


def parse_timestamp(value):
    try:
        if isinstance(value, Decimal):
            return EPOCH + timedelta(microseconds=math.floor(Fraction(value) * 10**6))
        if isinstance(value, str) and (match := _DATE_TIME.fullmatch(value)):
            date_time, fraction, utc_offset = match.groups("")
            utc_offset = "+00:00" if utc_offset in ("", "Z") else utc_offset
            local_time = datetime.fromisoformat(
                f"{date_time}.{fraction[:6]:0<6}{utc_offset}"
            )
            return local_time.astimezone(timezone.utc)
    except (ValueError, OverflowError):
        return None
    return None


def to_raw_value(key, value):
    if key == "Timestamp":
        return parse_timestamp(value)
    return to_cell_text(value) if isinstance(value, (str, bool, Decimal)) else None


def get_rejection_reason(record):
    """Return the raw table's rejection reason and the offending key, or (None, None) if valid."""
    non_null_keys = sorted(key for key, value in record.items() if value is not None)
    for key in non_null_keys:
        if key not in RAW_KEYS:
            return "unknown_field", key
    for key in non_null_keys:
        if to_raw_value(key, record[key]) is None:
            return "type_mismatch", key
    return None, None


def row_key(record):
    uuid_keys = [key for key in record if key.isascii() and key.lower() == "uuid"]
    value = record.get(
        max((key for key in uuid_keys if record[key] is not None), default=None)
    )
    return value if isinstance(value, str) and value else None
