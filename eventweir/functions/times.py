"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of ``seconds``-long periods from the epoch to ``time``, rounded down."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(time, seconds) * seconds)


def period_end_from_number(number: Column, seconds: int = MINUTE) -> Column:
    """Return the last whole second of period ``number``, the timestamp used to label rollups."""
    return timestamp_seconds((number + 1) * seconds - 1)


def period_end(time: Column | str, seconds: int = MINUTE) -> Column:
    """Return the last whole second of the period containing ``time``: ``hh:mm:59`` for a minute."""
    return period_end_from_number(period_number(time, seconds), seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(time), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
