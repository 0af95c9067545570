"""Sessionize user activity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from eventweir.functions.times import MICROS_PER_SECOND, micros_between


def with_session_number(
    intervals: DataFrame, start_time: Column, end_time: Column, gap_seconds: int
) -> DataFrame:
    """Assign each activity interval a 1-based ``session_number`` within its ``user_uuid``.

    A session starts when an interval begins more than ``gap_seconds`` after all earlier ones end.
    A user's intervals are sorted in one task, so pre-aggregate events into time buckets first.
    """
    user_window = Window.partitionBy("user_uuid").orderBy(start_time)
    max_previous_end = F.max(end_time).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        micros_between(max_previous_end, start_time) <= gap_seconds * MICROS_PER_SECOND,
        0,
    ).otherwise(1)
    flagged = intervals.withColumn("session_number", is_new_session)
    return flagged.withColumn(
        "session_number", F.sum("session_number").over(user_window)
    )
