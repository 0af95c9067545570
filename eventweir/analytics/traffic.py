"""Traffic reports on a message log: volume over time and by user."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from eventweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    period_end_from_number,
    period_start,
)
from eventweir.operators.decode import user_records, valid_records
from eventweir.session import materialize

GRAINS = {"hour": HOUR, "day": DAY}

_DAY_MINUTES = DAY // MINUTE


def count_events_per_minute(messages: DataFrame) -> DataFrame:
    """Count valid records as ``total`` per ``event`` and ``minute`` (minutes since the epoch)."""
    return (
        valid_records(messages)
        .groupBy("event", period_number("publish_time", MINUTE).alias("minute"))
        .agg(count("*").alias("total"))
    )


def detect_spikes(
    minute_counts: DataFrame,
    baseline_minutes: int = 60,
    factor: int = 5,
    min_total: int = 5,
) -> DataFrame:
    """Find minutes in which an event's count exceeds ``factor`` times its trailing average.

    Minutes too close to the start of the data to have a full baseline window are skipped.
    """
    minute_counts = materialize(minute_counts)
    minute, total = col("minute"), col("total")
    baseline_window = (
        Window.partitionBy("event").orderBy(minute).rangeBetween(-baseline_minutes, -1)
    )
    return (
        minute_counts.withColumn(
            "before", coalesce(F.sum(total).over(baseline_window), lit(0))
        )
        .where(minute >= minute_counts.agg(F.min(minute)).scalar() + baseline_minutes)
        .where(
            (total >= min_total) & (total * baseline_minutes > col("before") * factor)
        )
        .select(
            "event",
            period_end_from_number(minute).alias("timestamp"),
            total,
            (col("before") / baseline_minutes).alias("baseline"),
        )
    )


def roll_up_counts(minute_counts: DataFrame) -> DataFrame:
    """Roll up minute counts to each grain, both per event name and overall (null ``event``)."""
    minute_start = timestamp_seconds(col("minute") * MINUTE)
    periods = array(
        *(
            struct(lit(grain), period_start(minute_start, seconds))
            for grain, seconds in GRAINS.items()
        )
    )
    return (
        minute_counts.groupingSets([["minute", "event"], ["minute"]], "minute", "event")
        .agg(F.sum("total").alias("records"))
        .select("*", inline(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "event")
        .agg(
            F.sum("records").alias("total"),
            count("*").alias("active_minutes"),
            F.max("records").alias("peak_total"),
            min_by(minute_start, struct(-col("records"), "minute")).alias(
                "peak_minute"
            ),
        )
    )


def build_dense_series(minute_counts: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Zero-fill every minute of each event's active days and add a running total and moving average.

    The computation is partitioned by event name and day. So that the average can span midnight,
    each day's last counts are replicated into the next day with negative minute offsets.
    """
    minute = col("minute")
    day = col("day")
    offset = col("offset")
    lookback = window_minutes - 1
    days = sequence(
        floor(minute / _DAY_MINUTES), floor((minute + lookback) / _DAY_MINUTES)
    )
    day_window = Window.partitionBy("event", day).orderBy(offset)
    # Each row generates the missing minutes after it; a day's first row also generates earlier ones.
    fill_start = when(lag(offset).over(day_window).isNull(), -lookback).otherwise(
        offset
    )
    fill_end = lead(offset, default=_DAY_MINUTES).over(day_window) - 1
    same_day_count = when(offset >= 0, col("total"))
    return (
        minute_counts.withColumn("day", explode(days))
        .withColumn("offset", minute - day * _DAY_MINUTES)
        .withColumns({"first": fill_start, "last": fill_end})
        .where((offset >= 0) | (col("last") < _DAY_MINUTES - 1))
        .withColumn("filled", explode(sequence("first", "last")))
        .withColumn("total", when(col("filled") == offset, col("total")).otherwise(0))
        .withColumn("offset", col("filled"))
        .select(
            "event",
            period_end_from_number(day * _DAY_MINUTES + offset).alias("timestamp"),
            "total",
            F.sum(same_day_count).over(day_window).alias("day_total"),
            avg("total")
            .over(day_window.rowsBetween(-lookback, 0))
            .alias(f"mean_{window_minutes}"),
        )
        .where(col("day_total").isNotNull())
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users with at least ``min_share`` of an hour's records using a fixed-size top-k sketch.

    Users below half that share are never returned. The sketch error is under a tenth of
    ``min_share``, so a cutoff midway between the two bounds leaves a margin on both sides.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(40 / min_share))
    return (
        user_records(messages)
        .groupBy(period_start("publish_time", HOUR).alias("hour_start"))
        .agg(
            call_function(
                "approx_top_k", col("user_uuid"), top_k, max_items_tracked
            ).alias("top"),
            count("*").alias("hour_total"),
        )
        .select("hour_start", inline("top").alias("user_uuid", "events"), "hour_total")
        .where(col("events") >= col("hour_total") * min_share * 0.75)
    )
