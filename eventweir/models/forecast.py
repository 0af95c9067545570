"""Forecast a week of hourly event counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from eventweir.functions.times import HOUR
from eventweir.session import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY

# Weight of each week relative to the previous one when estimating an event's weekly level.
RECENCY_FACTOR = 2.0


def forecast_week(raw: DataFrame, start: datetime, history_weeks: int = 3) -> DataFrame:
    """Return forecast and ``actual`` counts per event name for the 168 hours from ``start``.

    A forecast is the event's weekly level multiplied by the day-of-week and hour-of-day shares.
    The shares are pooled across event names because a single event's hourly counts are too noisy.
    Only the ``history_weeks`` before ``start`` are used for training.
    """
    event_time = col("event_time")
    hour = col("hour")
    count = col("count")
    start_seconds = unix_seconds(lit(start))
    counts = materialize(
        raw.where(col("event_name").isNotNull())
        .where(event_time >= start - timedelta(weeks=history_weeks))
        .where(event_time < start + timedelta(weeks=1))
        .withColumn("hour", floor((unix_seconds(event_time) - start_seconds) / HOUR))
        .groupBy(col("event_name").alias("event"), hour)
        .count()
    )
    history = counts.where(hour < 0)
    weight = F.pow(RECENCY_FACTOR, floor(hour / HOURS_PER_WEEK))
    total_weight = sum(RECENCY_FACTOR**week for week in range(-history_weeks, 0))
    seasonality = _share(history, floor(hour / HOURS_PER_DAY), DAYS_PER_WEEK) * _share(
        history, hour, HOURS_PER_DAY
    )
    return (
        history.groupBy("event")
        .agg((F.sum(count * weight) / total_weight).alias("level"))
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .join(counts, ["event", "hour"], "left")
        .select(
            "event",
            timestamp_seconds(start_seconds + hour * HOUR).alias("hour_start"),
            coalesce(count, lit(0)).alias("actual"),
            (col("level") * seasonality).alias("forecast"),
        )
    )


def _share(counts: DataFrame, period: Column, cycle_length: int) -> Column:
    """Return the fraction of all ``counts`` at the row's position in the seasonal cycle."""
    position = pmod(period, lit(cycle_length))
    totals = (F.sum(when(position == i, col("count"))) for i in range(cycle_length))
    shares = counts.agg(array(*(total / F.sum("count") for total in totals))).scalar()
    return coalesce(shares[position], lit(0.0))
