"""Event counts per event name and tumbling window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)

from eventweir.functions.times import MINUTE, period_end, period_number
from eventweir.functions.wire import encode_json_object

PARTIAL_COUNTS_SCHEMA = "event string, latest timestamp, total bigint"


def count_per_window(
    records: DataFrame,
    time_col: Column | str,
    window_seconds: int = MINUTE,
    weight_col: str | None = None,
) -> DataFrame:
    """Count records per ``event`` and window, keeping their maximum timestamp as ``latest``.

    A partial count can replace its records in a stream: it falls in the same window and advances
    the watermark equally. Each record counts once, or is weighted by ``weight_col`` if given.
    """
    total = F.sum(weight_col) if weight_col else count("*")
    return (
        records.groupBy(
            "event", period_number(time_col, window_seconds).alias("window")
        )
        .agg(F.max(time_col).alias("latest"), total.alias("total"))
        .drop("window")
    )


def counts_to_rollups(counts: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Convert final counts to rollup rows, timestamped with their window's last second."""
    window_end = period_end("latest", window_seconds)
    return counts.select("event", "total", window_end.alias("timestamp"))


def close_windows(
    partial_counts: DataFrame, window_seconds: int, delay_seconds: int
) -> DataFrame:
    """Aggregate a stream of partial counts per window, for append mode.

    A window's rollup rows are emitted once, when a record ``delay_seconds`` past its end has been
    seen. Partial counts that arrive afterwards are dropped as late data.
    """
    # The watermark starts at the epoch, so clamp earlier windows to it; each keeps its timestamp.
    time_cols = {
        "timestamp": period_end("latest", window_seconds),
        "latest": greatest("latest", timestamp_seconds(lit(0))),
    }
    return (
        partial_counts.withColumns(time_cols)
        .withWatermark("latest", f"{delay_seconds} seconds")
        .groupBy(window("latest", f"{window_seconds} seconds"), "event", "timestamp")
        .agg(F.sum("total").alias("total"))
        .drop("window")
    )


def rollup_payload() -> Column:
    """Serialize a rollup row as a JSON record for the rollup table."""
    return encode_json_object(
        col("event"), col("total"), unix_seconds("timestamp").alias("timestamp")
    )
