"""Helpers for ``foreachBatch`` queries that write micro-batches to tables."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from eventweir.filesystem import Location
from eventweir.functions.times import MICROS_PER_SECOND, utc_day
from eventweir.operators.decode import allow_duplicate_keys
from eventweir.schemas import DAY
from eventweir.sinks.table import Batch, Table

# Inclusive start and end timestamps, in epoch microseconds.
TimeRange = tuple[int, int]

# Above this limit, the closest ranges are merged. The only cost is that lookups read more data.
_MAX_TIME_RANGES = 32


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped; otherwise it stops
    after processing the available input. The checkpoint's query ID is used as the writer ID, so
    tables can detect a batch replayed after a crash. Batches from a new checkpoint, whose IDs
    restart at 0, are not mistaken for replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, Batch(query_id, batch_id))

    # Each batch runs in a cloned session, but the tables it reads use the original session.
    allow_duplicate_keys(stream.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def committed_watermark(spark: SparkSession, checkpoint: str) -> Column:
    """Return the last committed batch's watermark. All windows up to it have been written."""
    checkpoint_dir = Location(spark, checkpoint)
    watermark_ms = 0
    if batch_ids := [
        int(name) for name in (checkpoint_dir / "commits").names() if name.isdigit()
    ]:
        metadata = (
            (checkpoint_dir / f"offsets/{max(batch_ids)}").read_text().splitlines()[1]
        )
        watermark_ms = json.loads(metadata)["batchWatermarkMs"]
    return timestamp_millis(lit(watermark_ms))


def collect_time_ranges(df: DataFrame, time_col: str) -> list[TimeRange]:
    """Return sorted daily ranges of ``time_col``, merging the closest if there are too many."""
    bounds = unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    day_ranges = sorted(
        row[1:] for row in df.groupBy(utc_day(time_col)).agg(*bounds).dropna().collect()
    )
    gap_indices = sorted(
        range(1, len(day_ranges)), key=lambda i: day_ranges[i - 1][1] - day_ranges[i][0]
    )
    splits = (
        [0, *sorted(gap_indices[: _MAX_TIME_RANGES - 1]), len(day_ranges)]
        if day_ranges
        else []
    )
    return [
        (day_ranges[start][0], day_ranges[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    ]


def matches_any_range(
    time_ranges: Sequence[TimeRange],
    margin: int,
    predicate: Callable[[Column, Column], Column],
) -> Column:
    """Return whether ``predicate(start, end)`` holds for any range padded by ``margin`` seconds."""
    margin_micros = margin * MICROS_PER_SECOND
    conditions = (
        predicate(
            timestamp_micros(lit(start - margin_micros)),
            timestamp_micros(lit(end + margin_micros)),
        )
        for start, end in time_ranges
    )
    return reduce(operator.or_, conditions, lit(False))


def read_matching_ranges(
    table: Table, batch_df: DataFrame, time_col: str, margin: int = 0
) -> DataFrame:
    """Read rows whose ``time_col`` is within ``margin`` seconds of the batch's time ranges.

    The ranges are collected first and applied as literals to enable partition pruning and row
    group skipping. A very old row adds only its own day to the scan, rather than every day since.
    """
    time_ranges = collect_time_ranges(batch_df, time_col)
    time_filter = matches_any_range(time_ranges, margin, col(time_col).between)
    if table.day_of != time_col:
        return table.read().where(time_filter)
    partition_filter = matches_any_range(
        time_ranges, margin, lambda *bounds: col(DAY).between(*map(utc_day, bounds))
    )
    return table.read(DAY).where(partition_filter & time_filter).drop(DAY)
