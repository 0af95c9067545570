"""Windowed counts that are published immediately and updated when late messages arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from eventweir.functions import sketches
from eventweir.functions.json_values import as_string
from eventweir.functions.times import HOUR, MINUTE, period_end, period_start, utc_day
from eventweir.operators.decode import identifier, valid_records
from eventweir.operators.merging import add_up, keep_last
from eventweir.operators.rollups import count_per_window
from eventweir.session import cached
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.streaming.batches import read_matching_ranges
from eventweir.streaming.job import StreamJob, UpsertJob


class SlidingCounts(UpsertJob):
    """Counts events by name in sliding windows of length ``minutes`` with a one-minute slide."""

    name = "sliding_counts"
    schema = "window_start timestamp, window_end timestamp, event string, total bigint"

    def __init__(self, warehouse: Warehouse, minutes: int = 5):
        super().__init__(warehouse)
        self.minutes = minutes

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_records(stream).select("event", "publish_time")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by minute to avoid copying every record into the overlapping windows.
        window = F.window("latest", f"{self.minutes} minutes", "1 minute")
        minute_counts = count_per_window(batch_df, "publish_time", MINUTE).withColumn(
            "window", window
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return self.merge(minute_counts.withColumns(bounds).drop("window", "latest"))

    def merge(self, df: DataFrame) -> DataFrame:
        return add_up(df, ["window_start", "window_end", "event"])


class LocaleRollups(UpsertJob):
    """Counts events by hour, event name and user locale, looked up in ``accounts``."""

    name = "locale_rollups"
    schema = "hour_start timestamp, event string, locale string, total bigint"

    def __init__(self, warehouse: Warehouse, accounts: DataFrame):
        super().__init__(warehouse)
        locale = when(col("locale") != "", col("locale")).otherwise("(unset)")
        self.locales = accounts.select("user_uuid", locale.alias("locale"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_records(stream).select(
            period_start("publish_time", HOUR).alias("hour_start"),
            "event",
            as_string(col("record")["UserUUID"]).alias("user_uuid"),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        # Aggregate before the join to avoid skew from high-volume accounts.
        user_counts = batch_df.groupBy("hour_start", "event", "user_uuid").agg(
            count("*").alias("total")
        )
        enriched_df = user_counts.join(self.locales, "user_uuid", "left").drop(
            "user_uuid"
        )
        return self.merge(enriched_df.fillna({"locale": "(unknown)"}))

    def merge(self, df: DataFrame) -> DataFrame:
        return add_up(df, ["hour_start", "event", "locale"])


class HourlyUsers(UpsertJob):
    """Counts events by name and hour, and estimates distinct users with a fixed-size sketch."""

    name = "hourly_users"
    schema = "event string, hour_start timestamp, total bigint, users binary"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_records(stream).select(
            "event",
            period_start("publish_time", HOUR).alias("hour_start"),
            identifier("UserUUID").alias("user_uuid"),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("event", "hour_start").agg(
            count("*").alias("total"),
            sketches.build_distinct_sketch("user_uuid").alias("users"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("event", "hour_start").agg(
            F.sum("total").alias("total"), sketches.combine("users").alias("users")
        )

    def result(self) -> DataFrame:
        return self.table.current().withColumn(
            "users", sketches.estimate_distinct_count("users")
        )


class CorrectedRollups(StreamJob):
    """Publishes per-minute counts after every batch and revises them when late messages arrive.

    ``totals`` holds the latest count for each event name and minute. ``revisions`` logs every
    published count, along with the delivery date of the batch that produced it.
    """

    name = "corrected_rollups"

    _KEY = ("event", "timestamp")
    _SCHEMA = (
        "event string, timestamp timestamp, batch_day date, revision int, added bigint, "
        "total bigint"
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        keep_latest_revision = partial(keep_last, keys=self._KEY, order=["revision"])
        self.revisions = self._table("revisions", self._SCHEMA)
        self.totals = self._keyed_table("totals", self._SCHEMA, keep_latest_revision)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_records(stream).select(
            "event",
            period_end("publish_time").alias("timestamp"),
            utc_day("delivery_time").alias("day"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = batch_df.groupBy(*self._KEY).agg(
            F.max("day").alias("batch_day"), count("*").alias("added")
        )
        with cached(counts):
            published_df = self.totals.merge(
                read_matching_ranges(self.totals, counts, "timestamp")
            )
            previous_df = published_df.select(*self._KEY, "revision", "total")
            joined_df = counts.join(previous_df, list(self._KEY), "left").fillna(
                0, ["revision", "total"]
            )
            updates = {
                "revision": col("revision") + 1,
                "total": col("total") + col("added"),
            }
            self.revisions.append(joined_df.withColumns(updates), batch)
        # Derive totals from the revision log so that a replayed batch is not double-counted.
        self.totals.upsert(self.revisions.read_batch(batch), batch)

    def result(self) -> DataFrame:
        return self.revisions.read()
