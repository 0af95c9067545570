"""Streaming jobs that each run until all retained input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.plans.replay import read_both_sources, daily_deliveries
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.dataset import read_table, stream_table
from eventweir.streaming.alerts import RejectAlerts
from eventweir.streaming.counts import (
    CorrectedRollups,
    HourlyUsers,
    LocaleRollups,
    SlidingCounts,
)
from eventweir.streaming.dedup import EventDeduplicator, MessageDeduplicator
from eventweir.streaming.job import StreamJob
from eventweir.streaming.users import LikeAttribution, UserSessions, UserState


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the subscription into a log that contains each message exactly once."""
    return _run_on_messages(MessageDeduplicator(Warehouse.scratch(spark)), data_dir)


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live and file streams by event ID, keeping the earliest record."""
    warehouse = Warehouse.scratch(spark)
    return EventDeduplicator(warehouse).catch_up(
        read_both_sources(warehouse, data_dir, stream_table)
    )


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by name in five-minute windows sliding every minute, for live dashboards."""
    return _run_on_messages(SlidingCounts(Warehouse.scratch(spark)), data_dir)


def stream_corrected_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-minute counts after each delivery day, and return all revisions."""
    warehouse = Warehouse.scratch(spark)
    job = CorrectedRollups(warehouse)
    for stream in daily_deliveries(warehouse, data_dir):
        job.catch_up(stream)
    return job.result()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed user sessions with their event and play counts."""
    return _run_on_messages(UserSessions(Warehouse.scratch(spark)), data_dir)


def stream_locale_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour, name and account locale (possibly ``(unset)`` or ``(unknown)``)."""
    accounts = read_table(spark, data_dir, "app_users")
    return _run_on_messages(LocaleRollups(Warehouse.scratch(spark), accounts), data_dir)


def stream_likes_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to a track start in the preceding ten minutes, if there is one."""
    return _run_on_messages(LikeAttribution(Warehouse.scratch(spark)), data_dir)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest activity and player state (playing, paused or idle)."""
    return _run_on_messages(UserState(Warehouse.scratch(spark)), data_dir)


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decode failure spikes in ten-minute windows, and report the top failing publisher."""
    return _run_on_messages(RejectAlerts(Warehouse.scratch(spark)), data_dir)


def approx_hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact event count and approximate distinct users per event name and hour."""
    return _run_on_messages(HourlyUsers(Warehouse.scratch(spark)), data_dir)


def _run_on_messages(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.warehouse.spark, data_dir, "messages"))
