"""Product analytics reports and predictive models of user behavior."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventweir.analytics import activity, devices, journeys
from eventweir.models.forecast import forecast_week
from eventweir.models.next_event import predict_transitions
from eventweir.models.returning import score_return_probability
from eventweir.models.segments import segment_users
from eventweir.session import scratch_path
from eventweir.sinks.table import INITIAL_BATCH, Table
from eventweir.sources.dataset import read_table

# Default train/test split: models train on events before this time and predict later ones.
CUTOFF = datetime(2025, 2, 24, tzinfo=timezone.utc)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, weekly active users and new users."""
    return activity.compute_daily_activity(_read_raw_history(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches per event, and estimate distinct users over 1, 7 and 28 days."""
    sketch_table = Table(
        spark, scratch_path(spark, "user-sketches"), activity.USER_SKETCHES_SCHEMA
    )
    sketch_table.append(
        activity.build_daily_user_sketches(_read_raw_history(spark, data_dir)),
        INITIAL_BATCH,
    )
    return activity.estimate_rolling_users(sketch_table.read())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that is active in later weeks."""
    return activity.compute_weekly_retention(
        _read_raw_history(spark, data_dir), read_table(spark, data_dir, "app_users")
    )


def top_users_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by volume per event, to spot power users and runaway clients."""
    return activity.get_top_users(
        _read_raw_history(spark, data_dir), read_table(spark, data_dir, "app_users")
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions (30-minute inactivity timeout) with their entry and exit events."""
    return journeys.sessions(_read_raw_history(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities and durations between consecutive events in a session."""
    return journeys.build_transition_matrix(_read_raw_history(spark, data_dir))


def listening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day at each funnel step: sign in, then play, like and save a track."""
    return journeys.compute_funnel(_read_raw_history(spark, data_dir))


def listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays and seconds listened per user and day, from track start to ending event."""
    return journeys.compute_daily_listening(_read_raw_history(spark, data_dir))


def link_accounts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by shared devices, so a household can be counted once."""
    return devices.group_linked_accounts(
        devices.extract_device_links(read_table(spark, data_dir, "messages"))
    )


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with at least ten events into four segments by event distribution."""
    return segment_users(_read_raw_history(spark, data_dir))


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly volume per event for the week starting at ``cutoff``."""
    return forecast_week(_read_raw_history(spark, data_dir), cutoff)


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Score recent users' probability of returning in the week from ``cutoff``, with actuals."""
    return score_return_probability(_read_raw_history(spark, data_dir), cutoff)


def predict_next_event(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted and actual next event for each session step from ``cutoff`` onward."""
    return predict_transitions(_read_raw_history(spark, data_dir), cutoff)


def _read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_history")
