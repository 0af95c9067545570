"""User activity and retention reports on the raw event table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from eventweir.functions import sketches
from eventweir.functions.times import utc_day, utc_week_start
from eventweir.schemas import RAW_COLUMNS

WEEK_DAYS = 7


def filter_attributable_events(raw_events: DataFrame) -> DataFrame:
    """Return rows with an event name, event time and non-empty user id. Does not deduplicate."""
    return raw_events.select(*RAW_COLUMNS).where(
        col("event_name").isNotNull()
        & col("event_time").isNotNull()
        & (col("user_uuid") != "")
    )


def deduplicate_user_events(raw_events: DataFrame) -> DataFrame:
    """Return attributable events without the duplicates caused by retried inserts."""
    return filter_attributable_events(raw_events).distinct()


def compute_daily_activity(raw_events: DataFrame) -> DataFrame:
    """Compute exact daily counts of events, active users, new users and rolling 7-day users."""
    user_window = Window.partitionBy("user_uuid").orderBy("day")
    # Carry each active day forward until the user's next one, covering at most a week, so the
    # weekly total is a plain count with no user counted twice.
    days_covered = least(datediff(lead("day").over(user_window), "day"), lit(WEEK_DAYS))
    is_active = col("offset") == 0
    return (
        deduplicate_user_events(raw_events)
        .groupBy("user_uuid", utc_day("event_time").alias("day"))
        .agg(count("*").alias("events"))
        .withColumns(
            {"reach": days_covered, "is_first": lag("day").over(user_window).isNull()}
        )
        .withColumn("offset", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(
            F.sum(when(is_active, col("events"))).alias("events"),
            count_if(is_active).alias("active_users"),
            count_if(is_active & col("is_first")).alias("new_users"),
            count("*").alias("weekly_users"),
        )
        .where(col("active_users") > 0)
    )


def compute_weekly_retention(raw_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute retention for each weekly signup cohort, from the signup week onward."""
    user_cohorts = accounts.where(col("created_at").isNotNull()).select(
        "user_uuid", utc_week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    weeks_since_signup = (datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    return (
        filter_attributable_events(raw_events)
        .select("user_uuid", utc_week_start("event_time").alias("week"))
        .distinct()
        .join(user_cohorts, "user_uuid")
        .where(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", weeks_since_signup.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "weeks_since", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def get_top_users(
    raw_events: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by count for each event name, with their share of its total."""
    user_counts = (
        deduplicate_user_events(raw_events)
        .groupBy(col("event_name").alias("event"), "user_uuid")
        .agg(count("*").alias("events"))
    )
    event_totals = user_counts.groupBy("event").agg(F.sum("events").alias("total"))
    # Spark pushes the rank limit into each task, so only the top rows are shuffled.
    rank = row_number().over(
        Window.partitionBy("event").orderBy(desc("events"), "user_uuid")
    )
    return (
        user_counts.withColumn("place", rank)
        .where(col("place") <= top_n)
        .join(event_totals, "event")
        .join(accounts.select("user_uuid", "username"), "user_uuid", "left")
        .withColumn("share", col("events") / col("total"))
        .select("event", "place", "user_uuid", "username", "events", "share")
    )


USER_SKETCHES_SCHEMA = "event string, day date, users binary"


def build_daily_user_sketches(raw_events: DataFrame) -> DataFrame:
    """Build a mergeable sketch of distinct users for each event name and day."""
    return (
        filter_attributable_events(raw_events)
        .groupBy(col("event_name").alias("event"), utc_day("event_time").alias("day"))
        .agg(sketches.build_distinct_sketch("user_uuid").alias("users"))
    )


def estimate_rolling_users(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users per day over each trailing window length in ``window_days``."""
    age = col("age")
    estimates = (
        sketches.estimate_distinct_count(
            sketches.combine(when(age < days, col("users")))
        )
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy("event", date_add("day", age).alias("day"))
        .agg(
            bool_or(age == 0).alias("has_events"),
            *(
                estimate.alias(f"users_{days}d")
                for days, estimate in zip(window_days, estimates)
            ),
        )
        .where("has_events")
        .drop("has_events")
    )
