"""User journey reports on the raw event table: sessions, transitions, plays and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from eventweir import vocabulary
from eventweir.analytics.activity import (
    filter_attributable_events,
    deduplicate_user_events,
)
from eventweir.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    utc_day,
)
from eventweir.operators import sequence
from eventweir.operators.sequence import SequencedRows
from eventweir.operators.sessions import with_session_number
from eventweir.operators.skew import detect_hot_keys
from eventweir.vocabulary import SESSION_GAP_SECONDS

# Most timestamps have second precision, so id and name break ties for a deterministic order.
EVENT_ORDER = ("event_time", "event_uuid", "event_name")


def sessions(
    raw_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's events on gaps longer than ``gap_seconds`` and summarize each session.

    Events in a time bucket of ``gap_seconds`` always share a session. Only one row per bucket and
    event name is therefore sorted, so a user's sort cost scales with time span, not event count.
    """
    sort_key = struct(*EVENT_ORDER)
    time_bucket = period_number("event_time", gap_seconds)
    bucket_stats = (
        deduplicate_user_events(raw_events)
        .groupBy("user_uuid", time_bucket, "event_name")
        .agg(
            count("*").alias("events"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .withColumns({"from": col("first.event_time"), "to": col("last.event_time")})
    )
    return (
        with_session_number(bucket_stats, col("from"), col("to"), gap_seconds)
        .groupBy("user_uuid", "session_number")
        .agg(
            F.min("first.event_time").alias("started_at"),
            F.max("last.event_time").alias("ended_at"),
            F.sum("events").alias("events"),
            count_distinct("event_name").alias("distinct_names"),
            F.min("first")["event_name"].alias("first_event"),
            F.max("last")["event_name"].alias("last_event"),
        )
    )


def compute_transitions(
    raw_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each pair of consecutive events within a session.

    ``event_time`` and ``event_number`` (position in the user's history) refer to the later event.
    """
    return (
        _sequence_user_events(raw_events)
        .measure(
            before=sequence.lag_struct("event_time", "event_name"),
            number=sequence.position(),
        )
        .rows()
        .select(
            "user_uuid",
            col("number").alias("event_number"),
            "event_time",
            col("before.event_name").alias("from_event"),
            col("event_name").alias("to_event"),
            micros_between("before.event_time", "event_time").alias("micros"),
        )
        .where(col("micros") <= gap_seconds * MICROS_PER_SECOND)
    )


def build_transition_matrix(raw_events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean duration of each event-to-event transition."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        compute_transitions(raw_events)
        .groupBy("from_event", "to_event")
        .agg(count("*").alias("transitions"), avg("micros").alias("micros"))
        .select(
            "from_event",
            "to_event",
            "transitions",
            (col("transitions") / outgoing_total).alias("probability"),
            (col("micros") / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )


def compute_daily_listening(
    raw_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate play counts and listening time by user and play start date.

    A play ends at the user's next player event. If none follows within ``gap_seconds``, its
    duration is unknown and it does not contribute to listening time.
    """
    play_micros = micros_between("event_time", "after.event_time")
    has_ended = play_micros <= gap_seconds * MICROS_PER_SECOND
    is_skipped = has_ended & (col("after.event_name") == vocabulary.TRACK_SKIP)
    return (
        _sequence_user_events(
            raw_events.where(col("event_name").isin(*vocabulary.PLAYER_STATES))
        )
        .measure(after=sequence.lead_struct("event_time", "event_name"))
        .rows()
        .where(col("event_name") == vocabulary.TRACK_START)
        .groupBy("user_uuid", utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("plays"),
            count_if(has_ended).alias("ended_plays"),
            count_if(is_skipped).alias("skipped_plays"),
            (
                F.sum(when(has_ended, play_micros).otherwise(0)) / MICROS_PER_SECOND
            ).alias("listened_seconds"),
        )
    )


def compute_funnel(
    raw_events: DataFrame, steps: Sequence[str] = vocabulary.FUNNEL
) -> DataFrame:
    """Count users reaching each of the ``steps`` within a day, in strictly increasing time order."""
    event_time = col("event_time")
    event_name = col("event_name")
    events = (
        filter_attributable_events(raw_events)
        .where(event_name.isin(*steps))
        .select("user_uuid", utc_day(event_time).alias("day"), event_time, event_name)
    )
    partition_keys = ["user_uuid", "day"]
    ordered = SequencedRows.of(
        events.distinct(),
        partition_keys,
        ["event_time"],
        detect_hot_keys(events, partition_keys),
    )
    step_conditions = [event_name == steps[0]]
    for step_number, step in enumerate(steps[1:], start=1):
        reached_col = f"reached_{step_number}"
        ordered = ordered.measure(
            **{reached_col: sequence.running_min(when(step_conditions[-1], event_time))}
        )
        step_conditions.append((event_name == step) & (event_time > col(reached_col)))

    furthest_step = coalesce(
        *(when(step_conditions[index], index) for index in reversed(range(len(steps))))
    )
    step_counts = array(
        *(count_if(col("furthest") >= index) for index in range(len(steps)))
    )
    index = col("index")
    return (
        ordered.rows()
        .groupBy("user_uuid", "day")
        .agg(F.max(furthest_step).alias("furthest"))
        .where(col("furthest").isNotNull())
        .groupBy("day")
        .agg(step_counts.alias("counts"))
        .select("*", posexplode("counts").alias("index", "users"))
        .select(
            "day",
            (index + 1).alias("step"),
            lit(list(steps))[index].alias("event"),
            "users",
            (col("users") / col("counts")[0]).alias("conversion"),
        )
    )


def _sequence_user_events(raw_events: DataFrame) -> SequencedRows:
    hot_keys = detect_hot_keys(filter_attributable_events(raw_events), ["user_uuid"])
    return SequencedRows.of(
        deduplicate_user_events(raw_events), ["user_uuid"], EVENT_ORDER, hot_keys
    )
