"""Per-user streaming jobs: sessionization, player state and like attribution."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    when,
)

from eventweir import vocabulary
from eventweir.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
)
from eventweir.operators import sequence
from eventweir.operators.decode import user_records
from eventweir.operators.merging import add_up, keep_last
from eventweir.operators.sequence import SequencedRows
from eventweir.operators.sessions import with_session_number
from eventweir.operators.skew import detect_hot_keys, salted_join
from eventweir.session import materialize
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.streaming.batches import (
    matches_any_range,
    read_matching_ranges,
    collect_time_ranges,
)
from eventweir.streaming.job import StreamJob, UpsertJob


class UserSessions(StreamJob):
    """Maintains user sessions, closing each once event time is ``delay_seconds`` past its gap.

    Late rows are never dropped and may extend, merge or reopen stored sessions. Each batch is
    merged with the stored sessions near its time ranges and with all open sessions. A single write
    then adds new sessions with ``sign`` 1 and retracts outdated ones with -1.
    """

    name = "user_sessions"
    compact_after = None

    def __init__(
        self,
        warehouse: Warehouse,
        gap_seconds: int = vocabulary.SESSION_GAP_SECONDS,
        delay_seconds: int = 2 * MINUTE,
    ):
        super().__init__(warehouse)
        self.gap_seconds = gap_seconds
        self.delay_seconds = delay_seconds
        self.sessions = self._keyed_table(
            "sessions",
            "user_uuid string, started_at timestamp, ended_at timestamp, events bigint, "
            "plays bigint, has_ended boolean, sign bigint",
            self._cancel,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return user_records(stream).select(
            "user_uuid",
            col("publish_time").alias("started_at"),
            col("publish_time").alias("ended_at"),
            lit(1).alias("events"),
            (col("event") == vocabulary.TRACK_START).cast("int").alias("plays"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        started_at = col("started_at")
        ended_at = col("ended_at")
        is_open = ~col("has_ended")
        # A gap-sized time bucket cannot span two sessions, so pre-aggregate by bucket to limit skew.
        time_bucket = period_number(started_at, self.gap_seconds)
        incoming_df = materialize(
            self._combine(batch_df.withColumn("slot", time_bucket), "slot")
        )
        time_ranges = collect_time_ranges(
            incoming_df.select(explode(array(started_at, ended_at)).alias("time")),
            "time",
        )
        if not time_ranges:
            return
        is_near_batch = matches_any_range(
            time_ranges,
            self.gap_seconds,
            lambda start, end: (ended_at >= start) & (started_at <= end),
        )
        existing_df = materialize(
            self._cancel(self.sessions.read().where(is_near_batch | is_open))
        )

        # The stored session with the latest event is always open, so existing_df includes it.
        max_event_time = greatest(
            existing_df.agg(F.max(ended_at)).scalar(),
            timestamp_micros(lit(time_ranges[-1][1])),
        )
        has_ended = (
            micros_between(ended_at, max_event_time)
            >= (self.gap_seconds + self.delay_seconds) * MICROS_PER_SECOND
        )
        partial_sessions = incoming_df.unionByName(
            existing_df.select(incoming_df.columns)
        )
        sessionized_df = with_session_number(
            partial_sessions, started_at, ended_at, self.gap_seconds
        )
        merged_df = self._combine(sessionized_df, "session_number")
        inserts = merged_df.withColumns({"has_ended": has_ended, "sign": lit(1)})
        changes = self._cancel(
            inserts.unionByName(existing_df.withColumn("sign", lit(-1)))
        )
        self.sessions.upsert(changes, batch)

    def result(self) -> DataFrame:
        """Return the closed sessions."""
        return self.sessions.current().where("has_ended").drop("has_ended", "sign")

    @staticmethod
    def _combine(partial_sessions: DataFrame, group_col: str) -> DataFrame:
        return (
            partial_sessions.groupBy("user_uuid", group_col)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                F.sum("plays").alias("plays"),
            )
            .drop(group_col)
        )

    @staticmethod
    def _cancel(changes: DataFrame) -> DataFrame:
        return add_up(changes, changes.drop("sign").columns).where(col("sign") != 0)


class UserState(UpsertJob):
    """Maintains each user's event count, latest event and player state.

    Events are ordered by publish time, so a late arrival never overwrites a newer event.
    """

    name = "user_state"
    schema = (
        "user_uuid string, events bigint, "
        "latest struct<publish_time: timestamp, message_id: bigint, event: string>, "
        "playback struct<publish_time: timestamp, message_id: bigint, event: string>"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        record = struct("publish_time", "message_id", "event")
        return user_records(stream).select(
            "user_uuid",
            lit(1).alias("events"),
            record.alias("latest"),
            when(col("event").isin(*vocabulary.PLAYER_STATES), record).alias(
                "playback"
            ),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_uuid").agg(
            F.sum("events").alias("events"),
            F.max("latest").alias("latest"),
            F.max("playback").alias("playback"),
        )

    def result(self) -> DataFrame:
        event_names, states = zip(*vocabulary.PLAYER_STATES.items())
        state = map_from_arrays(lit(list(event_names)), lit(list(states)))[
            col("playback.event")
        ]
        return self.table.current().select(
            "user_uuid",
            "events",
            col("latest.publish_time").alias("last_seen"),
            col("latest.event").alias("last_event"),
            coalesce(state, lit(vocabulary.IDLE)).alias("state"),
        )


class LikeAttribution(StreamJob):
    """Attributes each like to the user's latest track start in the preceding ``reach_seconds``.

    Likes and starts can arrive out of order and arbitrarily late, so both are logged and each batch
    re-attributes the likes near its own events. The table keeps the latest start found per like.
    """

    name = "like_attribution"
    compact_after = None

    def __init__(self, warehouse: Warehouse, reach_seconds: int = 10 * MINUTE):
        super().__init__(warehouse)
        self.reach_seconds = reach_seconds
        self.marks = self._table(
            "marks",
            "user_uuid string, slot bigint, publish_time timestamp, message_id bigint, "
            "is_like boolean",
            day_of="publish_time",
        )
        self.likes = self._keyed_table(
            "likes",
            "user_uuid string, like_id bigint, liked_at timestamp, start_id bigint, "
            "started_at timestamp",
            partial(
                keep_last,
                keys=["user_uuid", "like_id", "liked_at"],
                order=["started_at", "start_id"],
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event = col("event")
        return (
            user_records(stream)
            .where(event.isin(vocabulary.TRACK_START, vocabulary.TRACK_LIKE))
            .select(
                "user_uuid",
                period_number("publish_time", self.reach_seconds).alias("slot"),
                "publish_time",
                "message_id",
                (event == vocabulary.TRACK_LIKE).alias("is_like"),
            )
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.marks.append(batch_df.distinct(), batch)
        incoming_df = self.marks.read_batch(batch)
        time_bucket = col("slot")
        affected_buckets = incoming_df.select(
            "user_uuid",
            explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("slot"),
        )
        in_range_df = read_matching_ranges(
            self.marks, incoming_df, "publish_time", margin=self.reach_seconds
        )
        hot_keys = detect_hot_keys(in_range_df, ["user_uuid"])
        candidates = salted_join(
            in_range_df, affected_buckets.distinct(), ["user_uuid", "slot"], hot_keys
        )
        # On equal timestamps, track starts sort before likes.
        ordered_events = SequencedRows.of(
            candidates, ["user_uuid"], ["publish_time", "is_like"], hot_keys
        )
        self.likes.upsert(self._match(ordered_events), batch)

    def result(self) -> DataFrame:
        return self.likes.current()

    def _match(self, ordered_events: SequencedRows) -> DataFrame:
        is_like = col("is_like")
        track_start = when(~is_like, struct("publish_time", "message_id"))
        elapsed_micros = micros_between("start.publish_time", "publish_time")
        return (
            ordered_events.measure(start=sequence.running_max(track_start))
            .rows()
            .where(is_like)
            .withColumn(
                "start",
                when(
                    elapsed_micros <= self.reach_seconds * MICROS_PER_SECOND,
                    col("start"),
                ),
            )
            .select(
                "user_uuid",
                col("message_id").alias("like_id"),
                col("publish_time").alias("liked_at"),
                col("start.message_id").alias("start_id"),
                col("start.publish_time").alias("started_at"),
            )
        )
