"""Tests that streaming results are consistent across restarts, replays and out-of-order data."""

from pathlib import Path

import pytest

from eventweir import merge_sources
from eventweir.plans import sql
from eventweir.plans.replay import REPLAY_OPTIONS
from eventweir.sources.buckets import write_files
from eventweir.sources.dataset import read_table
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
from tests.compare import assert_same_table, collect_sorted, run_sql, sql_rows
from tests.tables import (
    SECONDS_PER_DAY,
    AppendOnlyLog,
    timestamp_at,
    make_event_payload,
    remove_last_commit,
    make_message,
)


@pytest.fixture
def feed(spark, tmp_path):
    return AppendOnlyLog(spark, tmp_path / "feed")


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr(StreamJob, "compact_after", 1)


def run_with_restarts(job, append_batch, batches):
    """Restart the job for each input batch. The last restart also replays the previous batch."""
    for i, batch in enumerate(batches):
        if i == len(batches) - 1:
            remove_last_commit(job.warehouse.checkpoint(job.name))
        job.catch_up(append_batch(batch))
    return job.result().toArrow()


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (MessageDeduplicator, "stream_drop_redeliveries"),
        (SlidingCounts, "stream_sliding_counts"),
        (LikeAttribution, "stream_likes_after_start"),
        (UserSessions, "stream_user_sessions"),
        (UserState, "stream_user_state"),
        (RejectAlerts, "stream_reject_alerts"),
    ],
)
def test_result_is_independent_of_arrival_order(
    warehouse, feed, awkward, awkward_dir, job_type, name
):
    result = run_with_restarts(
        job_type(warehouse), feed.add, split_into_thirds(awkward["messages"])
    )
    assert_same_table(result, run_sql(sql.load_job_sql(name), awkward_dir))


def test_locale_rollups_resume_after_restart(
    spark, warehouse, feed, awkward, awkward_dir
):
    job = LocaleRollups(warehouse, read_table(spark, awkward_dir, "app_users"))
    result = run_with_restarts(job, feed.add, split_into_thirds(awkward["messages"]))
    assert_same_table(
        result, run_sql(sql.load_job_sql("stream_locale_rollups"), awkward_dir)
    )


def test_hourly_users_are_deduplicated_across_batches(
    warehouse, feed, awkward, awkward_dir
):
    result = run_with_restarts(
        HourlyUsers(warehouse), feed.add, split_into_thirds(awkward["messages"])
    )
    exact_counts_sql = """
        SELECT event, date_trunc('hour', publish_time), count(*),
               count(DISTINCT nullif(user_id, ''))
        FROM valid_messages GROUP BY ALL"""
    assert collect_sorted(result) == sql_rows(exact_counts_sql, awkward_dir)


def test_event_deduplication_resumes_on_both_sources(
    spark, warehouse, feed, awkward, awkward_dir
):
    write_files(read_table(spark, awkward_dir, "bucket_files"), warehouse.bucket_root)
    notification_feed = AppendOnlyLog(
        spark, Path(warehouse.root, "notice-feed"), "file_notices"
    )

    def append_batch(batch):
        return merge_sources(
            feed.add(batch[0]),
            notification_feed.add(batch[1]),
            warehouse,
            REPLAY_OPTIONS,
        )

    batches = list(
        zip(
            split_into_thirds(awkward["messages"]),
            split_into_thirds(awkward["file_notices"]),
        )
    )
    result = run_with_restarts(EventDeduplicator(warehouse), append_batch, batches)
    assert_same_table(
        result, run_sql(sql.load_job_sql("stream_unique_events"), awkward_dir)
    )
    dead_letters_sql = """
        SELECT coalesce(reason, 'missing_uuid') FROM judged_inputs
        WHERE reason IS NOT NULL OR event_id IS NULL"""
    assert collect_sorted(warehouse.dead_letters.read(), "reason") == sql_rows(
        dead_letters_sql, awkward_dir
    )


def test_corrected_rollups_converge_to_exact_counts(
    warehouse, feed, awkward, awkward_dir
):
    days = sorted({row[2].date() for row in awkward["messages"]})
    batches = [
        [row for row in awkward["messages"] if row[2].date() == day] for day in days
    ]
    job = CorrectedRollups(warehouse)
    result = run_with_restarts(job, feed.add, batches)
    assert_same_table(
        result, run_sql(sql.load_job_sql("stream_corrected_rollups"), awkward_dir)
    )
    assert collect_sorted(
        job.totals.current(), "event", "timestamp", "total"
    ) == sql_rows(
        "SELECT event, stamp, count(*) FROM valid_messages GROUP BY ALL", awkward_dir
    )


def test_open_sessions_survive_restarts(warehouse, feed, awkward, awkward_dir):
    sorted_messages = sorted(awkward["messages"], key=lambda row: row[1])
    batches = [sorted_messages[:150], sorted_messages[150:400], sorted_messages[400:]]
    result = run_with_restarts(UserSessions(warehouse), feed.add, batches)
    assert_same_table(
        result, run_sql(sql.load_job_sql("stream_user_sessions"), awkward_dir)
    )


def test_session_gap_and_timeout_boundaries_are_inclusive(warehouse, feed):
    job = UserSessions(warehouse)
    session_messages = [
        make_message(1, 0, make_event_payload("track_start")),
        make_message(2, 1800, make_event_payload("search")),
    ]
    just_before_timeout = make_message(3, 3719.999, make_event_payload("a", user="v"))
    assert (
        collect_sorted(job.catch_up(feed.add([*session_messages, just_before_timeout])))
        == []
    )
    closed_sessions_df = job.catch_up(
        feed.add([make_message(4, 3720, make_event_payload("a", user="v"))])
    )
    assert collect_sorted(closed_sessions_df) == [
        ("u", timestamp_at(0), timestamp_at(1800), 2, 1)
    ]


@pytest.mark.parametrize("origin", [0, -25_000 * SECONDS_PER_DAY])
def test_late_events_merge_and_reopen_closed_sessions(warehouse, feed, origin):
    def ingest_and_get_session_sizes(*rows):
        messages = [
            make_message(1, origin + seconds, make_event_payload("a", user=user))
            for user, seconds in rows
        ]
        sessions_df = UserSessions(warehouse).catch_up(feed.add(messages))
        return [
            event_count
            for _, event_count in collect_sorted(sessions_df, "started_at", "events")
        ]

    assert ingest_and_get_session_sizes(
        ("u", 0), ("u", 3000.0002), ("v", 4920.0004)
    ) == [1, 1]
    assert ingest_and_get_session_sizes(("u", 1500)) == [3]
    assert ingest_and_get_session_sizes(("u", 3000.0006)) == []
    assert ingest_and_get_session_sizes(("v", 4920.0006)) == [4]


def test_late_track_start_updates_like_attribution(warehouse, feed):
    def ingest_and_get_start_ids(*message_args):
        return collect_sorted(
            LikeAttribution(warehouse).catch_up(
                feed.add([make_message(*message_args)])
            ),
            "start_id",
        )

    assert ingest_and_get_start_ids(1, 700, make_event_payload("track_like")) == [
        (None,)
    ]
    assert ingest_and_get_start_ids(2, 99.999, make_event_payload("track_start")) == [
        (None,)
    ]
    assert ingest_and_get_start_ids(3, 100, make_event_payload("track_start")) == [(3,)]
    assert ingest_and_get_start_ids(4, 700, make_event_payload("track_start")) == [(4,)]


def test_late_valid_messages_clear_alert(warehouse, feed):
    job = RejectAlerts(warehouse)
    invalid_messages = [
        make_message(message_id, 0, "made-up prose", publisher=None)
        for message_id in range(3)
    ]
    valid_messages = [make_message(9, 599, make_event_payload("a"))]
    assert collect_sorted(
        job.catch_up(feed.add(invalid_messages + valid_messages * 26))
    ) == [(timestamp_at(0), 29, 3, 3 / 29, "(unknown)")]
    assert collect_sorted(job.catch_up(feed.add(valid_messages))) == []
