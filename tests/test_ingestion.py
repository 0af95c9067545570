"""Tests for streaming ingestion: window finalization, restarts, crash recovery and draining."""

import re
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from eventweir import (
    Batch,
    Ingestion,
    LoadOptions,
    Warehouse,
    backfill,
    drain,
    producer_clock,
)
from eventweir.filesystem import Location
from eventweir.loading.recovery import count_late_records
from eventweir.operators.cells import CELL_KEY, cell_versions
from eventweir.plans import drill
from eventweir.plans.drill import CellOutageWarehouse
from eventweir.plans.ingestion import load_unannounced_files
from eventweir.plans.replay import REPLAY_OPTIONS, replay_options_for
from eventweir.schemas import declare_fields, table_schema
from eventweir.sinks.table import Table
from eventweir.sources.buckets import write_files
from tests.compare import collect_sorted
from tests.tables import (
    SECONDS_PER_DAY,
    AppendOnlyLog,
    timestamp_at,
    make_event_payload,
    remove_last_commit,
    make_df,
    make_message,
    make_notification,
    write_dataset,
)


def snapshot_warehouse(warehouse):
    return {
        "raw": collect_sorted(warehouse.raw.read()),
        "cells": collect_sorted(
            warehouse.cells.current(), *CELL_KEY, "value", "versions"
        ),
        "rollups": collect_sorted(warehouse.rollups.read()),
        "dead_letters": collect_sorted(warehouse.dead_letters.read()),
    }


def make_tick_messages(*seconds):
    return [
        make_message(message_id, second, make_event_payload("tick"))
        for message_id, second in enumerate(seconds)
    ]


@pytest.fixture
def feed(spark, warehouse):
    return AppendOnlyLog(spark, warehouse.path("messages"))


@pytest.fixture(scope="module")
def backfilled(spark, awkward):
    """Return a warehouse snapshot after one uninterrupted backfill of the edge-case messages."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        make_df(spark, "messages", awkward["messages"]),
        warehouse,
        Batch("all"),
        REPLAY_OPTIONS,
    )
    return snapshot_warehouse(warehouse)


def test_windows_emit_once_and_late_rows_are_dropped_only_from_rollups(warehouse, feed):
    def ingest_ticks(*seconds):
        feed.add(make_tick_messages(*seconds))
        Ingestion(warehouse).wait()
        return collect_sorted(warehouse.rollups.read(), "timestamp", "total")

    assert ingest_ticks(1, 59.999, 60, 239.999) == [(timestamp_at(59), 2)]
    assert ingest_ticks(30, 62, 240) == [(timestamp_at(59), 2), (timestamp_at(119), 2)]
    assert warehouse.raw.read().count() == 7
    assert collect_sorted(warehouse.cells.current(), "versions") == [(7,)] * 3

    for batch_id in range(2):
        count_late_records(warehouse, Batch("repair", batch_id))
        assert collect_sorted(warehouse.rollups.current()) == [
            ("tick", timestamp_at(59), 3),
            ("tick", timestamp_at(119), 2),
        ]


def test_repair_counts_late_row_after_latest_emitted_window(warehouse, feed):
    for hours in ([10, 12], [11, 12]):
        feed.add(make_tick_messages(*(3600 * hour for hour in hours)))
        Ingestion(warehouse, replay_options_for("rollups")).wait()
    count_late_records(warehouse, Batch("repair"))
    totals = collect_sorted(warehouse.rollups.current(), "timestamp", "total")
    assert totals == [(timestamp_at(36_059), 1), (timestamp_at(39_659), 1)]


def test_pre_epoch_windows_are_not_treated_as_late(warehouse, feed):
    pre_epoch_offset = -25_000 * SECONDS_PER_DAY
    feed.add(make_tick_messages(pre_epoch_offset, pre_epoch_offset + 60, 0))
    Ingestion(warehouse, replay_options_for("rollups")).wait()
    timestamps = collect_sorted(warehouse.rollups.read(), "timestamp")
    assert timestamps == [
        (timestamp_at(pre_epoch_offset + 59),),
        (timestamp_at(pre_epoch_offset + 119),),
    ]


def test_out_of_order_micro_batches_match_backfill(
    warehouse, feed, awkward, backfilled
):
    newest_first = sorted(awkward["messages"], key=lambda row: row[1], reverse=True)
    for start in range(0, len(newest_first), 300):
        feed.add(newest_first[start : start + 300])
    Ingestion(warehouse, REPLAY_OPTIONS, max_bytes_per_batch=1).wait()
    drain(warehouse)
    assert len(warehouse.raw.batches()) == 3
    assert snapshot_warehouse(warehouse) == backfilled


def test_restart_recovers_from_crash_between_writes(
    warehouse, feed, awkward, backfilled
):
    feed.add(awkward["messages"])
    with pytest.raises(StreamingQueryException):
        Ingestion(
            CellOutageWarehouse(warehouse.spark, warehouse.root), REPLAY_OPTIONS
        ).wait()
    assert (len(warehouse.raw.batches()), len(warehouse.cells.batches())) == (1, 0)

    Ingestion(warehouse, REPLAY_OPTIONS).wait()
    drain(warehouse)
    assert snapshot_warehouse(warehouse) == backfilled


def test_oversized_files_load_in_parts_and_resume_after_crash(
    spark, warehouse, feed, monkeypatch
):
    lines = [make_event_payload("line", f"e{i:03}") for i in range(200)]
    lines_by_path = {"in/large": lines[20:], "in/small.gz": lines[:20]}
    files = [
        (path, timestamp_at(0), "\n".join(file_lines))
        for path, file_lines in lines_by_path.items()
    ]
    write_files(make_df(spark, "bucket_files", files), warehouse.bucket_root)
    AppendOnlyLog(spark, warehouse.path("notices"), "file_notices").add(
        [make_notification(1, 0, "in/*")]
    )
    feed.add(make_tick_messages(400))
    options = replay_options_for("raw", "rollups")
    original_append = warehouse.dead_letters.append

    def fail_on_third_part(df, batch):
        if len(warehouse.raw.batches()) == 3:
            raise PermissionError("no room for letters")
        original_append(df, batch)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no room"
    ):
        patch.setattr(warehouse.dead_letters, "append", fail_on_third_part)
        Ingestion(warehouse, options, max_bytes_per_batch=1000).wait()
    # The resumed batch must not be affected by newly arrived files or a different size limit.
    Path(warehouse.bucket_root, "in/later").write_text(
        make_event_payload("unannounced")
    )
    Ingestion(warehouse, options).wait()

    stored_df = warehouse.raw.read("_writer").where("event_name != 'tick'")
    assert collect_sorted(stored_df, "event_uuid") == [
        (f"e{i:03}",) for i in range(200)
    ]
    part_sizes = collect_sorted(stored_df.groupBy("_writer").count(), "count")
    assert len(part_sizes) >= 9 and max(part_sizes) <= (40,)
    assert collect_sorted(warehouse.rollups.read()) == [("line", 200, timestamp_at(59))]


def test_large_backfill_is_loaded_in_parts(spark, warehouse, awkward_dir, backfilled):
    source_path = Path(awkward_dir, "messages.parquet")
    messages_df = spark.read.parquet(str(source_path))
    multipart_options = replace(
        REPLAY_OPTIONS, part_bytes=source_path.stat().st_size // 2
    )
    assert backfill(messages_df, warehouse, Batch("all"), multipart_options)
    assert not backfill(messages_df, warehouse, Batch("all"), REPLAY_OPTIONS)
    assert (
        len(warehouse.raw.batches()) > 1 and snapshot_warehouse(warehouse) == backfilled
    )


def test_out_of_order_batch_is_written_to_all_tables_after_compaction(spark, warehouse):
    for day in (5, 3, 5):
        rows = [
            make_message(
                day, day * SECONDS_PER_DAY, make_event_payload("a", f"e{day}")
            ),
            make_message(0, day * SECONDS_PER_DAY, ""),
        ]
        backfill(
            make_df(spark, "messages", rows),
            warehouse,
            Batch("days", day),
            REPLAY_OPTIONS,
        )
        warehouse.raw.rewrite(lambda df: df)
        warehouse.cells.compact()
    row_counts = {
        name: len(rows) for name, rows in snapshot_warehouse(warehouse).items()
    }
    assert row_counts == {"raw": 2, "cells": 6, "rollups": 2, "dead_letters": 2}


def test_drill_triggers_outage_when_all_timestamps_are_equal(
    spark, tmp_path, monkeypatch
):
    outages = []
    run_into_outage = drill._run_into_outage
    monkeypatch.setattr(
        drill, "_run_into_outage", lambda *args: outages.append(run_into_outage(*args))
    )
    result_df = drill.resume_after_crash(
        spark, write_dataset(tmp_path, {"messages": make_tick_messages(*[0] * 4)})
    )
    assert len(outages) == 1 and collect_sorted(result_df) == [("tick", 4, 1, 0, 0)]


def test_asterisk_in_unannounced_filename_is_not_treated_as_glob(spark, tmp_path):
    files = [
        (f"b/{name}.json", timestamp_at(0), make_event_payload(name))
        for name in ("x*", "x1", "x2")
    ]
    tables = {
        "bucket_files": files,
        "file_notices": [make_notification(1, 0, "b/x1.json")],
    }
    loaded_df = load_unannounced_files(spark, write_dataset(tmp_path, tables))
    assert collect_sorted(loaded_df, "event_name") == [("x*",), ("x2",)]


def test_replaying_uncommitted_batches_creates_no_duplicates(warehouse, feed):
    feed.add(make_tick_messages(0, 1, 200))
    Ingestion(warehouse).wait()
    for query in ("records", "rollups"):
        remove_last_commit(warehouse.checkpoint(query))
    feed.add(make_tick_messages(201, 400))
    Ingestion(warehouse).wait()
    assert collect_sorted(warehouse.rollups.read(), "timestamp", "total") == [
        (timestamp_at(59), 2),
        (timestamp_at(239), 2),
    ]
    assert warehouse.raw.read().count() == 5


def test_transient_write_errors_are_retried_and_never_dead_lettered(
    warehouse, feed, monkeypatch
):
    original_move_to = Location.move_to
    failed_paths = set()

    def fail_once_per_batch(source, target):
        if "_batch=" in target.path and target.path not in failed_paths:
            failed_paths.add(target.path)
            raise ConnectionResetError
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_once_per_batch)
    feed.add(make_tick_messages(0, 200))
    Ingestion(warehouse).wait()
    row_counts = {
        name: len(rows) for name, rows in snapshot_warehouse(warehouse).items()
    }
    assert failed_paths and row_counts == {
        "raw": 2,
        "cells": 3,
        "rollups": 1,
        "dead_letters": 0,
    }


def test_failed_dead_letter_write_fails_the_batch(warehouse, feed, monkeypatch):
    def fail_append(df, batch):
        raise PermissionError("no room for letters")

    feed.add([make_message(1, 0, "made-up prose")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no room"
    ):
        patch.setattr(warehouse.dead_letters, "append", fail_append)
        Ingestion(warehouse, replay_options_for()).wait()
    Ingestion(warehouse, replay_options_for()).wait()
    assert collect_sorted(warehouse.dead_letters.read(), "data") == [
        ('{"json":"made-up prose"}',)
    ]


def test_drain_flushes_open_windows_once_and_prevents_restart(warehouse, feed):
    feed.add(make_tick_messages(0, 200, 201))
    Ingestion(warehouse, replay_options_for("rollups")).wait()
    for _ in range(2):
        drain(warehouse)
        assert collect_sorted(warehouse.rollups.read()) == [
            ("tick", 1, timestamp_at(59)),
            ("tick", 2, timestamp_at(239)),
        ]
    with pytest.raises(RuntimeError, match="drained"):
        Ingestion(warehouse)


def test_interval_trigger_processes_new_input_until_stopped(warehouse, feed):
    def await_rollups(count):
        deadline = time.monotonic() + 120
        while warehouse.rollups.read().count() < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    feed.add(make_tick_messages(0, 200))
    job = Ingestion(
        warehouse, replay_options_for("rollups"), interval="200 milliseconds"
    )
    try:
        await_rollups(1)
        feed.add(make_tick_messages(400))
        await_rollups(2)
    finally:
        job.stop()
    assert not warehouse.spark.streams.active
    assert collect_sorted(warehouse.rollups.read(), "timestamp") == [
        (timestamp_at(59),),
        (timestamp_at(239),),
    ]


def test_partial_updates_merge_per_cell_in_any_order(spark, warehouse):
    updates = [
        make_message(
            5, 9, '{"Name":"z","UUID":"x","a":"same time and id, lesser payload"}'
        ),
        make_message(5, 9, '{"UUID":"x","Name":"newest","UserUUID":null}'),
        make_message(
            9, 0, '{"Name":"oldest","UUID":"x","UserUUID":"kept","a":"replaced"}'
        ),
    ]
    for batch_id, update in enumerate(updates):
        backfill(
            make_df(spark, "messages", [update]),
            warehouse,
            Batch("b", batch_id),
            replay_options_for("cells"),
        )
        warehouse.cells.compact()
    assert dict(
        collect_sorted(cell_versions(warehouse.cells.read()), "qualifier", "value")
    ) == {
        "Name": "newest",
        "UUID": "x",
        "UserUUID": "kept",
        "a": "same time and id, lesser payload",
    }


def test_row_lookup_prunes_other_buckets_in_every_batch(spark, warehouse):
    for batch_id in range(2):
        rows = [
            make_message(
                key, -batch_id, make_event_payload(f"load {batch_id}", f"e{key}")
            )
            for key in range(50)
        ]
        backfill(
            make_df(spark, "messages", rows),
            warehouse,
            Batch("b", batch_id),
            replay_options_for("cells"),
        )
    [(bucket,)] = collect_sorted(
        spark.range(1).select(warehouse.cells.bucket_of(lit("e7")))
    )
    files = list(Path(warehouse.path("cells")).rglob("*.parquet"))
    other_bucket_files = [
        file for file in files if file.parent.name != f"_bucket={bucket}"
    ]
    assert len(files) - len(other_bucket_files) == 2 < len(other_bucket_files)
    for file in other_bucket_files:
        file.write_text("spoilt for the test: reading this file would fail")

    expected_cells = [
        ("e7", "Name", "load 0"),
        ("e7", "UUID", "e7"),
        ("e7", "UserUUID", "u"),
    ]
    keys_df = make_df(spark, "row_key string", [("e7",), ("e7",), (None,)])
    for result_df in (warehouse.cells.row("e7"), warehouse.cells.rows(keys_df)):
        assert (
            collect_sorted(result_df, "row_key", "qualifier", "value") == expected_cells
        )


def test_payload_breaks_ties_and_is_not_read_after_compaction(spark, warehouse, capsys):
    tied_messages = [
        make_message(1, 0, '{"A":1,"Name":"z","UUID":"x"}'),
        make_message(1, 0, make_event_payload("wins", "x")),
    ]
    backfill(
        make_df(spark, "messages", tied_messages),
        warehouse,
        Batch("b"),
        replay_options_for("cells"),
    )
    cells_before = collect_sorted(warehouse.cells.row("x"), "qualifier", "value")
    warehouse.cells.compact()
    compacted_df = warehouse.cells.row("x")
    compacted_df.explain("formatted")
    assert "payload" not in re.findall(r"(\w+)[#:]", capsys.readouterr().out)
    assert ("Name", "wins") in cells_before and collect_sorted(
        compacted_df, "qualifier", "value"
    ) == cells_before


def test_wide_record_is_stored_as_single_row(spark, warehouse):
    wide_payload = make_event_payload(
        "wide", **{f"field {i}": i for i in range(30_000)}
    )
    backfill(
        make_df(spark, "messages", [make_message(1, 0, wide_payload)]),
        warehouse,
        Batch("b"),
        replay_options_for("cells"),
    )
    assert warehouse.cells.read().count() == 1
    assert len(collect_sorted(warehouse.cells.current())) == 30_003


def test_backfill_is_idempotent_and_dead_letters_rejected_rollups(spark, warehouse):
    Table(
        spark,
        warehouse.path("rollups"),
        table_schema(declare_fields({"event": "STRING"})),
    )
    messages_df = make_df(
        spark,
        "messages",
        [
            make_message(1, 0, make_event_payload("a", Timestamp=0)),
            make_message(2, 0, ""),
        ],
    )
    for _ in range(2):
        backfill(
            messages_df,
            warehouse,
            Batch("once"),
            replace(REPLAY_OPTIONS, window_clock=producer_clock),
        )
    assert (warehouse.raw.read().count(), warehouse.rollups.read().count()) == (1, 0)
    assert collect_sorted(warehouse.dead_letters.read(), "stage", "data") == [
        ("decode", '{"json":""}'),
        ("rollup", '{"event":"a","timestamp":59,"total":1}'),
    ]


def test_keys_column_family_and_window_are_configurable(warehouse, feed):
    options = LoadOptions(
        event_key="kind",
        row_key_field="id",
        family="f",
        window_seconds=3600,
        delay_seconds=0,
    )
    feed.add(
        [make_message(1, second, '{"kind":"a","ID":"x"}') for second in (0, 3599, 3600)]
    )
    Ingestion(warehouse, options).wait()
    assert collect_sorted(warehouse.rollups.read()) == [("a", 2, timestamp_at(3599))]
    assert collect_sorted(warehouse.cells.current(), *CELL_KEY) == [
        ("x", "f", "ID"),
        ("x", "f", "kind"),
    ]
    assert [warehouse.cells.row(key).count() for key in ("x", "X")] == [2, 0]
