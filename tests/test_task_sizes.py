"""Tests that task count, not task size, grows with the input, regardless of input layout."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, sha2, spark_partition_id, when

from eventweir import Batch, Ingestion, backfill
from eventweir.loading import declared, parts, records
from eventweir.operators.cells import aggregate_by_row_key, imported_updates
from eventweir.plans import ingestion
from eventweir.plans.records import load_declared_tables
from eventweir.plans.replay import replay_options_for
from eventweir.session import cached, parallelism, stored
from eventweir.transport import ParquetBroker
from tests.compare import collect_sorted
from tests.tables import (
    AppendOnlyLog,
    timestamp_at,
    make_event_payload,
    make_df,
    make_message,
    write_dataset,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASK_CELL_BYTES_TARGET = "eventweir.operators.cells.TASK_CELL_BYTES"
TICK_MESSAGES = [
    make_message(i, i, make_event_payload("tick", f"e{i}")) for i in range(600)
]


@pytest.fixture
def shares(monkeypatch):
    """Record cached row counts per partition, with tasks sized for about 250 tick payloads."""
    row_counts = []

    @contextmanager
    def cached_spy(df):
        with cached(df):
            partition_ids_df = df.select(spark_partition_id().alias("task"))
            row_counts.extend(
                count for _, count in partition_ids_df.groupBy("task").count().collect()
            )
            yield df

    monkeypatch.setattr(parts, "TASK_TEXT_BYTES", 20_000, raising=False)
    for module in (records, declared):
        monkeypatch.setattr(module, "cached", cached_spy)
    return row_counts


def count_rows_per_partition(df):
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    return [count for _, count in partition_ids_df.groupBy("task").count().collect()]


@pytest.fixture
def merged(monkeypatch):
    """Record merged cell counts per partition, with tasks sized for about 40 values of 1,000 bytes."""
    cell_counts = []

    def stored_spy(df, label):
        if label == "cells":
            cell_counts.extend(count_rows_per_partition(df))
        return stored(df, label)

    monkeypatch.setattr(TASK_CELL_BYTES_TARGET, 44_000, raising=False)
    monkeypatch.setattr("eventweir.sinks.warehouse.stored", stored_spy)
    return cell_counts


@pytest.fixture
def long_cells(spark):
    """Return 200 cell history rows per core, each with a synthetic 1,000-byte value."""
    keys = range(200 * parallelism(spark))
    return [(f"e{key}", "events", "Name", "x" * 1000, timestamp_at(0)) for key in keys]


@pytest.fixture
def many_files(spark, tmp_path):
    """Return a log with six single-message files per core."""
    feed = AppendOnlyLog(spark, tmp_path / "feed")
    for i in range(6 * parallelism(spark)):
        feed.add([make_message(i, i, make_event_payload("tick"))])
    return feed


def test_stream_repartitions_large_row_group(spark, tmp_path, shares):
    summary_df = ingestion.ingest_events_stream(
        spark, write_dataset(tmp_path, {"messages": TICK_MESSAGES})
    )
    assert ("raw", "tick", 600, None) in collect_sorted(summary_df)
    assert sum(shares) == 600 and max(shares) <= 250


def test_backlog_is_read_in_small_splits(spark, warehouse, many_files, shares):
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    Ingestion(warehouse, replay_options_for("raw"), many_files.stream()).wait()
    assert sum(shares) == 6 * parallelism(spark) and max(shares) <= 2
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


def test_backfill_repartitions_large_row_group(spark, tmp_path, shares):
    rollups_df = ingestion.ingest_events_backfill(
        spark, write_dataset(tmp_path, {"messages": TICK_MESSAGES})
    )
    assert collect_sorted(rollups_df, "total") == [(60,)] * 10
    assert sum(shares) == 600 and max(shares) <= 250


def test_backfill_reads_small_splits(spark, warehouse, many_files, shares):
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    backfill(
        spark.read.parquet(str(many_files.folder)),
        warehouse,
        Batch("load"),
        replay_options_for("raw"),
    )
    assert sum(shares) == 6 * parallelism(spark) and max(shares) <= 2
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


def test_declared_tables_are_loaded_in_small_partitions(spark, tmp_path, shares):
    fields = [("wide", name, "STRING") for name in ("Name", "UUID", "UserUUID")]
    tables = {
        "messages": TICK_MESSAGES,
        "sink_schemas": [*fields, ("narrow", "Name", "STRING")],
    }
    outcomes_df = load_declared_tables(spark, write_dataset(tmp_path, tables))
    assert collect_sorted(outcomes_df) == [
        ("narrow", "unknown_field", 600),
        ("wide", "stored", 600),
    ]
    assert max(shares) <= 250


def test_broker_writes_small_row_groups_for_parallel_reads(spark, tmp_path):
    value = sha2(col("id").cast("string"), 512).cast("binary").alias("value")
    records_df = spark.range(100_000, numPartitions=1).select(value)
    ParquetBroker(spark, str(tmp_path)).topic("live").append(records_df, Batch("sent"))
    [metadata] = (pq.read_metadata(path) for path in tmp_path.rglob("*.parquet"))
    row_group_sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 100_000 and max(row_group_sizes) < 8 << 20


def test_repartitioning_keeps_duplicate_and_null_payloads_as_dead_letters(
    spark, tmp_path, shares
):
    # Synthetic invalid payloads, each redelivered many times.
    invalid_messages = [
        make_message(1, 1, None),
        make_message(2, 2, "not json " * 10),
    ] * 300
    dead_letters_df = ingestion.ingest_dead_letters(
        spark, write_dataset(tmp_path, {"messages": invalid_messages})
    )
    assert collect_sorted(dead_letters_df.groupBy("payload").count()) == [
        (None, 300),
        ("not json " * 10, 300),
    ]
    assert max(shares) <= 250


def test_repartitioning_single_cell_updates_keeps_latest_value(spark, tmp_path, shares):
    updates = [make_message(i, i, make_event_payload(f"name{i}")) for i in range(600)]
    cells_df = ingestion.ingest_event_cells(
        spark, write_dataset(tmp_path, {"messages": updates})
    )
    assert collect_sorted(cells_df, "value") == [("e",), ("name599",), ("u",)]
    assert max(shares) <= 250


def test_cell_merge_task_count_scales_with_input(spark, tmp_path, long_cells, merged):
    tied_messages = [
        make_message(1, 0, make_event_payload(name, "e0", None))
        for name in ("a", "b", "a")
    ]
    tables = {"messages": tied_messages, "cell_history": long_cells}
    cells_df = ingestion.ingest_event_cells(spark, write_dataset(tmp_path, tables))
    expected = {key: value for key, _, _, value, _ in long_cells} | {"e0": "b"}
    assert collect_sorted(cells_df, "row_key", "value") == sorted(
        [*expected.items(), ("e0", "e0")]
    )
    assert sum(merged) == len(long_cells) + 1 and max(merged) <= 80


def test_cell_lookup_task_count_scales_with_input(spark, warehouse, long_cells, merged):
    history_df = make_df(spark, "cell_history", long_cells)
    warehouse.cells.upsert(imported_updates(history_df), Batch("history"))
    result_df = warehouse.cells.rows(history_df)
    assert collect_sorted(result_df, "row_key", "value") == collect_sorted(
        history_df, "row_key", "cell_value"
    )
    assert sum(merged) == len(long_cells) and max(merged) <= 80


def test_oversized_row_key_is_not_shuffled_to_one_partition(spark, monkeypatch):
    # A key with 20% of the updates is not hot relative to one core, but overloads one small task.
    monkeypatch.setattr("eventweir.operators.skew.parallelism", lambda spark: 1)
    monkeypatch.setattr(TASK_CELL_BYTES_TARGET, 400_000, raising=False)
    updates_df = spark.range(60_000, numPartitions=12).select(
        when(col("id") % 5 == 0, -1)
        .otherwise(col("id"))
        .cast("string")
        .alias("row_key"),
        lit("events").alias("family"),
        create_map(lit("Name"), lit("tick")).alias("cells"),
    )
    row_counts = count_rows_per_partition(
        aggregate_by_row_key(updates_df, lambda df: df)
    )
    assert sum(row_counts) == 60_000 and max(row_counts) <= 6_000
