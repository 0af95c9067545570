"""Tests that batch writes are idempotent and tables stay readable after failed writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from eventweir.filesystem import Location
from eventweir.operators.merging import add_up
from eventweir.schemas import DAY, WRITER, declare_fields, declared_fields, table_schema
from eventweir.sinks.retry import is_transient, with_retries
from eventweir.sinks.table import Batch, KeyedTable, Table
from eventweir.streaming.batches import read_matching_ranges
from tests.compare import collect_sorted
from tests.tables import timestamp_at, make_df

COUNTS_SCHEMA = "key string, total bigint"


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table+%20"), COUNTS_SCHEMA)


def failing(rows):
    return rows.where(assert_true(col("total") < 0).isNull())


def test_new_table_is_empty_and_keeps_schema_when_reopened(spark, table):
    reopened = Table(spark, table.location.path, "other int")
    assert reopened.schema == StructType.fromDDL(COUNTS_SCHEMA)
    assert collect_sorted(reopened.read(WRITER)) == []


def test_concurrent_table_creation_preserves_all_rows(spark, tmp_path, counts):
    df = counts(("k", 1))

    def open_and_append(thread_index):
        Table(spark, str(tmp_path), COUNTS_SCHEMA).append(
            df, Batch(f"thread-{thread_index}")
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(open_and_append, range(6)))
    assert Table(spark, str(tmp_path), COUNTS_SCHEMA).read().count() == 6


def test_append_is_idempotent_per_batch(table, counts):
    for batch in (Batch("a", 0), Batch("a", 0), Batch("a", 1), Batch("007", 0)):
        table.append(counts(("k", batch.number)), batch)
    assert collect_sorted(table.read(WRITER)) == [
        ("k", 0, "007"),
        ("k", 0, "a"),
        ("k", 1, "a"),
    ]
    assert collect_sorted(table.read_batch(Batch("a", 1))) == [("k", 1)]


def test_failed_write_commits_no_rows_and_can_be_retried(table, counts):
    with pytest.raises(PySparkException) as exc_info:
        table.append(failing(counts(("good", -1), ("bad", 1))), Batch("a"))
    assert not is_transient(exc_info.value)
    assert collect_sorted(table.read()) == []
    table.append(counts(("good", -1)), Batch("a"))
    assert collect_sorted(table.read()) == [("good", -1)]


def test_timeout_after_commit_does_not_duplicate_rows(table, counts, monkeypatch):
    original_move_to = Location.move_to

    def move_and_time_out(source, target):
        original_move_to(source, target)
        raise TimeoutError

    monkeypatch.setattr(Location, "move_to", move_and_time_out)
    table.append(counts(("k", 1)), Batch("a"))
    assert collect_sorted(table.read()) == [("k", 1)]


@pytest.mark.parametrize(
    ("error", "attempts"),
    [(ConnectionResetError, 3), (PermissionError, 1), (ValueError, 1)],
)
def test_retries_only_transient_errors_up_to_limit(error, attempts):
    calls = []

    def failing_write():
        calls.append(error)
        raise error

    with pytest.raises(error):
        with_retries(failing_write, pauses=[0, 0])
    assert len(calls) == attempts


def test_append_stays_idempotent_after_rewrite(table, counts):
    for batch_id in (9, 10):
        table.append(counts(("k", 1)), Batch("a", batch_id))
    table.rewrite(lambda rows: rows.distinct())
    table.rewrite(lambda rows: rows)
    table.append(counts(("again", 1)), Batch("a", 10))
    for batch_id in (3, 11):
        table.append(counts(("new", batch_id)), Batch("a", batch_id))
    assert collect_sorted(table.read()) == [("k", 1), ("new", 3), ("new", 11)]
    assert [Path(folder).is_dir() for folder in table.retired_folders()] == [True, True]


def test_failed_rewrite_preserves_existing_rows(table, counts):
    table.append(counts(("k", 1)), Batch("a"))
    with pytest.raises(PySparkException):
        table.rewrite(failing)
    assert collect_sorted(table.read()) == [("k", 1)]


def test_rewrite_aborts_on_concurrent_append(table, counts):
    def append_during_rewrite(rows):
        table.append(counts(("meanwhile", 1)), Batch("b"))
        return rows

    with pytest.raises(RuntimeError, match="changed"):
        table.rewrite(append_during_rewrite)
    assert collect_sorted(table.read()) == [("meanwhile", 1)]


def test_day_filter_prunes_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "time timestamp", day_of="time")
    table.append(
        make_df(
            spark, "time timestamp", [(timestamp_at(-1),), (timestamp_at(0),), (None,)]
        ),
        Batch("a"),
    )
    assert collect_sorted(table.read(DAY), DAY) == [
        (None,),
        (date(2025, 3, 2),),
        (date(2025, 3, 3),),
    ]

    for pruned_file in tmp_path.rglob("day=2025-03-02/*.parquet"):
        pruned_file.write_text("spoilt for the test: reading this file would fail")
    single_day_df = table.read(DAY).where(col(DAY) == date(2025, 3, 3))
    assert collect_sorted(single_day_df, "time") == [(timestamp_at(0),)]


def test_range_lookup_prunes_partitions_between_requested_days(spark, tmp_path):
    def make_days_df(*day_offsets):
        return make_df(
            spark,
            "time timestamp",
            [(timestamp_at(86_400 * day + 100),) for day in day_offsets],
        )

    table = Table(spark, str(tmp_path), "time timestamp", day_of="time")
    table.append(make_days_df(0, 1, 2, 3), Batch("a"))
    for pruned_file in tmp_path.rglob("day=2025-03-0[45]/*.parquet"):
        pruned_file.write_text("spoilt for the test: reading this file would fail")
    assert collect_sorted(
        read_matching_ranges(table, make_days_df(0, 3), "time", margin=60)
    ) == collect_sorted(make_days_df(0, 3))


def test_schema_widening_preserves_rows_and_rejects_dropped_columns(
    spark, table, counts
):
    table.append(counts(("old", 1)), Batch("a"))
    widened_schema = f"{COUNTS_SCHEMA}, note string"
    table.widen(StructType.fromDDL(widened_schema))
    table.append(make_df(spark, widened_schema, [("new", 2, "hi")]), Batch("b"))
    assert collect_sorted(table.read()) == [("new", 2, "hi"), ("old", 1, None)]
    with pytest.raises(ValueError):
        table.widen(StructType.fromDDL(COUNTS_SCHEMA))


def test_invalid_or_conflicting_column_names_are_sanitized(spark, tmp_path):
    fields = declare_fields(
        {"Name": "STRING", "name": "INTEGER", "": "STRING", "_batch": "DATE"}
    )
    table = Table(spark, str(tmp_path), table_schema(fields))
    assert table.read().columns == ["Name", "name_", "_", "_batch_"]
    assert declared_fields(table.schema) == fields


def test_keyed_table_auto_compaction_preserves_totals(spark, tmp_path, counts):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        partial(add_up, keys=["key"]),
        compact_after=2,
    )
    for batch_id in (0, 1, 2, 2):
        table.upsert(counts(("k", 1)), Batch("a", batch_id))
    assert collect_sorted(table.current()) == collect_sorted(table.read()) == [("k", 3)]


def test_batch_rejects_path_traversal_in_writer_name():
    with pytest.raises(ValueError):
        Batch("../elsewhere")
