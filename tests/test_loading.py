"""Tests for the table output and idempotency of the batch jobs."""

from datetime import datetime, timezone

import pytest

from eventweir import Batch, backfill
from eventweir.loading import evolution
from eventweir.loading.declared import load_tables, read_declared_schemas
from eventweir.loading.maintenance import compact_raw, purge_unknown_users
from eventweir.loading.merges import (
    merge_late_files,
    insert_new_events,
    update_accounts,
)
from eventweir.loading.recovery import recover_dead_letters, restore_cells
from eventweir.operators.cells import (
    cell_versions,
    aggregate_by_row_key,
    imported_updates,
    latest_versions,
)
from eventweir.plans.replay import replay_options_for
from eventweir.schemas import DAY
from eventweir.sinks.table import INITIAL_BATCH
from tests.compare import sort_rows, collect_sorted
from tests.tables import (
    timestamp_at,
    make_event_payload,
    make_df,
    make_message,
    wrap_payload,
)

# An initial load, a retry of that batch, and the same input under a different batch ID.
REPLAYED_BATCHES = (Batch("load"), Batch("load"), Batch("other"))


def messages(spark, *payloads):
    rows = [make_message(i, i, payload) for i, payload in enumerate(payloads)]
    return make_df(spark, "messages", rows)


def append_raw_rows(warehouse, *rows):
    warehouse.raw.append(make_df(warehouse.spark, "raw_history", rows), INITIAL_BATCH)


def test_inserts_new_events_once_and_quarantines_invalid_records(spark, warehouse):
    append_raw_rows(warehouse, ("old", "kept"), ("old", "kept"))
    incoming_df = messages(
        spark,
        make_event_payload("ignored", "old"),
        make_event_payload("first", "new"),
        make_event_payload("second", "new"),
        make_event_payload("a", ""),
        make_event_payload("a", "refused", Extra=1),
        "made-up prose",
    )
    for batch in REPLAYED_BATCHES:
        insert_new_events(incoming_df, warehouse, batch)
        assert collect_sorted(warehouse.raw.read(), "event_name") == [
            ("first",),
            ("kept",),
            ("kept",),
        ]
    assert collect_sorted(
        warehouse.dead_letters.read_batch(REPLAYED_BATCHES[0]), "stage", "reason"
    ) == [
        ("decode", "malformed_json"),
        ("merge", "missing_uuid"),
        ("raw", "unknown_field"),
    ]


def test_late_file_is_counted_once(spark, warehouse):
    line = make_event_payload("a", Timestamp=timestamp_at(5).timestamp()) + "\n"
    files = [("in/first", timestamp_at(900), line * 2)]
    for batch in REPLAYED_BATCHES:
        merge_late_files(make_df(spark, "bucket_files", files), warehouse, batch)
    assert collect_sorted(warehouse.rollups.current()) == [("a", timestamp_at(59), 2)]
    files.append(("in/second", timestamp_at(900), line))
    merge_late_files(make_df(spark, "bucket_files", files), warehouse, Batch("next"))
    assert collect_sorted(warehouse.rollups.current()) == [("a", timestamp_at(59), 3)]


def test_account_update_deduplicates_likes_and_preserves_other_columns(
    spark, warehouse
):
    account = ("u", "name", timestamp_at(-9), timestamp_at(99), None, 2, "fr", 10)
    warehouse.accounts.upsert(make_df(spark, "app_users", [account]), INITIAL_BATCH)
    likes = [
        make_event_payload("track_like", like_id)
        for like_id in ("l1", "l1", "l2", "", 3)
    ]
    for batch in REPLAYED_BATCHES:
        update_accounts(
            messages(spark, make_event_payload("sign_in"), *likes), warehouse, batch
        )
    expected_account = (
        "u",
        "name",
        timestamp_at(-9),
        timestamp_at(99),
        timestamp_at(5),
        2,
        "fr",
        12,
    )
    assert collect_sorted(warehouse.accounts.current()) == [expected_account]


def test_next_load_recovers_from_crash_after_journal_write(
    spark, warehouse, monkeypatch
):
    def fail_upsert(df, batch):
        raise RuntimeError

    like_df = messages(spark, make_event_payload("track_like"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse.accounts, "upsert", fail_upsert)
        update_accounts(like_df, warehouse, Batch("first"))
    update_accounts(like_df, warehouse, Batch("second"))
    assert collect_sorted(warehouse.accounts.current(), "likes") == [(1,)]


def test_compaction_keeps_near_duplicates_and_undated_rows_and_allows_appends(
    spark, warehouse
):
    distinct_rows = [
        ("e", "a", None, timestamp_at(0), None),
        ("e", "A", None, timestamp_at(0), None),
        (None,) * 5,
    ]
    append_raw_rows(warehouse, *distinct_rows * 2)
    columns = make_df(spark, "raw_history", []).columns
    for _ in range(2):
        compact_raw(warehouse)
        assert collect_sorted(warehouse.raw.read(), *columns) == sort_rows(
            distinct_rows
        )
    backfill(
        messages(spark, make_event_payload("a", Timestamp=0)),
        warehouse,
        Batch("later"),
        replay_options_for("raw"),
    )
    days = [str(day) for (day,) in collect_sorted(warehouse.raw.read(DAY), DAY)]
    assert days == ["None", "1970-01-01", "2025-03-03", "2025-03-03"]


def test_purge_removes_entire_rows_of_deleted_users_only(spark, warehouse):
    users = ["Gone", "gone", "KNOWN", "known ", "", None]
    append_raw_rows(warehouse, *((f"e{i}", "a", user) for i, user in enumerate(users)))
    cells = [
        ("lost", "events", "UserUUID", "known", timestamp_at(0)),
        ("lost", "events", "UserUUID", "GONE", timestamp_at(1)),
        ("lost", "audit", "Note", "x", timestamp_at(0)),
        ("moved", "events", "UserUUID", "gone", timestamp_at(0)),
        ("moved", "events", "UserUUID", "known", timestamp_at(1)),
        ("other family", "audit", "UserUUID", "gone", timestamp_at(0)),
    ]
    warehouse.cells.upsert(
        imported_updates(make_df(spark, "cell_history", cells)), INITIAL_BATCH
    )
    accounts_df = make_df(spark, "app_users", [("Known",)])

    report_df = purge_unknown_users(warehouse, accounts_df)
    assert collect_sorted(report_df) == [("gone", 2, 1, 3), ("known ", 1, 0, 0)]
    assert collect_sorted(purge_unknown_users(warehouse, accounts_df)) == []
    assert collect_sorted(warehouse.raw.read(), "user_uuid") == [
        (None,),
        ("",),
        ("KNOWN",),
    ]
    remaining_keys = collect_sorted(cell_versions(warehouse.cells.read()), "row_key")
    assert remaining_keys == [("moved",), ("moved",), ("other family",)]


def test_schema_evolution_adds_new_fields_and_rejects_case_variants(spark, warehouse):
    append_raw_rows(warehouse, ("old", "stored"))
    incoming_df = messages(
        spark,
        make_event_payload(
            "nested", Build=7.0, Extra={"b": [1], "a": None}, day="Monday"
        ),
        make_event_payload("plain", Extra="text"),
        make_event_payload("misspelt", uuid="x"),
    )
    evolution.evolve_schema(incoming_df, warehouse.raw)
    assert collect_sorted(
        evolution.evolve_schema(incoming_df, warehouse.raw), "field_name"
    ) == [("uuid",)]
    backfill(incoming_df, warehouse, Batch("load"), replay_options_for("raw"))
    assert collect_sorted(
        warehouse.raw.read(), "event_name", "Build", "Extra", "day_"
    ) == [
        ("nested", 7, '{"a":null,"b":[1]}', "Monday"),
        ("plain", None, '"text"', None),
        ("stored", None, None, None),
    ]
    assert collect_sorted(warehouse.dead_letters.read(), "reason") == [
        ("unknown_field",)
    ]


def test_thousands_of_new_fields_are_reported_and_loaded(spark, warehouse):
    numeric_fields = {f"f{i:05}": i for i in range(9_998)}
    edge_case_fields = {"when.`": "0001-01-01T00:00:00.5", "x": 'a"b', "y": [1]}
    incoming_df = messages(
        spark,
        make_event_payload("wide", **numeric_fields, **edge_case_fields),
        make_event_payload("plain"),
    )
    assert (
        evolution.evolve_schema(incoming_df, warehouse.raw).where("added").count()
        == 10_001
    )
    type_mismatch_df = messages(spark, make_event_payload("refused", f09997="text"))
    backfill(
        incoming_df.union(type_mismatch_df).coalesce(1),
        warehouse,
        Batch("load"),
        replay_options_for("raw"),
    )
    stored_df = warehouse.raw.read().select(
        "event_name", "f00000", "f09997", "`when.```", "x", "y"
    )
    assert collect_sorted(stored_df) == [
        ("plain", None, None, None, None, None),
        (
            "wide",
            0,
            9997,
            datetime(1, 1, 1, 0, 0, 0, 500_000, timezone.utc),
            'a"b',
            "[1]",
        ),
    ]
    assert collect_sorted(warehouse.dead_letters.read(), "reason") == [
        ("type_mismatch",)
    ]


def test_restores_missing_cells_once_and_preserves_existing_cells(spark, warehouse):
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    rows = [
        ("e", "z", "undated", None),
        ("e", "a", None, timestamp_at(0.25)),
        ("e", "b", None, timestamp_at(0.25)),
    ]
    append_raw_rows(
        warehouse, *rows, ("old", "new name", "", before_1970), ("", "no key")
    )
    history_df = make_df(
        spark, "cell_history", [("old", "events", "Name", "stored", timestamp_at(-9))]
    )
    warehouse.cells.upsert(imported_updates(history_df), INITIAL_BATCH)
    for batch in REPLAYED_BATCHES:
        restore_cells(warehouse, batch)
    assert collect_sorted(
        warehouse.cells.current(), "row_key", "qualifier", "value", "versions"
    ) == [
        ("e", "Name", "b", 1),
        ("e", "Timestamp", "1740960000.25", 1),
        ("e", "UUID", "e", 1),
        ("e", "UserUUID", "undated", 1),
        ("old", "Name", "stored", 1),
        ("old", "Timestamp", "-0.5", 1),
        ("old", "UUID", "old", 1),
        ("old", "UserUUID", "", 1),
    ]


def test_restored_cells_are_grouped_into_one_update_per_timestamp(spark, warehouse):
    append_raw_rows(
        warehouse,
        ("e", "first", "u", timestamp_at(0), "tag"),
        ("e", "second", None, timestamp_at(1)),
    )
    restore_cells(warehouse, Batch("restore"))
    assert collect_sorted(warehouse.cells.read(), "written_at") == [
        (timestamp_at(0),),
        (timestamp_at(1),),
    ]
    assert collect_sorted(
        warehouse.cells.current(), "qualifier", "value", "written_at"
    ) == [
        ("Name", "second", timestamp_at(1)),
        ("Timestamp", "1740960001", timestamp_at(1)),
        ("UUID", "e", timestamp_at(1)),
        ("UserUUID", "u", timestamp_at(0)),
        ("event", "tag", timestamp_at(0)),
    ]


def test_hot_and_cold_keys_are_aggregated_consistently(spark):
    hot_key_rows = [
        ("hot", "events", "Name", str(second), timestamp_at(second))
        for second in range(12_000)
    ]
    history_df = make_df(
        spark,
        "cell_history",
        [*hot_key_rows, ("cold", "events", "Name", "a", timestamp_at(0))],
    )
    latest_df = aggregate_by_row_key(
        imported_updates(history_df),
        lambda df: latest_versions(cell_versions(df, "written_at")),
    )
    assert collect_sorted(latest_df, "value", "versions") == [
        ("11999", 12_000),
        ("a", 1),
    ]


def test_declared_table_is_created_then_appended_to(spark, warehouse):
    fields = [
        ("t", "Name", "STRING"),
        ("t", "At", "TIMESTAMP"),
        ("t", "Size", "INTEGER"),
    ]
    schemas = read_declared_schemas(make_df(spark, "sink_schemas", fields))
    messages_df = messages(
        spark,
        '{"Name":"a","At":"2025-03-03 00:00:01","Size":2.0}',
        make_event_payload("b"),
    )
    for batch in REPLAYED_BATCHES:
        table = load_tables(messages_df, schemas, warehouse, batch)["t"]
    assert (
        collect_sorted(table.read(), "Name", "At", "Size")
        == [("a", timestamp_at(1), 2)] * 2
    )
    assert (
        collect_sorted(warehouse.dead_letters.read(), "stage", "reason")
        == [("t", "unknown_field")] * 2
    )


def test_dead_letters_are_recovered_leniently_at_any_nesting_depth(spark, warehouse):
    payload = make_event_payload("saved", user=["no scalar"], Timestamp="soon", Extra=1)
    unrecoverable_payloads = [
        wrap_payload(None, 2),
        wrap_payload("made-up prose", 3),
        '{"json":"{}","more":1}',
    ]
    dead_letters = [
        (timestamp_at(0), data)
        for data in (payload, wrap_payload(payload, 14), *unrecoverable_payloads)
    ]
    dead_letters_df = make_df(spark, "dead_letter_history", dead_letters)
    for _ in range(2):
        outcomes_df = recover_dead_letters(dead_letters_df, warehouse, Batch("replay"))
    assert collect_sorted(outcomes_df, "outcome", "wrappers") == [
        ("recovered", 0),
        ("recovered", 14),
        ("still_dead", 0),
        ("still_dead", 1),
        ("still_dead", 3),
    ]
    assert (
        collect_sorted(warehouse.raw.read()) == [(None, "saved", "e", None, None)] * 2
    )
    assert collect_sorted(warehouse.dead_letters.read(), "data") == sort_rows(
        zip(unrecoverable_payloads)
    )
