"""Tests that published and exported events match the wire format and can be ingested."""

import json
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from eventweir import Batch, Ingestion, open_transport, schemas
from eventweir.plans.files import export_event_files
from eventweir.plans.records import publish_events
from eventweir.plans.replay import replay_options_for
from eventweir.sinks.publish import export_files, publish_messages
from eventweir.transport import ParquetBroker
from tests.compare import sort_rows, collect_sorted
from tests.plain_rules import EPOCH
from tests.tables import (
    timestamp_at,
    make_event_payload,
    remove_last_commit,
    make_df,
    make_message,
    make_notification,
)


def read_outbox_events(data_dir):
    return pq.read_table(f"{data_dir}/outbox_events.parquet").to_pylist()


def serialize_event(row):
    event_time = row["event_time"]
    metadata = row["event_metadata"]
    fields = {
        "Name": row["event_name"],
        "UUID": row["event_uuid"],
        "UserUUID": row["user_uuid"],
        "Timestamp": (
            None if event_time is None else (event_time - EPOCH) // timedelta(seconds=1)
        ),
        "Metadata": None if metadata is None else dict(sorted(metadata)),
    }
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def test_publishes_one_message_per_event_with_unique_id(spark, data_dir):
    messages = publish_events(spark, data_dir).toArrow()
    expected = sort_rows(
        (row["event_uuid"], serialize_event(row))
        for row in read_outbox_events(data_dir)
    )
    assert collect_sorted(messages, "event_uuid", "payload") == expected
    assert len(messages["message_id"].drop_null().unique()) == messages.num_rows


def test_export_partitions_events_by_date(spark, data_dir):
    rows_by_folder = defaultdict(list)
    for row in read_outbox_events(data_dir):
        rows_by_folder[
            str(row["event_time"].date()) if row["event_time"] else "undated"
        ].append(row)
    report = export_event_files(spark, data_dir).toArrow()
    assert collect_sorted(
        report, "folder", "lines", "event_uuids", "text_bytes"
    ) == sorted(
        (
            folder,
            len(rows),
            len({row["event_uuid"] for row in rows}),
            sum(len(f"{serialize_event(row)}\n".encode()) for row in rows),
        )
        for folder, rows in rows_by_folder.items()
    )
    assert min(report["files"].to_pylist()) >= 1


def test_ingestion_reads_published_and_exported_events(spark, warehouse):
    events_df = make_df(
        spark, "outbox_events", [("e", "two\nlines", None, timestamp_at(1.9), None)]
    )
    for batch in (Batch("app", 0), Batch("app", 0), Batch("app", 1)):
        publish_messages(events_df, warehouse, batch)
        export_files(events_df, warehouse, "bulk", batch)
    for log in (warehouse.messages, warehouse.notices):
        assert (
            len(set(collect_sorted(log.read(), "message_id")))
            == log.read().count()
            == 2
        )
    assert Path(warehouse.bucket_root, "bulk/app-1/2025-03-03").is_dir()

    Ingestion(warehouse, replay_options_for("raw")).wait()
    assert (
        collect_sorted(warehouse.raw.read())
        == [(None, "two\nlines", "e", None, timestamp_at(1))] * 4
    )


def test_publisher_reads_only_previous_batch(spark, warehouse):
    events_df = make_df(spark, "outbox_events", [("e", "a")] * 2)
    message_ids = []
    for batch_id in range(3):
        if batch_id == 2:
            for file in Path(warehouse.path("messages")).rglob("_batch=0/*.parquet"):
                file.write_text("spoilt for the test: reading this file would fail")
        publish_messages(events_df, warehouse, Batch("app", batch_id))
        message_ids += collect_sorted(
            warehouse.messages.read_batch(Batch("app", batch_id)), "message_id"
        )
    assert len(message_ids) == 6 and message_ids == sorted(set(message_ids))


def test_broker_offsets_are_contiguous_and_batch_replay_is_idempotent(
    spark, warehouse, tmp_path
):
    broker = ParquetBroker(spark, str(tmp_path / "broker"), 2)
    options = replay_options_for("raw", "progress")
    rows = [
        make_message(-1, 0.0019, make_event_payload("a")),
        make_message(1, 0, None),
        make_message(2, 0, "é"),
    ]
    broker.send_notices(
        make_df(spark, "file_notices", [make_notification(0, 5, "in/a", "DELETE")]),
        Batch("n"),
    )
    for batch_id in range(2):
        for _ in range(2):
            broker.send_messages(
                make_df(spark, "messages", rows), Batch("app", batch_id)
            )
        Ingestion(warehouse, options, transport=broker).wait()
        remove_last_commit(warehouse.checkpoint("records"))

    offsets = collect_sorted(broker.topic("live").read(), "partition", "offset")
    assert offsets == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (1, 3)]
    assert warehouse.raw.read().count() == 2
    assert collect_sorted(warehouse.progress.current().fillna(0)) == [
        ("live", 0, 2, timestamp_at(0), 2, 4, 0),
        ("live", 1, 4, timestamp_at(0.001), 4, 2 * len(make_event_payload("a")), 2),
        ("notices", 0, 1, timestamp_at(5), 0, 0, 0),
    ]


def test_notifications_round_trip_through_kafka_connector(spark, warehouse):
    broker = open_transport(warehouse, "kafka://broker.example.test:9092")
    sent_df = make_df(spark, "file_notices", [make_notification(0, 0, "in/é")])
    captured = {}

    def fake_save(writer, **options):
        captured.update(options, records=writer._df)

    with mock.patch.object(DataFrameWriter, "save", fake_save):
        broker.send_notices(sent_df, Batch("app"))
    assert captured["kafka.bootstrap.servers"] == "broker.example.test:9092"
    [(value, headers)] = collect_sorted(captured["records"], "value", "headers")
    records_df = make_df(
        spark, schemas.BROKER_RECORDS, [(0, 0, timestamp_at(0), value, headers)]
    )
    with mock.patch.object(
        type(spark.readStream), "load", return_value=records_df
    ) as mock_load:
        _, notifications_df = broker.streams(1 << 20)
    assert mock_load.call_args.kwargs["subscribe"] == captured["topic"] == "notices"
    assert notifications_df.collect() == sent_df.collect()
