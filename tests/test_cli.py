"""Test the CLI and the scratch directory used for intermediate job results."""

from pathlib import Path
from unittest import mock

import pytest

from eventweir import Warehouse, plans
from eventweir.cli import main
from eventweir.session import scratch_path, shared_folder
from tests.compare import collect_sorted
from tests.tables import (
    AppendOnlyLog,
    timestamp_at,
    make_event_payload,
    make_df,
    make_message,
    make_notification,
)


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(plans.jobs()) and all(descriptions.values())


def test_run_command_writes_job_output(spark, awkward, awkward_dir, tmp_path):
    main(["run", "decode_messages", awkward_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(awkward["messages"])


def test_ingest_drain_compact_and_backfill_end_to_end(
    spark, warehouse, tmp_path, capsys
):
    payload = make_event_payload("a", Timestamp=timestamp_at(-1).timestamp())
    AppendOnlyLog(spark, warehouse.path("messages")).add(
        [make_message(1, 0, payload)] * 2
    )
    AppendOnlyLog(spark, warehouse.path("notices"), "file_notices").add(
        [make_notification(1, 0, "in/gone")]
    )

    main(["ingest", warehouse.root, "--skip-unusable-notices"])
    main(["drain", warehouse.root])
    main(["compact", warehouse.root])
    assert collect_sorted(warehouse.rollups.read()) == [("a", 2, timestamp_at(59))]
    assert (
        warehouse.raw.read().count() == warehouse.unusable_notices.read().count() == 1
    )
    assert [Path(line).is_dir() for line in capsys.readouterr().out.splitlines()] == [
        True,
        True,
    ]

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    main(
        [
            "backfill",
            rebuilt.root,
            "--source",
            warehouse.root,
            "--skip-unusable-notices",
        ]
    )
    assert collect_sorted(rebuilt.rollups.read()) == [("a", 2, timestamp_at(-1))]


def test_backfill_loads_each_source_once_and_reports_skipped_rerun(
    spark, warehouse, tmp_path, capsys
):
    for name in ("a", "b"):
        AppendOnlyLog(spark, tmp_path / name / "messages").add(
            [make_message(1, 0, make_event_payload(name))]
        )
    for name in ("a", "b", "a"):
        main(["backfill", warehouse.root, "--source", str(tmp_path / name)])
    assert collect_sorted(warehouse.raw.read(), "event_name") == [("a",), ("b",)]
    assert (
        capsys.readouterr().out
        == f"skipped: {tmp_path}/a was already loaded as batch 0\n"
    )


def test_publish_ingest_and_lookup_via_broker(spark, warehouse, tmp_path, capsys):
    outbox_path = str(tmp_path / "outbox")
    broker_args = ["--broker", str(tmp_path / "broker")]
    make_df(spark, "outbox_events", [("e", "a")]).write.parquet(outbox_path)
    main(["publish", warehouse.root, "--source", outbox_path, *broker_args])
    main(["ingest", warehouse.root, *broker_args])
    main(["lookup", warehouse.root, "e"])
    assert capsys.readouterr().out == "events:Name\ta\nevents:UUID\te\n"
    assert collect_sorted(warehouse.progress.current(), "topic", "next_offset") == [
        ("live", 1)
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
