"""Tests for file notification, watched folder and Kafka sources. All file contents are synthetic."""

import bz2
import gzip
import io
import os
import re
import time
import zipfile
import zlib
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from eventweir import Ingestion, Warehouse, WatchedFolder
from eventweir.functions.text import split_lines
from eventweir.plans.replay import replay_options_for
from eventweir.sources import bucket_io, kafka
from eventweir.sources.buckets import (
    notices_to_uploads,
    split_files,
    match_files,
    read_announced_lines,
    read_lines,
    write_files,
)
from eventweir.sources.dataset import stream_table
from eventweir.streaming.files import FileCounts, FileLog
from tests.compare import collect_sorted
from tests.tables import (
    SECONDS_PER_DAY,
    AppendOnlyLog,
    timestamp_at,
    make_event_payload,
    make_df,
    make_notification,
)


def upload(warehouse, path, content, seconds=0):
    """Write a file atomically. Bytes are written as is; text is gzipped if the path ends in .gz."""
    target_path = Path(warehouse.bucket_root, path)
    temp_path = Path(warehouse.root, "unfinished")
    target_path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, str):
        content = (
            gzip.compress(content.encode())
            if path.endswith(".gz")
            else content.encode()
        )
    temp_path.write_bytes(content)
    os.utime(temp_path, (timestamp_at(seconds).timestamp(),) * 2)
    temp_path.rename(target_path)


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, member in zip("za", members):
            archive.writestr(name, member)
    return buffer.getvalue()


# Maps each file extension to its codec name and a function that compresses the given members.
COMPRESSION_CODECS = {
    "gz": ("gzip", lambda *members: b"".join(map(gzip.compress, members))),
    "bz2": ("bzip2", lambda *members: b"".join(map(bz2.compress, members))),
    "zst": (
        "zstd",
        lambda *members: b"".join(pa.compress(member, "zstd") for member in members),
    ),
    "deflate": ("deflate", lambda *members: zlib.compress(b"".join(members))),
    "ZIP": ("zip", zipped),
}


def read_notified_lines(warehouse, target):
    notifications_df = make_df(
        warehouse.spark, "file_notices", [make_notification(1, 0, target)]
    )
    return read_announced_lines(notifications_df, warehouse.bucket_root, strict=False)


def make_watched_folder(warehouse, **options):
    return WatchedFolder(
        warehouse.spark, warehouse.bucket_root, warehouse.path("seen"), **options
    )


def test_lines_end_only_at_lf_crlf_and_cr(spark):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n\r\nb\rc\n\r": ["a", "", "b", "c", ""],
        " a\u2028b\x0b\x85 \n": [" a\u2028b\x0b\x85 "],
    }
    text_df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(collect_sorted(text_df.select("text", split_lines("text")))) == cases


@settings(max_examples=500, derandomize=True)
@given(st.text("a\r\n", max_size=30), st.integers(1, 6), st.integers(1, 8))
def test_file_splits_contain_each_line_exactly_once(text, num_splits, block_bytes):
    data = text.encode()
    offsets = [
        len(data) * split_index // num_splits for split_index in range(num_splits + 1)
    ]
    with mock.patch.object(bucket_io, "BLOCK_BYTES", block_bytes):
        blocks = [
            block
            for start, end in zip(offsets, offsets[1:])
            for block in bucket_io.read_byte_range(io.BytesIO(data), start, end)
        ]
    assert [
        line for block in blocks for line in block.splitlines()
    ] == data.splitlines()


@pytest.mark.parametrize("path", ["in/large.jsonl", "in/large.jsonl.gz"])
def test_large_file_is_distributed_across_tasks(spark, warehouse, path):
    lines = [f"{i:099}" for i in range(40_000)]
    upload(warehouse, path, "\r\n".join(lines))
    uploads_df = notices_to_uploads(
        make_df(spark, "file_notices", [make_notification(1, 0, path)]),
        warehouse.bucket_root,
    )
    splits_df = split_files(match_files(uploads_df), piece_bytes=30_000)
    assert (splits_df.count() == 1) == path.endswith(".gz")
    lines_df = read_lines(splits_df, spread_above=30_000)
    result = lines_df.selectExpr("payload", "spark_partition_id() AS task").toArrow()
    assert sorted(result["payload"].to_pylist()) == lines
    assert len(result["task"].unique()) >= min(2, spark.sparkContext.defaultParallelism)


def test_compressed_file_is_opened_once(warehouse, monkeypatch):
    upload(warehouse, "in/large.gz", "line\n" * 1_000_000)
    fs, base_path = bucket_io.open_uri(warehouse.bucket_root)
    fs_spy = mock.Mock(wraps=fs)
    monkeypatch.setattr(bucket_io, "open_uri", lambda uri: (fs_spy, base_path))
    split = {
        "root": "",
        "file_path": "in/large.gz",
        "file_size": 1,
        "piece": 0,
        "pieces": 1,
    }
    result = pa.Table.from_batches(
        bucket_io.read_pieces([pa.RecordBatch.from_pylist([split])])
    )
    assert (
        len(result) > 1
        and b"".join(result["block"].to_pylist()) == b"line\n" * 1_000_000
    )
    assert len(fs_spy.mock_calls) == 1


def test_invalid_utf8_bytes_are_replaced(warehouse):
    upload(warehouse, "in/latin", b"caf\xe9\nok")
    assert collect_sorted(read_notified_lines(warehouse, "in/latin"), "payload") == [
        ("caf\ufffd",),
        ("ok",),
    ]


def test_each_codec_handles_valid_truncated_uncompressed_and_empty_files(warehouse):
    expected = []
    for extension, (codec, compress) in COMPRESSION_CODECS.items():
        # The member boundary falls inside a multibyte character.
        upload(
            warehouse,
            f"in/whole.{extension}",
            compress(b"one\r\nd\xc3", b"\xa9j\xc3\xa0"),
        )
        upload(
            warehouse,
            f"in/cut.{extension}",
            compress(b"a line that the cut destroys")[:-9],
        )
        upload(warehouse, f"in/plain.{extension}", b"x^ is plain text")
        upload(warehouse, f"in/empty.{extension}", compress(b""))
        expected += [
            (f"in/whole.{extension}", codec, "one", None),
            (f"in/whole.{extension}", codec, "déjà", None),
            (f"in/cut.{extension}", codec, None, "damaged"),
            (f"in/plain.{extension}", "none", "x^ is plain text", None),
        ]
    lines_df = read_notified_lines(warehouse, "in/*")
    assert collect_sorted(
        lines_df, "file_path", "compression", "payload", "problem"
    ) == sorted(expected)


def test_reads_directory_tables_and_paths_with_special_characters(spark, tmp_path):
    special_chars_dir = tmp_path / "a b+é%20"
    rows = [make_notification(message_id, 0, "in/a") for message_id in range(2)]
    make_df(spark, "file_notices", rows).write.parquet(
        f"{special_chars_dir}/file_notices.parquet"
    )
    warehouse = Warehouse(spark, f"{special_chars_dir}/warehouse")
    upload(warehouse, "in/a", make_event_payload("a"))
    notifications_df = stream_table(spark, str(special_chars_dir), "file_notices")
    assert FileLog(warehouse).catch_up(notifications_df).count() == 2
    counts_df = FileCounts(warehouse).catch_up(make_watched_folder(warehouse).stream())
    assert collect_sorted(counts_df, "file_path") == [("in/a",)]


def test_write_files_rejects_path_traversal(spark, warehouse):
    with pytest.raises(Exception, match="not a path below the root"):
        write_files(
            make_df(spark, "bucket_files", [("../out", timestamp_at(0), "x")]),
            warehouse.bucket_root,
        )


def test_invalid_notification_fails_in_strict_mode_and_is_recorded_otherwise(
    spark, warehouse, tmp_path
):
    upload(warehouse, "in/a", "line")
    incomplete = (3, timestamp_at(0), {"eventType": "OBJECT_FINALIZE"})
    feed = AppendOnlyLog(spark, tmp_path / "notices", "file_notices")
    with pytest.raises(
        StreamingQueryException, match=re.escape("notice 2 is unmatched: in/b*")
    ):
        FileLog(warehouse).catch_up(
            feed.add(
                [make_notification(1, 0, "in/a"), make_notification(2, 0, "in/b*")]
            )
        )

    lines_df = FileLog(warehouse, strict=False).catch_up(feed.add([incomplete]))
    assert collect_sorted(lines_df) == [(1, timestamp_at(0), "in/a", "line", "none")]
    recorded = collect_sorted(
        warehouse.unusable_notices.read(), "message_id", "target", "problem"
    )
    assert recorded == [(2, "in/b*", "unmatched"), (3, None, "incomplete")]


def test_restart_reads_only_new_notifications_and_picks_up_overwritten_file(
    spark, warehouse, tmp_path
):
    feed = AppendOnlyLog(spark, tmp_path / "notices", "file_notices")
    for i, text in enumerate(["old", "new"]):
        upload(warehouse, "in/a.gz", text)
        lines_df = FileLog(warehouse).catch_up(
            feed.add([make_notification(i, i, "in/a.gz")])
        )
    assert collect_sorted(lines_df, "publish_time", "payload") == [
        (timestamp_at(0), "old"),
        (timestamp_at(1), "new"),
    ]


def test_watcher_reads_each_file_once_regardless_of_name_or_age(spark, warehouse):
    def run_file_counts():
        return FileCounts(warehouse).catch_up(make_watched_folder(warehouse).stream())

    upload(warehouse, "in/new", make_event_payload("a") + "\nprose")
    upload(warehouse, "_in/hidden", make_event_payload("b"), 60)
    run_file_counts()
    upload(
        warehouse, "in/deep/ancient.gz", make_event_payload("c"), -400 * SECONDS_PER_DAY
    )
    upload(warehouse, "in/.hidden", make_event_payload("d"))
    upload(warehouse, "in/_x=1", make_event_payload("e"))
    assert collect_sorted(
        run_file_counts(), "event", "file_path", "total", "timestamp"
    ) == [
        ("a", "in/new", 1, timestamp_at(59)),
        ("b", "_in/hidden", 1, timestamp_at(119)),
        ("c", "in/deep/ancient.gz", 1, timestamp_at(59 - 400 * SECONDS_PER_DAY)),
        ("d", "in/.hidden", 1, timestamp_at(59)),
        ("e", "in/_x=1", 1, timestamp_at(59)),
    ]
    assert collect_sorted(warehouse.dead_letters.read(), "data") == [
        ('{"json":"prose"}',)
    ]


def test_ingestion_reads_completed_files_from_watched_folder(spark, warehouse):
    upload(warehouse, "in/done", make_event_payload("a"))
    upload(warehouse, "in/_unfinished", make_event_payload("b"))
    Ingestion(
        warehouse, inputs=make_watched_folder(warehouse, skip_unfinished=True)
    ).wait()
    assert collect_sorted(warehouse.raw.read(), "event_name") == [("a",)]


def test_running_watcher_reads_hidden_file_added_after_start(warehouse):
    job = Ingestion(
        warehouse,
        replay_options_for("raw"),
        make_watched_folder(warehouse),
        interval="200 milliseconds",
    )
    try:
        for expected_count, name in enumerate(
            ["first.json", "late.json", "_late.json"], 1
        ):
            upload(warehouse, name, make_event_payload(name))
            deadline = time.monotonic() + 60
            while warehouse.raw.read().count() < expected_count:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        job.stop()
    assert warehouse.raw.read().count() == 3 and not warehouse.spark.streams.active


def test_converts_kafka_records_to_messages_and_notifications(spark):
    schema = (
        "value binary, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>"
    )
    headers = [("objectId", b"old"), ("bucketId", None), ("objectId", b"new")]
    records_df = make_df(
        spark,
        schema,
        [
            (b"\xff{}", 0, 7, timestamp_at(0), headers),
            (None, 1, 7, timestamp_at(1), None),
        ],
    )
    assert collect_sorted(kafka.as_messages(records_df)) == [
        (7, timestamp_at(0), "\ufffd{}"),
        (2**48 + 7, timestamp_at(1), None),
    ]
    attributes = [
        row.attributes
        for row in kafka.as_notices(records_df).sort("message_id").collect()
    ]
    assert attributes == [{"objectId": "new", "bucketId": None}, None]
