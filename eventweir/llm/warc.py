"""Write web pages to WARC archives, deduplicating large payloads, and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

from eventweir.filesystem import Location
from eventweir.llm.frames import (
    Columns,
    map_batches,
    checkpoint_table,
    with_group_totals,
)
from eventweir.llm.warc_records import decode_record, encode_record, iter_gzip_members
from eventweir.session import parallelism
from eventweir.sources.bucket_io import open_uri

CAPTURES_SCHEMA = (
    "url_key string, date string, archive string, offset long, length long, page_id long, "
    "url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
)

_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row and return one row per ``archive``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the greatest by (id, time, URL)
    is written as a response and the rest as revisits of it. Null ids sort lowest. Duplicate rows
    are all written, with the same record type. Null html defaults to an empty payload, a null URL
    to ``about:blank``, and a null time to the Unix epoch. Spaces and control characters in URLs are
    percent-encoded. Empty input produces no archives, and extra columns are ignored.

    Each task attempt writes its own files. Only the archives listed in the returned DataFrame,
    which is checkpointed, are complete and belong to the result.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    capture_time = coalesce(captured_at.cast("timestamp"), timestamp_seconds(lit(0)))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    capture_time_utc = timestamp_add("MICROSECOND", unix_micros(capture_time), epoch)
    records = pages.select(
        col("page_id").cast("long"),
        date_format(capture_time_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha1(payload).alias("digest"),
    )
    page_key = struct("page_id", "date", "url")
    records = with_group_totals(
        records, ["digest"], "page_id", original=(F.max, page_key)
    )
    is_revisit = (col("payload_bytes") >= min_revisit_bytes) & (
        col("original") != page_key
    )
    records = records.withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )
    target = Location(pages.sparkSession, folder)
    target.make_folder()
    write_partition = partial(_write, target.uri().rstrip("/"), archive_bytes, level)
    archives = map_batches(
        records, write_partition, "archive string, records long, bytes long"
    )
    return checkpoint_table(archives, "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each ``archive`` into ``CAPTURES_SCHEMA`` rows, plus a ``payload`` for responses."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        capture_iter = iter_captures(batches)
        while captures := list(islice(capture_iter, _ROWS_PER_BATCH)):
            yield {
                name: [capture[name] for capture in captures] for name in captures[0]
            }

    return map_batches(
        repartition_archives(archives),
        read_partition,
        f"{CAPTURES_SCHEMA}, payload binary",
    )


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition archive paths across all tasks, since each row represents a whole file."""
    return archives.select("archive").repartition(parallelism(archives.sparkSession))


def iter_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Stream captures from the listed archives on an executor. Raises on a corrupt record."""
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            fs, path = open_uri(archive)
            with fs.open_input_stream(path, None, _BUFFER_BYTES) as stream:
                for offset, length, record in iter_gzip_members(stream):
                    if capture := decode_record(record):
                        yield {
                            "archive": archive,
                            "offset": offset,
                            "length": length,
                            **capture,
                        }


def _write(
    folder: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    records = (
        encode_record(page, level)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    record = next(records, None)
    while record:
        archive = (
            f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        )
        fs, path = open_uri(archive)
        count = size = 0
        with fs.open_output_stream(path, None, _BUFFER_BYTES) as stream:
            while record and size < archive_bytes:
                count, size = count + 1, size + stream.write(record)
                record = next(records, None)
        yield {"archive": [archive], "records": [count], "bytes": [size]}
