"""Test WARC round trips and the global sort order of the capture index.

All pages and URLs are synthetic.
"""

import gzip
import hashlib
import io
import random
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventweir.llm import jobs, sql
from eventweir.llm.capture_index import (
    get_capture_history,
    index_captures,
    loser_tree_merge,
)
from eventweir.llm.warc import read_archives, write_archives
from eventweir.llm.warc_records import decode_record, iter_gzip_members, url_key
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.llm.statements import run_duckdb_query
from tests.tables import timestamp_at, make_df

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp"


def write_test_archives(spark, output_dir, rows, **options):
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    return write_archives(
        pages_df, str(output_dir / "a b+é"), col("fetched"), **options
    )


def content(archive_uri):
    return Path(unquote(urlsplit(archive_uri).path)).read_bytes()


@settings(derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.test:443/A?y=2&x=1#top", "test,example)/a?x=1&y=2"),
        ("http://a.example.test:8080", "test,example,a:8080)/"),
        ("http://[broken", "http://[broken"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    large = "é" * 500
    small = "é" * 499 + "x"
    embedded_header = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n"
    htmls = [None, "", embedded_header, LONG_TEXT, small, small, large, large, large]
    rows = [(i, "http://example.test/a b\r\n", html) for i, html in enumerate(htmls)]
    rows += [rows[6], (None, None, large)]
    captures_df = read_archives(write_test_archives(spark, tmp_path, rows))

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        is_revisit = html == large and page_id != 8
        return *metadata, *(
            ("revisit", 8, None) if is_revisit else ("response", None, payload)
        )

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted(captures_df, *columns) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert collect_sorted(captures_df.select("url", "date").distinct()) == [
        ("about:blank", "1970-01-01T00:00:00Z"),
        ("http://example.test/a%20b%0D%0A", "1970-01-01T00:00:00Z"),
    ]


def test_index_is_globally_sorted_with_valid_record_offsets(spark, tmp_path):
    rng = random.Random(1)
    hot_url = "https://www.hot.test/"
    urls = [hot_url] * 300 + [
        f"http://{rng.randrange(40)}.example.test/é" for _ in range(300)
    ]
    rows = [
        (n, url, f"page {n}", timestamp_at(rng.randrange(200)))
        for n, url in enumerate(urls)
    ]
    archives_df = write_test_archives(spark, tmp_path, rows, archive_bytes=20_000)
    index_df = index_captures(archives_df, captures_per_task=25)

    entries = index_df.orderBy("part", "position").collect()
    assert [(entry.url_key, entry.date) for entry in entries] == sorted(
        (url_key(url), f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
        for _, url, _, fetched_at in rows
    )
    for entry in entries[::20]:
        record = gzip.decompress(content(entry.archive)[entry.offset :][: entry.length])
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(f"\r\n\r\npage {entry.page_id}\r\n\r\n".encode())
    history = get_capture_history(index_df, "http://HOT.test").collect()
    assert [entry.date for entry in history] == sorted(entry.date for entry in history)
    assert len(history) == 300 and len({entry.part for entry in history}) > 5


def test_truncated_or_corrupt_archive_raises(spark, tmp_path):
    data = content(
        write_test_archives(spark, tmp_path, [(1, "u", "intact")]).first().archive
    )
    with pytest.raises(ValueError, match="cut off"):
        list(iter_gzip_members(io.BytesIO(data[:-5])))
    with pytest.raises(ValueError, match="digest"):
        decode_record(gzip.decompress(data).replace(b"intact", b"spoilt"))


def test_empty_table(spark, tmp_path):
    archives_df = write_test_archives(spark, tmp_path, [])
    assert archives_df.isEmpty() and index_captures(archives_df).isEmpty()


def test_job_matches_sql(spark, typical_dir):
    expected = run_duckdb_query(sql.load_query("archived_pages"), typical_dir)
    result_df = jobs.archived_pages(spark, typical_dir)
    assert result_df.columns == expected.column_names and collect_sorted(
        result_df
    ) == collect_sorted(expected)
