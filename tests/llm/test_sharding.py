"""Test the shard directory against a reference that recursively splits oversized buckets."""

from collections import Counter

import pytest
from pyspark.sql.functions import octet_length, xxhash64

from eventweir.llm import jobs
from eventweir.llm.sharding import build_directory
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_texts,
)

ROWS = [(seed, generate_text(seed, seed % 50)) for seed in range(400)]


def reference_shard_assignments(entries, limit, prefix="b"):
    """Return (doc_id, shard) pairs for entries of (doc_id, hash bits, size)."""
    if (
        sum(size for *_, size in entries) <= limit
        or len({bits for _, bits, _ in entries}) == 1
    ):
        return [(doc_id, prefix) for doc_id, *_ in entries]
    buckets = {
        bit: [entry for entry in entries if entry[1][len(prefix) - 1] == bit]
        for bit in "01"
    }
    return [
        row
        for bit, bucket in buckets.items()
        for row in reference_shard_assignments(bucket, limit, prefix + bit)
    ]


def shards_of(df, limit):
    assigned_df = build_directory(df, limit).assign(df)
    return collect_sorted(assigned_df.select("document.doc_id", "shard"))


@pytest.mark.parametrize("limit", [1, 2000, sum(len(text) for _, text in ROWS)])
def test_only_oversized_buckets_are_split(spark, limit):
    df = documents(spark, ROWS)
    hashes = df.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    ).collect()
    entries = [
        (doc_id, f"{value % 2**64:064b}", size) for doc_id, value, size in hashes
    ]
    assert shards_of(df, limit) == sorted(reference_shard_assignments(entries, limit))


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        dict(shards_of(documents(spark, rows), 2500)) for rows in (ROWS[:330], ROWS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_edge_case_rows_round_trip_and_only_unsplittable_shards_exceed_limit(
    spark, tmp_path
):
    df = documents(
        spark, EDGE_CASE_ROWS + ROWS[10:60] + [(None, "a repeated row")] * 200
    )
    written_df = build_directory(df, 1000).write(df, str(tmp_path / "shards"))
    assert collect_sorted(written_df.drop("shard")) == collect_sorted(df.drop("shard"))

    sizes, distinct_counts = Counter(), Counter()
    for (shard, _, text), count in Counter(
        collect_sorted(written_df, "shard", "doc_id", "text")
    ).items():
        sizes[shard] += count * len((text or "").encode())
        distinct_counts[shard] += 1
    assert [distinct_counts[shard] for shard, size in sizes.items() if size > 1000] == [
        1,
        1,
    ]
    for shard in (shard for shard, size in sizes.items() if size <= 1000):
        assert len(list(tmp_path.glob(f"shards/shard={shard}/*.parquet"))) == 1


def test_empty_table_has_one_empty_shard(spark, tmp_path):
    directory = build_directory(documents(spark, []), 10)
    assert collect_sorted(directory.shards) == [(0, 0, 0, 0)]
    assert directory.write(documents(spark, []), str(tmp_path / "shards")).isEmpty()


def test_job_lists_every_document(spark, typical_dir):
    sizes = sorted(
        (doc_id, len(text.encode()))
        for doc_id, text in read_document_texts(typical_dir).items()
    )
    assert (
        collect_sorted(jobs.document_shards(spark, typical_dir), "doc_id", "n_bytes")
        == sizes
    )
