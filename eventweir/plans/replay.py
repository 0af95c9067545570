"""Helpers for replaying the retained tables in a data directory as ingestion input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.times import DAY, period_number
from eventweir.loading.records import LoadOptions, merge_sources, publish_clock
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.buckets import write_files
from eventweir.sources.dataset import read_table
from eventweir.sources.logs import replay_in_batches

# Replays tolerate files that no longer exist, and stamp dead letters with the publish time of
# their input so that runs are reproducible.
REPLAY_OPTIONS = LoadOptions(strict_notices=False, failure_clock=publish_clock)


def replay_options_for(*outputs: str) -> LoadOptions:
    """Return the replay options with only the given outputs enabled."""
    return replace(REPLAY_OPTIONS, outputs=frozenset(outputs))


def read_both_sources(
    warehouse: Warehouse,
    data_dir: str,
    reader: Callable[[SparkSession, str, str], DataFrame],
) -> DataFrame:
    """Stage uploaded files in the warehouse, and merge those with a notification into messages."""
    spark = warehouse.spark
    write_files(read_table(spark, data_dir, "bucket_files"), warehouse.bucket_root)
    messages = reader(spark, data_dir, "messages")
    notices = reader(spark, data_dir, "file_notices")
    return merge_sources(messages, notices, warehouse, REPLAY_OPTIONS)


def daily_deliveries(warehouse: Warehouse, data_dir: str) -> Iterator[DataFrame]:
    """Replay messages one delivery day at a time, yielding the stream after each day."""
    messages = read_table(warehouse.spark, data_dir, "messages")
    delivery_day = period_number("delivery_time", DAY)
    return replay_in_batches(messages, delivery_day, warehouse.path("deliveries"))
