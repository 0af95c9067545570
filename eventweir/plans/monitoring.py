"""Operational reports on ingestion traffic, delivery, data quality and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from eventweir.analytics import audits, delivery, failures, payloads, traffic
from eventweir.operators import bloom
from eventweir.operators.cells import change_history, imported_versions, latest_versions
from eventweir.operators.decode import valid_records, with_identifier
from eventweir.session import scratch_path
from eventweir.sinks.table import INITIAL_BATCH, Table
from eventweir.sources.dataset import read_table


def reconcile_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inputs with stored, rejected and undecodable counts per source and hour."""
    return audits.reconcile_ingestion_counts(*_sources(spark, data_dir))


def repeated_uuid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate events as redeliveries, retries, file overlaps or conflicts."""
    return audits.find_duplicate_events(*_sources(spark, data_dir))


def compare_raw_and_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing from the raw or cell table, or that differ between them."""
    cells = latest_versions(
        imported_versions(read_table(spark, data_dir, "cell_history"))
    )
    return audits.compare_stores(read_table(spark, data_dir, "raw_history"), cells)


def cell_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cell log to validity intervals for point-in-time queries."""
    return change_history(
        imported_versions(read_table(spark, data_dir, "cell_history"))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each payload field's types and when it appeared, to detect schema drift."""
    return payloads.profile_fields(read_table(spark, data_dir, "messages"))


def approx_seen_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming event IDs against a persisted Bloom filter of the raw table's IDs.

    ``maybe_stored`` has no false negatives, so only positive matches need an exact lookup.
    """
    bloom_table = Table(spark, scratch_path(spark, "stored-ids"), bloom.SCHEMA)
    raw_events = read_table(spark, data_dir, "raw_history")
    bloom_table.append(
        bloom.build_bloom_filter(raw_events, "event_uuid"), INITIAL_BATCH
    )
    records = valid_records(read_table(spark, data_dir, "messages"))
    incoming_ids = (
        with_identifier(records, "UUID", "event_uuid")
        .groupBy("event_uuid")
        .agg(count("*").alias("records"))
    )
    return bloom.with_membership(
        incoming_ids, "event_uuid", bloom_table.read(), "maybe_stored"
    )


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's clock skew from publish time, to help choose a timestamp for rollups."""
    return delivery.compute_clock_skew(read_table(spark, data_dir, "messages"))


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-data loss for each candidate watermark delay, using the actual arrival order."""
    return delivery.compute_late_data_loss(read_table(spark, data_dir, "messages"))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly subscription latency in microseconds, with approximate percentiles."""
    return delivery.compute_delay_percentiles(read_table(spark, data_dir, "messages"))


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the undelivered message backlog for each minute."""
    return delivery.compute_backlog(read_table(spark, data_dir, "messages"))


def publisher_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publisher outages of over ten minutes, with the backlog sent in the following minute."""
    return delivery.find_publisher_gaps(read_table(spark, data_dir, "messages"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which an event's count exceeds five times its trailing one-hour baseline."""
    return traffic.detect_spikes(_minute_counts(spark, data_dir))


def coarser_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts by hour and day, per event and overall, with the peak minute."""
    return traffic.roll_up_counts(_minute_counts(spark, data_dir))


def dense_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill minute series for dashboards, adding a daily running total and a 15-minute mean."""
    return traffic.build_dense_series(_minute_counts(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send at least 1% of an hour's records."""
    return traffic.find_heavy_hitters(read_table(spark, data_dir, "messages"))


def triage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored dead letters by day, stage and failure reason."""
    return failures.classify_dead_letters(
        read_table(spark, data_dir, "dead_letter_history")
    )


def sample_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 dead letters per day and kind for manual review."""
    return failures.stratified_sample(
        read_table(spark, data_dir, "dead_letter_history")
    )


def cluster_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group undecodable payloads by pattern, so that each faulty producer is reported once."""
    return failures.cluster_payload_patterns(
        read_table(spark, data_dir, "dead_letter_history")
    )


def _sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("messages", "file_notices", "bucket_files")
    return [read_table(spark, data_dir, name) for name in table_names]


def _minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.count_events_per_minute(read_table(spark, data_dir, "messages"))
