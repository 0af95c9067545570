"""Ingestion jobs that load a data directory into an empty warehouse and return the results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from eventweir import schemas
from eventweir.functions.json_values import as_integer, as_string
from eventweir.loading.backfill import backfill
from eventweir.loading.records import (
    CELLS,
    PROGRESS,
    RAW,
    ROLLUPS,
    LoadOptions,
    producer_clock,
)
from eventweir.loading.recovery import publish_missing_notices, count_late_records
from eventweir.operators.cells import (
    CELL_KEY,
    cell_versions,
    aggregate_by_row_key,
    imported_updates,
)
from eventweir.operators.dead_letters import wrapped_text
from eventweir.operators.decode import EVENT_KEY, with_record
from eventweir.operators.merging import union_by_name
from eventweir.plans.replay import (
    REPLAY_OPTIONS,
    read_both_sources,
    daily_deliveries,
    replay_options_for,
)
from eventweir.sinks.table import INITIAL_BATCH, Batch, Table
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.buckets import write_files
from eventweir.sources.dataset import read_table, stream_table
from eventweir.streaming.ingest import DRAIN_BATCH, Ingestion, drain
from eventweir.transport import ParquetBroker


def ingest_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream live messages and file uploads into all four tables, and return their row counts.

    Returns one row per ``output`` and ``label``. The label is the event name for the raw and
    rollup tables, the qualifier for the cell table, and ``stage:reason`` for dead letters.
    ``total_sum`` is the sum of the rollup counts.
    """
    warehouse = _stream_both_sources(Warehouse.scratch(spark), data_dir, REPLAY_OPTIONS)

    def label_rows(
        output: str, df: DataFrame, label: Column, *extra_cols: str
    ) -> DataFrame:
        return df.select(lit(output).alias("output"), label.alias("label"), *extra_cols)

    def distinct_cells(updates: DataFrame) -> DataFrame:
        return cell_versions(updates).select(*CELL_KEY).distinct()

    cells = aggregate_by_row_key(warehouse.cells.read(), distinct_cells)
    labeled_dfs = [
        label_rows(RAW, warehouse.raw.read(), col("event_name")),
        label_rows(CELLS, cells, col("qualifier")),
        label_rows(ROLLUPS, warehouse.rollups.read(), col("event"), "total"),
        label_rows(
            "dead_letters",
            warehouse.dead_letters.read(),
            concat_ws(":", "stage", "reason"),
        ),
    ]
    return (
        union_by_name(labeled_dfs)
        .groupBy("output", "label")
        .agg(count("*").alias("row_count"), F.sum("total").alias("total_sum"))
    )


def ingest_events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four tables in one batch run, and return the rollups.

    Events are windowed by the producer's event time, so a file of old events does not show up
    as a spike at upload time.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = read_both_sources(warehouse, data_dir, read_table)
    backfill(
        inputs,
        warehouse,
        Batch("backfill"),
        replace(REPLAY_OPTIONS, window_clock=producer_clock),
    )
    return warehouse.rollups.read()


def ingest_broker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages and file notifications to a partitioned broker, and ingest from it.

    Returns the consumer offset and input metrics for each partition.
    """
    warehouse = Warehouse.scratch(spark)
    write_files(read_table(spark, data_dir, "bucket_files"), warehouse.bucket_root)
    broker = ParquetBroker(spark, warehouse.path("broker"))
    broker.send_messages(read_table(spark, data_dir, "messages"), INITIAL_BATCH)
    broker.send_notices(read_table(spark, data_dir, "file_notices"), INITIAL_BATCH)
    Ingestion(
        warehouse, replay_options_for(RAW, CELLS, ROLLUPS, PROGRESS), transport=broker
    ).wait()
    return warehouse.progress.current().fillna(0)


def ingest_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sources into the raw table, one row per valid record that matches its schema."""
    return _stream_both_sources(
        Warehouse.scratch(spark), data_dir, replay_options_for(RAW)
    ).raw.read()


def ingest_event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sources into a preloaded cell table, and return each cell's current value."""
    warehouse = Warehouse.scratch(spark)
    warehouse.cells.upsert(
        imported_updates(read_table(spark, data_dir, "cell_history")), INITIAL_BATCH
    )
    _stream_both_sources(warehouse, data_dir, replay_options_for(CELLS))
    return warehouse.cells.current().select(*CELL_KEY, "value")


def ingest_minute_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sources into counts per event name and minute, and return the closed windows."""
    return _stream_both_sources(
        Warehouse.scratch(spark), data_dir, replay_options_for(ROLLUPS)
    ).rollups.read()


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sources, and return the inputs that failed decoding or that a table rejected.

    ``payload`` (the undecodable text) and ``event_name`` (the name of the rejected event) are
    parsed from the dead letter's ``data`` column.
    """
    warehouse = _stream_both_sources(
        Warehouse.scratch(spark), data_dir, replay_options_for(RAW, CELLS)
    )
    dead_letters = warehouse.dead_letters.read()
    record = col("record")
    return with_record(dead_letters, "data").select(
        *dead_letters.columns,
        wrapped_text(record).alias("payload"),
        as_string(record[EVENT_KEY]).alias("event_name"),
    )


def drain_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live messages per minute, then drain the pipeline to flush windows still open.

    ``drained`` flags the rollups written during this final shutdown.
    """
    warehouse = Warehouse.scratch(spark)
    options = replay_options_for(ROLLUPS)
    Ingestion(warehouse, options, stream_table(spark, data_dir, "messages")).wait()
    drain(warehouse, options)
    is_drained = col(schemas.WRITER) == DRAIN_BATCH.writer
    return warehouse.rollups.read(schemas.WRITER).select(
        "event", "total", "timestamp", is_drained.alias("drained")
    )


def close_windows_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion once per delivery day, and return the rollups.

    A late message whose window was closed by an earlier run is excluded from the rollups, but is
    still written to the raw and cell tables.
    """
    warehouse = Warehouse.scratch(spark)
    for stream in daily_deliveries(warehouse, data_dir):
        Ingestion(warehouse, REPLAY_OPTIONS, stream).wait()
    return warehouse.rollups.read()


def repair_late_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rollups once per delivery day, then add the late-arriving records.

    Returns the corrected rollups, with the number of records added to each in ``late``.
    """
    warehouse = Warehouse.scratch(spark)
    repair_batch = Batch("repair")
    for stream in daily_deliveries(warehouse, data_dir):
        Ingestion(warehouse, replay_options_for(ROLLUPS), stream).wait()
    count_late_records(warehouse, repair_batch)
    late_counts = warehouse.rollups.read_batch(repair_batch).withColumnRenamed(
        "total", "late"
    )
    return late_counts.join(warehouse.rollups.current(), ["event", "timestamp"])


def load_unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish missing file notifications, ingest those files, and return the new raw rows."""
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "bucket_files")
    write_files(files, warehouse.bucket_root)
    notices = read_table(spark, data_dir, "file_notices")
    publish_missing_notices(files, notices, warehouse, Batch("missed"))
    Ingestion(warehouse, replay_options_for(RAW)).wait()
    return warehouse.raw.read()


def dead_letter_refused_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run against a rollup table that lacks ``total``, and recover the counts from dead letters."""
    warehouse = Warehouse.scratch(spark)
    options = replay_options_for(ROLLUPS)
    outdated_fields = schemas.declare_fields(
        {"event": schemas.STRING, "timestamp": schemas.TIMESTAMP}
    )
    Table(spark, warehouse.path("rollups"), schemas.table_schema(outdated_fields))
    Ingestion(warehouse, options, stream_table(spark, data_dir, "messages")).wait()
    drain(warehouse, options)

    rejected_rollups = warehouse.dead_letters.read().where(col("stage") == "rollup")
    record = col("record")
    return with_record(rejected_rollups, "data").select(
        "stage",
        "reason",
        as_string(record["event"]).alias("event"),
        as_integer(record["total"]).alias("total"),
        as_integer(record["timestamp"]).alias("window_seconds"),
    )


def _stream_both_sources(
    warehouse: Warehouse, data_dir: str, options: LoadOptions
) -> Warehouse:
    Ingestion(
        warehouse, options, read_both_sources(warehouse, data_dir, stream_table)
    ).wait()
    return warehouse
