"""Table maintenance jobs. Each works on a copy of its tables in a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    unix_seconds,
    when,
)

from eventweir.functions.times import utc_day
from eventweir.loading.backfill import backfill
from eventweir.loading.evolution import evolve_schema
from eventweir.loading.maintenance import compact_raw, purge_unknown_users
from eventweir.loading.merges import (
    merge_late_files,
    insert_new_events,
    update_accounts,
)
from eventweir.loading.records import RAW
from eventweir.loading.recovery import recover_dead_letters, restore_cells
from eventweir.operators import cells
from eventweir.operators.decode import valid_records
from eventweir.operators.merging import keep_last
from eventweir.plans.replay import replay_options_for
from eventweir.schemas import DAY, RAW_COLUMNS, WRITER
from eventweir.session import scratch_path
from eventweir.sinks.table import INITIAL_BATCH, Batch, Table
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.dataset import read_table


def current_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cells to their latest versions, and pivot them to one row per event."""
    versions = cells.imported_versions(read_table(spark, data_dir, "cell_history"))
    current_cells = cells.latest_versions(versions)
    compacted_table = Table(
        spark, scratch_path(spark, "current-cells"), current_cells.schema
    )
    compacted_table.append(current_cells, INITIAL_BATCH)
    return cells.event_rows(compacted_table.read())


def lookup_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current cells of each dead-lettered event.

    The table is loaded in two batches, and each cell's latest version is returned regardless of
    its batch. An event with no cells yields one row in which only the row key is non-null.
    """
    warehouse = Warehouse.scratch(spark)
    history = cells.imported_updates(read_table(spark, data_dir, "cell_history"))
    batch_id_col = pmod(unix_seconds("written_at"), lit(2))
    for batch_id in range(2):
        warehouse.cells.upsert(
            history.where(batch_id_col == batch_id), Batch("history", batch_id)
        )
    dead_letters = read_table(spark, data_dir, "dead_letter_history")
    rejected = cells.with_row_key(
        valid_records(dead_letters.withColumnRenamed("failed_data", "payload"))
    )
    return warehouse.cells.rows(rejected).select(*cells.CELL_KEY, "value", "written_at")


def restore_lost_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing cells from the raw table, and return all cells with their ``origin``."""
    warehouse = _warehouse_with_raw_history(spark, data_dir)
    history = read_table(spark, data_dir, "cell_history")
    warehouse.cells.upsert(cells.imported_updates(history), INITIAL_BATCH)
    restore_cells(warehouse, Batch("restore"))

    def get_latest_versions(updates: DataFrame) -> DataFrame:
        versions = cells.cell_versions(updates, "written_at", WRITER)
        return keep_last(versions, cells.CELL_KEY, ["written_at"])

    origin = when(_is_from_initial_load(), "stored").otherwise("restored")
    current_cells = cells.aggregate_by_row_key(
        warehouse.cells.read(WRITER), get_latest_versions
    )
    return current_cells.select(*cells.CELL_KEY, "value", origin.alias("origin"))


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover raw events from the stored dead letters, and return each dead letter's outcome."""
    dead_letters = read_table(spark, data_dir, "dead_letter_history")
    outcomes = recover_dead_letters(
        dead_letters, Warehouse.scratch(spark), Batch("replay")
    )
    return outcomes.select("failed_at", "wrappers", "outcome", "row.*")


def merge_unseen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert events not yet in the raw table, and return the table with each row's ``origin``."""
    warehouse = _warehouse_with_raw_history(spark, data_dir)
    insert_new_events(
        read_table(spark, data_dir, "messages"), warehouse, Batch("merge")
    )
    origin = when(_is_from_initial_load(), "stored").otherwise("inserted")
    return warehouse.raw.read(WRITER).select(*RAW_COLUMNS, origin.alias("origin"))


def merge_late_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving files into the minute rollups; return stored, added and total counts."""
    warehouse = Warehouse.scratch(spark)
    history = read_table(spark, data_dir, "rollup_history")
    warehouse.rollups.upsert(history.toDF("event", "total", "timestamp"), INITIAL_BATCH)
    merge_late_files(
        read_table(spark, data_dir, "bucket_files"), warehouse, Batch("late-files")
    )

    stored_total = F.sum(when(_is_from_initial_load(), col("total")).otherwise(0))
    return (
        warehouse.rollups.read(WRITER)
        .groupBy("event", "timestamp")
        .agg(
            stored_total.alias("stored_total"),
            (F.sum("total") - stored_total).alias("added"),
            F.sum("total").alias("total"),
        )
    )


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table by day, dropping exact duplicates, and compare daily row counts."""
    warehouse = _warehouse_with_raw_history(spark, data_dir)
    counts_before = (
        warehouse.raw.read()
        .groupBy(utc_day("event_time").alias("old_day"))
        .agg(count("*").alias("rows_before"))
    )
    compact_raw(warehouse)
    return (
        warehouse.raw.read(DAY)
        .groupBy(DAY)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("event_uuid").alias("event_uuids"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .join(counts_before, col(DAY).eqNullSafe(col("old_day")))
        .select(
            DAY, "rows_before", "rows_after", "event_uuids", "first_time", "last_time"
        )
    )


def evolve_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new fields to the raw table's schema, load the messages, and report the new fields."""
    warehouse = _warehouse_with_raw_history(spark, data_dir)
    messages = read_table(spark, data_dir, "messages")
    report = evolve_schema(messages, warehouse.raw)
    backfill(messages, warehouse, Batch("load"), replay_options_for(RAW))
    return report


def update_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from the messages, and return every account with its merge ``action``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.accounts.upsert(read_table(spark, data_dir, "app_users"), INITIAL_BATCH)
    update_accounts(
        read_table(spark, data_dir, "messages"), warehouse, Batch("messages")
    )

    origin_flags = {
        "stored": _is_from_initial_load(),
        "changed": ~_is_from_initial_load(),
    }
    action = when(~col("stored"), "inserted").when(col("changed"), "updated")
    return warehouse.accounts.merge(
        warehouse.accounts.read(WRITER).withColumns(origin_flags)
    ).select(
        "user_uuid",
        "last_login_at",
        "updated_at",
        coalesce("likes", lit(0)).alias("likes"),
        action.otherwise("kept").alias("action"),
    )


def purge_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted accounts' events from the raw and cell tables, and report the deletions."""
    warehouse = _warehouse_with_raw_history(spark, data_dir)
    history = read_table(spark, data_dir, "cell_history")
    warehouse.cells.upsert(cells.imported_updates(history), INITIAL_BATCH)
    return purge_unknown_users(warehouse, read_table(spark, data_dir, "app_users"))


def _warehouse_with_raw_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.append(read_table(spark, data_dir, "raw_history"), INITIAL_BATCH)
    return warehouse


def _is_from_initial_load() -> Column:
    return col(WRITER) == INITIAL_BATCH.writer
