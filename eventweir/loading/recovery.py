"""Recover data missed during ingestion: dead letters, late records, files and cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from eventweir.functions.text import quoted_col
from eventweir.functions.times import MICROS_PER_SECOND, MINUTE
from eventweir.operators.cells import FAMILY, cell_versions
from eventweir.operators.conform import table_rows, typed_row
from eventweir.operators.dead_letters import unwrap_payloads
from eventweir.operators.decode import decode, is_valid
from eventweir.operators.notices import file_loads, upload_attributes
from eventweir.operators.rollups import counts_to_rollups
from eventweir.schemas import TIMESTAMP, Field, declared_fields
from eventweir.session import materialize
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.streaming.batches import committed_watermark
from eventweir.transport import LogTransport, Transport


def recover_dead_letters(
    dead_letters: DataFrame, warehouse: Warehouse, batch: Batch
) -> DataFrame:
    """Replay dead letters, given as rows of ``failed_at`` and ``failed_data``.

    Valid records, under any number of wrappers, are loaded leniently: unknown fields are dropped
    and values that do not match the schema become null. The rest go to the dead-letter table
    unchanged. Returns each dead letter's ``wrappers``, ``outcome`` and typed ``row``.
    """
    fields = declared_fields(warehouse.raw.schema)
    validated = materialize(
        decode(unwrap_payloads(dead_letters)).select(
            "failed_at",
            "wrappers",
            "reason",
            when(is_valid(), typed_row(fields)).alias("row"),
            when(~is_valid(), col("failed_data")).alias("data"),
        )
    )
    is_recovered = col("reason").isNull()
    warehouse.raw.append(table_rows(validated.where(is_recovered), fields), batch)
    dead_letter_columns = {"timestamp": col("failed_at"), "stage": lit("replay")}
    warehouse.dead_letters.append(
        validated.where(~is_recovered).withColumns(dead_letter_columns), batch
    )
    outcome = when(is_recovered, "recovered").otherwise("still_dead")
    return validated.select("failed_at", "wrappers", outcome.alias("outcome"), "row")


def count_late_records(
    warehouse: Warehouse, batch: Batch, window_seconds: int = MINUTE
) -> None:
    """Update the rollups with records that arrived after their window had closed.

    ``warehouse.tallies`` counts every record, late or not, so no messages are reread. Only windows
    behind the committed watermark are corrected, so this is safe to run during ingestion.
    """
    watermark = committed_watermark(warehouse.spark, warehouse.checkpoint("rollups"))
    existing_rollups = warehouse.rollups.read()
    expected_rollups = counts_to_rollups(warehouse.tallies.read(), window_seconds)
    # Windows before the Unix epoch close together with the first window after it.
    window_end = greatest(unix_seconds("timestamp") + 1, lit(window_seconds))
    closed_windows = expected_rollups.where(timestamp_seconds(window_end) <= watermark)
    deltas = closed_windows.unionByName(
        existing_rollups.withColumn("total", -col("total"))
    )
    warehouse.rollups.upsert(
        warehouse.rollups.merge(deltas).where(col("total") > 0), batch
    )


def publish_missing_notices(
    files: DataFrame,
    notices: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    transport: Transport | None = None,
) -> None:
    """Publish a notice for each ``file_path`` in a bucket that is not covered by ``notices``."""
    bucket_files = files.where(col("file_path").contains("/"))
    unmatched_files = bucket_files.join(
        file_loads(notices, files), "file_path", "left_anti"
    )
    attributes = upload_attributes(col("file_path")).alias("attributes")
    (transport or LogTransport(warehouse)).send_notices(
        unmatched_files.select(attributes), batch
    )


def restore_cells(warehouse: Warehouse, batch: Batch, family: str = FAMILY) -> None:
    """Use the raw table to backfill cells that have no version in the cell table.

    When raw rows share an event id, the latest supplies the value, with ties broken by greatest
    value. Existing cells are never changed, and any later message overrides a restored cell. An
    event's cells that share a timestamp are written as one update.
    """
    fields = declared_fields(warehouse.raw.schema)
    events = warehouse.raw.read().where(col("event_uuid") != "")
    candidates = events.groupBy(col("event_uuid").alias("row_key")).agg(
        array(*map(_latest_cell_value, fields)).alias("offers")
    )
    # Aggregate both sides so the shuffle moves one row per event instead of one per cell.
    existing_qualifiers = (
        cell_versions(warehouse.cells.read())
        .where(
            (col("family") == family)
            & col("qualifier").isin([field.key for field in fields])
        )
        .groupBy("row_key")
        .agg(collect_set("qualifier").alias("held"))
    )

    def is_missing(candidate: Column) -> Column:
        exists = coalesce(array_contains("held", candidate["qualifier"]), lit(False))
        return candidate["value"].isNotNull() & ~exists

    timestamps = array_distinct(col("offers.written_at"))
    cells_at_timestamp = F.filter(
        "offers", lambda cell: cell["written_at"].eqNullSafe(col("written_at"))
    )
    cells = map_from_arrays(
        cells_at_timestamp["qualifier"], cells_at_timestamp["value"]
    )
    updates = (
        candidates.join(existing_qualifiers, "row_key", "left")
        .select("row_key", F.filter("offers", is_missing).alias("offers"))
        .withColumn("written_at", explode(timestamps))
        .select(
            "row_key", lit(family).alias("family"), cells.alias("cells"), "written_at"
        )
    )
    warehouse.cells.upsert(updates, batch)


def _latest_cell_value(field: Field) -> Column:
    """Aggregate an event's raw rows to a cell's latest value, breaking ties by greatest value."""
    candidate = struct(
        col("event_time").alias("written_at"), _cell_text(field).alias("value")
    )
    latest = F.max(when(quoted_col(field.column).isNotNull(), candidate))
    return latest.withField("qualifier", lit(field.key))


def _cell_text(field: Field) -> Column:
    """Format a raw column as a producer would, with timestamps as epoch seconds (``17.25``)."""
    value = quoted_col(field.column)
    if field.type != TIMESTAMP:
        return value.cast("string")
    seconds = (unix_micros(value).cast("decimal(20,0)") / MICROS_PER_SECOND).cast(
        "decimal(20,6)"
    )
    return regexp_replace(seconds.cast("string"), r"\.?0+\z", "")
