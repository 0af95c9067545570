"""Load a batch of payloads into the raw, cell and dead-letter tables and compute its counts.

Streaming ingestion and backfill share this code path, which keeps their results consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    octet_length,
    when,
)

from eventweir.functions.exact_json import to_exact_json
from eventweir.functions.times import MINUTE
from eventweir.loading.parts import BatchPart, read_uploads, staging_folder
from eventweir.operators.cells import FAMILY, ROW_KEY_FIELD, cell_updates, with_row_key
from eventweir.operators.conform import conform, table_rows
from eventweir.operators.dead_letters import failures, build_dead_letters
from eventweir.operators.decode import (
    EVENT_KEY,
    decode,
    is_valid,
    producer_time,
    with_record,
)
from eventweir.operators.rollups import (
    PARTIAL_COUNTS_SCHEMA,
    rollup_payload,
    count_per_window,
)
from eventweir.schemas import ROLLUP_FIELDS, declared_fields
from eventweir.session import cached
from eventweir.sinks.table import Batch, Table
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources import kafka
from eventweir.sources.buckets import notices_to_uploads

RAW = "raw"
CELLS = "cells"
ROLLUPS = "rollups"
PROGRESS = "progress"


def publish_clock() -> Column:
    """Return the time the broker received the message or file notice."""
    return col("publish_time")


def producer_clock() -> Column:
    """Return the producer's event time, falling back to the publish time."""
    return coalesce(producer_time(), publish_clock())


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading payloads into the output tables.

    Attributes:
        outputs: Which of ``raw``, ``cells`` and ``rollups`` to maintain. They are independent:
            a record rejected by one is still written to the others. ``progress`` is also
            available when the transport is a broker.
        event_key: The required record field that rollups are grouped by.
        row_key_field: The field used as the cell table's row key, matched case-insensitively.
        family: The column family of the cells.
        window_seconds: The length of a rollup window.
        delay_seconds: The watermark delay: how long a stream keeps a window open after its end.
        window_clock: Returns the timestamp used to assign a decoded row to a window.
        failure_clock: Returns the timestamp recorded on an input row's dead letters.
        strict_notices: Whether an unusable notice fails the job instead of being quarantined.
        bucket_root: The root path of uploaded files, if they are outside the warehouse.
        part_bytes: How many bytes of a batch's files, or of a backfill's input, to load at a
            time. Defaults to 128 MB per task.
        state_partitions: The number of partitions for a new stream's window state. Defaults to
            an eighth of the cluster's parallelism, as each adds a commit to every batch.
    """

    outputs: frozenset[str] = frozenset({RAW, CELLS, ROLLUPS})
    event_key: str = EVENT_KEY
    row_key_field: str = ROW_KEY_FIELD
    family: str = FAMILY
    window_seconds: int = MINUTE
    delay_seconds: int = 2 * MINUTE
    window_clock: Callable[[], Column] = publish_clock
    failure_clock: Callable[[], Column] = current_timestamp
    strict_notices: bool = True
    bucket_root: str | None = None
    part_bytes: int | None = None
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if unknown := self.outputs - {RAW, CELLS, ROLLUPS, PROGRESS}:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")


def merge_sources(
    messages: DataFrame, notices: DataFrame, warehouse: Warehouse, options: LoadOptions
) -> DataFrame:
    """Union live messages and upload notices, batch or streaming, without deduplicating.

    Files are read later, per batch, by :func:`~eventweir.loading.parts.read_uploads`.
    """
    uploads = notices_to_uploads(notices, options.bucket_root or warehouse.bucket_root)
    live_messages = messages.select("message_id", "publish_time", "payload")
    return live_messages.unionByName(uploads, allowMissingColumns=True)


def quarantine_unusable_notices(
    inputs: DataFrame, warehouse: Warehouse, batch: Batch
) -> DataFrame:
    """Write unusable notices to their quarantine table and return the remaining rows."""
    if "problem" not in inputs.columns:
        return inputs
    unusable = inputs.where(col("problem").isNotNull())
    warehouse.unusable_notices.append(unusable.hint("rebalance"), batch)
    return inputs.where(col("problem").isNull())


def load_batch(
    inputs: DataFrame, warehouse: Warehouse, batch: Batch, options: LoadOptions
) -> None:
    """Load one micro-batch and append its window counts to ``warehouse.tallies``."""
    parts = read_uploads(
        inputs, warehouse, batch, options.strict_notices, options.part_bytes
    )
    load_parts(parts, warehouse, batch, options, warehouse.tallies.append)
    if PROGRESS in options.outputs:
        warehouse.progress.upsert(
            kafka.positions(inputs, _has_value("root", inputs)), batch / "ends"
        )


def load_parts(
    parts: Sequence[BatchPart],
    warehouse: Warehouse,
    batch: Batch,
    options: LoadOptions,
    write_counts: Callable[[DataFrame, Batch], None],
) -> None:
    """Decode each part once and write it to each output table that does not already have it.

    Window counts for all parts are passed to ``write_counts`` together, so one part cannot cause
    another to be treated as late data. Invalid input never raises. Write failures do, including
    failed dead-letter writes.
    """
    if len(parts) == 1:
        _load_part(
            *parts[0], warehouse, options, lambda counts, _: write_counts(counts, batch)
        )
        return
    staged_counts = Table(
        warehouse.spark,
        (staging_folder(warehouse, batch) / "tallies").path,
        PARTIAL_COUNTS_SCHEMA,
    )
    for part in parts:
        _load_part(*part, warehouse, options, staged_counts.append)
    if ROLLUPS in options.outputs:
        write_counts(
            count_per_window(
                staged_counts.read(), "latest", options.window_seconds, "total"
            ),
            batch,
        )


def _load_part(
    inputs: DataFrame,
    batch: Batch,
    warehouse: Warehouse,
    options: LoadOptions,
    write_counts: Callable[[DataFrame, Batch], None],
) -> None:
    with cached(_route_inputs(inputs, warehouse, options)) as all_rows:
        routed = quarantine_unusable_notices(all_rows, warehouse, batch)
        valid = routed.where(is_valid())
        if RAW in options.outputs:
            conforming = valid.where(col("refusal").isNull())
            warehouse.raw.append(
                table_rows(conforming, declared_fields(warehouse.raw.schema)), batch
            )
        if CELLS in options.outputs:
            warehouse.cells.upsert(cell_updates(valid, options.family), batch)
        warehouse.dead_letters.append(
            build_dead_letters(routed, col("failed_at")), batch
        )
        if ROLLUPS in options.outputs:
            write_counts(
                count_per_window(valid, "window_time", options.window_seconds), batch
            )
        if PROGRESS in options.outputs:
            partition_metrics = routed.groupBy(
                *kafka.partition_key(col("from_file"))
            ).agg(
                count("*").alias("inputs"),
                F.sum("input_bytes").alias("input_bytes"),
                count_if(is_valid()).alias("valid_records"),
            )
            warehouse.progress.upsert(partition_metrics, batch)


def _has_value(column: str, df: DataFrame) -> Column:
    return col(column).isNotNull() if column in df.columns else lit(False)


def _route_inputs(
    inputs: DataFrame, warehouse: Warehouse, options: LoadOptions
) -> DataFrame:
    """Return one decoded row per input, with only the columns the enabled outputs need."""
    decoded = decode(inputs, options.event_key)
    columns = ["event", options.failure_clock().alias("failed_at")]
    rejection_reasons = {}
    if "problem" in inputs.columns or options.outputs & {CELLS, PROGRESS}:
        columns += ["message_id", "publish_time"]
    if "problem" in inputs.columns:
        columns += ["target", "problem"]
    if RAW in options.outputs:
        decoded = conform(decoded, declared_fields(warehouse.raw.schema))
        columns += ["row", "refusal"]
        rejection_reasons[RAW] = col("refusal")
    if CELLS in options.outputs:
        decoded = with_row_key(decoded, options.row_key_field)
        columns += ["row_key", "texts", "payload"]
        rejection_reasons[CELLS] = when(col("row_key").isNull(), "invalid_row_key")
    if ROLLUPS in options.outputs:
        columns.append(options.window_clock().alias("window_time"))
    if PROGRESS in options.outputs:
        columns.append(_has_value("file_path", inputs).alias("from_file"))
        columns.append(octet_length("payload").alias("input_bytes"))
    return decoded.select(*columns, failures(rejection_reasons).alias("failures"))


def append_or_dead_letter(
    records: DataFrame, table: Table, dead_letters: Table, stage: str, batch: Batch
) -> None:
    """Append each ``record`` that matches the table's declared schema and dead-letter the rest.

    ``records`` must also have ``texts`` and ``payload`` columns. Every row is evaluated even if
    both tables already have the batch, because a stateful stream needs that to commit its state.
    """
    is_rejected = col("refusal").isNotNull()
    fields = declared_fields(table.schema)
    rejected_json = when(is_rejected, to_exact_json(col("payload"), col("record")))
    validated = conform(records, fields).select(
        "row", "refusal", rejected_json.alias("data")
    )
    with cached(validated):
        total_count, rejected_count = validated.agg(
            count("*"), count("refusal")
        ).first()
        if rejected_count < total_count:
            table.append(table_rows(validated.where(~is_rejected), fields), batch)
        if rejected_count:
            rejected = validated.where(is_rejected).select(
                current_timestamp().alias("timestamp"),
                lit(stage).alias("stage"),
                col("refusal").alias("reason"),
                "data",
            )
            dead_letters.append(rejected, batch)


def write_rollups(rollups: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append rollup rows. A table with a custom schema may reject some or all of them."""
    if declared_fields(warehouse.rollups.schema) == ROLLUP_FIELDS:
        warehouse.rollups.append_computing(rollups, batch)
    else:
        records = with_record(rollups.select(rollup_payload().alias("payload")))
        append_or_dead_letter(
            records, warehouse.rollups, warehouse.dead_letters, "rollup", batch
        )
