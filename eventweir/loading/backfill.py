"""Rebuild all outputs from retained messages and files in one batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.loading.parts import read_uploads, split_rows, staging_folder
from eventweir.loading.records import LoadOptions, load_parts, write_rollups
from eventweir.operators.rollups import counts_to_rollups
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.logs import small_splits


def backfill(
    inputs: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    options: LoadOptions = LoadOptions(),
) -> bool:
    """Load all input as the streaming job would, but with no late records and all windows closed.

    ``inputs`` are messages or the result of ``merge_sources``. ``options.window_clock`` selects
    whether to aggregate by publish time or producer time. Input of any size is loaded in parts of
    ``options.part_bytes``. Rerunning a batch is idempotent and resumes an interrupted backfill, so
    different input requires a different batch. Batches may run in any order, and their counts are
    summed in ``warehouse.rollups.current()``.

    Returns ``False`` if an earlier run had already finished this batch.
    """

    def write_counts(counts: DataFrame, batch: Batch) -> None:
        # Rejected rollups need a separate batch in the dead-letter table.
        write_rollups(
            counts_to_rollups(counts, options.window_seconds),
            warehouse,
            batch / "rollups",
        )

    strict = options.strict_notices
    part_bytes = options.part_bytes
    with small_splits(inputs.sparkSession):
        parts = [
            part
            for df, part_batch in split_rows(inputs, warehouse, batch, part_bytes)
            for part in read_uploads(df, warehouse, part_batch, strict, part_bytes)
        ]
        load_parts(parts, warehouse, batch, options, write_counts)
    success_marker = staging_folder(warehouse, batch) / "finished"
    is_new = not success_marker.exists()
    success_marker.make_folder()
    return is_new
