"""Crash recovery drill: inject a failure partway through a batch, then restart ingestion."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from eventweir.functions.json_values import as_string
from eventweir.operators.cells import current_value
from eventweir.operators.decode import EVENT_KEY, with_record
from eventweir.operators.merging import add_up, union_by_name
from eventweir.operators.sequence import with_row_offset
from eventweir.plans.replay import REPLAY_OPTIONS
from eventweir.sinks.warehouse import CellTable, Warehouse
from eventweir.sources.dataset import read_table
from eventweir.sources.logs import replay_in_batches
from eventweir.streaming.ingest import Ingestion

_BATCH_COUNT = 3
_OUTAGE_MESSAGE = "the cell table is down for the drill"


class _FailingTable(CellTable):
    """Raises a retryable connection error on the first write, and a fatal error on later ones."""

    attempts = 0

    def _write(self, *args: object) -> None:
        self.attempts += 1
        raise (
            ConnectionResetError(_OUTAGE_MESSAGE)
            if self.attempts == 1
            else RuntimeError(_OUTAGE_MESSAGE)
        )


class CellOutageWarehouse(Warehouse):
    """A view of a warehouse in which every write to the cell table fails."""

    @cached_property
    def cells(self) -> CellTable:
        return _FailingTable(self.spark, self.path("cells"))


def resume_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages in three batches, crashing between two writes of the second batch.

    Returns each table's counts per event name, which match those of an uninterrupted run.
    The row with a null ``event`` counts the payloads that could not be decoded.
    """
    warehouse = Warehouse.scratch(spark)
    log_path = warehouse.path("deliveries")
    messages = read_table(spark, data_dir, "messages")
    # Equal-sized batches in publish order, even when timestamps tie, so that no message is late.
    numbered = with_row_offset(messages, ["publish_time", "message_id"], "place")
    batch_number = floor(col("place") * _BATCH_COUNT / max(messages.count(), 1))
    for index, stream in enumerate(replay_in_batches(numbered, batch_number, log_path)):
        if index == 1:
            _run_into_outage(warehouse, stream)
        Ingestion(warehouse, REPLAY_OPTIONS, stream).wait()
    return _table_counts_by_event(warehouse)


def _table_counts_by_event(warehouse: Warehouse) -> DataFrame:
    """Count raw rows, cell rows, events in closed windows and dead letters per event name."""
    one = lit(1)
    cell_events = (
        warehouse.cells.read()
        .groupBy("row_key")
        .agg(current_value(EVENT_KEY).alias("event"))
    )
    dead_letters = with_record(warehouse.dead_letters.read(), "data")
    dead_letter_event = as_string(col("record")[EVENT_KEY])
    tables = [
        warehouse.raw.read().select(
            col("event_name").alias("event"), one.alias("raw_rows")
        ),
        cell_events.select("event", one.alias("row_keys")),
        warehouse.rollups.read().select("event", col("total").alias("rollup_total")),
        dead_letters.select(
            dead_letter_event.alias("event"), one.alias("dead_letters")
        ),
    ]
    return add_up(union_by_name(tables), ["event"]).fillna(0)


def _run_into_outage(warehouse: Warehouse, stream: DataFrame) -> None:
    try:
        Ingestion(
            CellOutageWarehouse(warehouse.spark, warehouse.root), REPLAY_OPTIONS, stream
        ).wait()
    except StreamingQueryException as error:
        if _OUTAGE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("the ingestion did not notice that a write failed")
