"""Record-level jobs that publish messages, validate them, and conform them to table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, lit

from eventweir.functions.wire import encode_event_payload
from eventweir.loading.backfill import backfill
from eventweir.loading.declared import load_tables, read_declared_schemas
from eventweir.loading.records import ROLLUPS
from eventweir.operators.cells import (
    CELL_KEY,
    cell_updates,
    cell_versions,
    with_row_key,
)
from eventweir.operators.conform import conform
from eventweir.operators.decode import route_messages, valid_records
from eventweir.operators.merging import union_by_name
from eventweir.plans.replay import replay_options_for
from eventweir.schemas import RAW_FIELDS
from eventweir.sinks.publish import publish_messages
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.dataset import read_table


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbox events to the message log that feeds ingestion, and return the log."""
    warehouse = Warehouse.scratch(spark)
    publish_messages(
        read_table(spark, data_dir, "outbox_events"), warehouse, Batch("outbox")
    )
    event_uuid = get_json_object("payload", "$.UUID").alias("event_uuid")
    return warehouse.messages.read().select("message_id", event_uuid, "payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run decoding, and return each message's route with its event name or failure reason."""
    return route_messages(read_table(spark, data_dir, "messages"))


def conform_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the raw schema check, and return any rejection reason and field per valid record."""
    conformed = conform(
        valid_records(read_table(spark, data_dir, "messages")), RAW_FIELDS
    )
    return conformed.select("message_id", col("refusal").alias("reason"), "field")


def record_cell_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wide-column bulk load input: one keyed cell per non-null field of each valid record."""
    updates = cell_updates(
        with_row_key(valid_records(read_table(spark, data_dir, "messages")))
    )
    writes = cell_versions(updates, "message_id", "written_at")
    publish_time = col("written_at").alias("publish_time")
    return writes.select("message_id", publish_time, *CELL_KEY, "value")


def load_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records into each declared table, and count its stored and rejected records."""
    warehouse = Warehouse.scratch(spark)
    declared_schemas = read_declared_schemas(
        read_table(spark, data_dir, "sink_schemas")
    )
    messages = read_table(spark, data_dir, "messages")
    tables = load_tables(messages, declared_schemas, warehouse, Batch("load"))

    outcomes = [warehouse.dead_letters.read().select("stage", "reason")]
    for name, table in tables.items():
        outcomes.append(table.read().select(lit(name), lit("stored")))
    return (
        union_by_name(df.toDF("schema_name", "outcome") for df in outcomes)
        .groupBy("schema_name", "outcome")
        .agg(count("*").alias("records"))
    )


def replay_table_to_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a plain event table through encoding, decoding and validation into minute rollups."""
    events = read_table(spark, data_dir, "events").where(col("ts").isNotNull())
    typed_events = events.select(
        col("event_type").alias("event_name"),
        col("event_id").cast("string").alias("event_uuid"),
        col("user_id").cast("string").alias("user_uuid"),
        col("ts").alias("event_time"),
        lit(None).cast("map<string,string>").alias("event_metadata"),
    )
    messages = typed_events.select(
        col("event_time").alias("publish_time"), encode_event_payload().alias("payload")
    )
    warehouse = Warehouse.scratch(spark)
    backfill(messages, warehouse, Batch("replay"), replay_options_for(ROLLUPS))
    return warehouse.rollups.read()
