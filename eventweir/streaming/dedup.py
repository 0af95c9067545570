"""Streaming jobs that remove duplicates caused by at-least-once delivery and repeated sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, sha2, unhex, when

from eventweir.functions.json_values import as_string
from eventweir.loading.parts import read_uploads
from eventweir.loading.records import quarantine_unusable_notices
from eventweir.operators.dead_letters import failures, build_dead_letters
from eventweir.operators.decode import decode, identifier, with_column_computed_once
from eventweir.operators.merging import keep_first
from eventweir.session import cached
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.logs import small_splits
from eventweir.streaming.batches import read_matching_ranges
from eventweir.streaming.job import StreamJob, UpsertJob


class MessageDeduplicator(StreamJob):
    """Logs each message once, regardless of how late it is redelivered.

    The log serves as the deduplication state. Redeliveries keep their publish time, so each batch
    is compared only with log entries in the same publish time ranges. Payloads are compared by
    SHA-256 digest to avoid reading or shuffling the stored payloads.
    """

    name = "unique_messages"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = (
            "message_id bigint, publish_time timestamp, payload string, digest binary"
        )
        self.log = self._table("log", schema, day_of="publish_time")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("message_id", "publish_time", "payload")

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = batch_df.distinct().withColumn(
            "digest", unhex(sha2("payload", 256))
        )
        existing_df = read_matching_ranges(self.log, batch_df, "publish_time").drop(
            "payload"
        )
        join_conditions = [
            incoming_df[name].eqNullSafe(existing_df[name])
            for name in existing_df.columns
        ]
        self.log.append(
            incoming_df.join(existing_df, join_conditions, "left_anti"), batch
        )

    def result(self) -> DataFrame:
        return self.log.read().drop("digest")


class EventDeduplicator(UpsertJob):
    """Deduplicates the merged sources by event ID, keeping the earliest record.

    A late record with an earlier publish time replaces the stored one. On ties, live messages take
    precedence over file lines. Invalid inputs and those without an ID are dead-lettered. An
    unusable notification fails the job in ``strict`` mode and is quarantined otherwise.
    """

    name = "unique_events"
    compact_after = None
    schema = (
        "event_uuid string, event_name string, user_uuid string, publish_time timestamp, "
        "from_file boolean, message_id bigint, payload string"
    )

    def __init__(
        self, warehouse: Warehouse, strict: bool = False, part_bytes: int | None = None
    ):
        super().__init__(warehouse)
        self.strict, self.part_bytes = strict, part_bytes

    def catch_up(self, stream: DataFrame) -> DataFrame:
        with small_splits(stream.sparkSession):
            return super().catch_up(stream)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def _judge(self, df: DataFrame) -> DataFrame:
        decoded_df = with_column_computed_once(
            decode(df), "event_uuid", identifier("UUID")
        )
        missing_id_reason = when(col("event_uuid").isNull(), "missing_uuid")
        return decoded_df.select(
            *df.columns,
            "event_uuid",
            col("event").alias("event_name"),
            as_string(col("record")["UserUUID"]).alias("user_uuid"),
            col("file_path").isNotNull().alias("from_file"),
            failures({self.name: missing_id_reason}).alias("failures"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        order_cols = ["publish_time", "from_file", "message_id", "payload"]
        return keep_first(df, ["event_uuid"], order_cols)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        for lines, part in read_uploads(
            batch_df, self.warehouse, batch, self.strict, self.part_bytes
        ):
            with cached(self._judge(lines)) as validated_df:
                records_df = quarantine_unusable_notices(
                    validated_df, self.warehouse, part
                )
                self.warehouse.dead_letters.append(
                    build_dead_letters(records_df, current_timestamp()), part
                )
                valid_df = records_df.where(col("failures").isNull())
                super().write(valid_df.select(self.table.schema.names), part)

    def result(self) -> DataFrame:
        source = when(col("from_file"), "file").otherwise("live")
        return self.table.current().select(
            "event_uuid",
            "event_name",
            "user_uuid",
            source.alias("source"),
            "publish_time",
        )
