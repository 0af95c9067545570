"""Transports that deliver messages and notices from producers to the ingestion pipeline."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)

from eventweir import schemas
from eventweir.operators import sequence
from eventweir.operators.sequence import SequencedRows
from eventweir.sinks.table import Batch, Log
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources import kafka

KAFKA_SCHEME = "kafka://"

# Estimated record size. Kafka limits batches by record count, so byte limits must be converted.
_RECORD_BYTES = 256


class Transport(ABC):
    """Publishes and streams messages (with a ``payload``) and notices (with ``attributes``).

    The transport assigns each record a ``message_id``. Records without a ``publish_time``
    default to the send time.
    """

    @abstractmethod
    def send_messages(self, messages: DataFrame, batch: Batch) -> None:
        """Publish one batch of live messages."""

    @abstractmethod
    def send_notices(self, notices: DataFrame, batch: Batch) -> None:
        """Publish one batch of notices."""

    @abstractmethod
    def streams(self, max_bytes_per_batch: int) -> tuple[DataFrame, DataFrame]:
        """Return the message and notice streams, each starting from its earliest record."""


def open_transport(warehouse: Warehouse, broker: str | None = None) -> Transport:
    """Open the warehouse logs (default), ``kafka://<servers>``, or a Parquet broker directory."""
    if broker is None:
        return LogTransport(warehouse)
    if broker.startswith(KAFKA_SCHEME):
        return KafkaBroker(warehouse.spark, broker.removeprefix(KAFKA_SCHEME))
    return ParquetBroker(warehouse.spark, broker)


class LogTransport(Transport):
    """Transport backed by the warehouse logs. Each is single-writer and idempotent per batch."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def send_messages(self, messages: DataFrame, batch: Batch) -> None:
        self._send(messages, self.warehouse.messages, batch)

    def send_notices(self, notices: DataFrame, batch: Batch) -> None:
        self._send(notices, self.warehouse.notices, batch)

    def streams(self, max_bytes_per_batch: int) -> tuple[DataFrame, DataFrame]:
        messages = self.warehouse.messages
        notices = self.warehouse.notices
        return messages.stream(max_bytes_per_batch), notices.stream(max_bytes_per_batch)

    def _send(self, df: DataFrame, log: Log, batch: Batch) -> None:
        def with_ids(first_id: Column) -> DataFrame:
            # Tasks assign IDs independently, so IDs increase across batches but have gaps.
            metadata_columns = {
                "message_id": first_id + monotonically_increasing_id(),
                "publish_time": _publish_time(df),
                "delivery_time": current_timestamp(),
            }
            return df.withColumns(metadata_columns)

        _append_with_offsets(log, batch, "message_id", lit(0), with_ids)


class Broker(Transport):
    """A partitioned broker with the topics ``live`` and ``notices``."""

    def send_messages(self, messages: DataFrame, batch: Batch) -> None:
        self._produce(kafka.from_messages(messages), kafka.LIVE, batch)

    def send_notices(self, notices: DataFrame, batch: Batch) -> None:
        self._produce(kafka.from_notices(notices), kafka.NOTICES, batch)

    def streams(self, max_bytes_per_batch: int) -> tuple[DataFrame, DataFrame]:
        return (
            kafka.as_messages(self._consume(kafka.LIVE, max_bytes_per_batch)),
            kafka.as_notices(self._consume(kafka.NOTICES, max_bytes_per_batch)),
        )

    @abstractmethod
    def _produce(self, records: DataFrame, topic: str, batch: Batch) -> None:
        """Append records to a topic."""

    @abstractmethod
    def _consume(self, topic: str, max_bytes_per_batch: int) -> DataFrame:
        """Stream a topic from the earliest offset, with schema ``schemas.BROKER_RECORDS``."""


class KafkaBroker(Broker):
    """Broker backed by Spark's Kafka connector. ``options`` are passed to the connector.

    Kafka assigns partitions and timestamps records with the send time. Writes are not
    idempotent: a retried batch is sent again.
    """

    def __init__(self, spark: SparkSession, servers: str, **options: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def _produce(self, records: DataFrame, topic: str, batch: Batch) -> None:
        df = records.select(
            *(name for name in ("value", "headers") if name in records.columns)
        )
        df.write.save(format="kafka", mode="append", topic=topic, **self.options)

    def _consume(self, topic: str, max_bytes_per_batch: int) -> DataFrame:
        defaults = {
            "includeHeaders": "true",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max(max_bytes_per_batch // _RECORD_BYTES, 1),
        }
        options = defaults | self.options
        return self.spark.readStream.load(format="kafka", subscribe=topic, **options)


class ParquetBroker(Broker):
    """Broker backed by Parquet files, one directory per topic, such as a dump of Kafka topics.

    Rows are partitioned by ``message_id`` if the column is present, and round-robin otherwise.
    Offsets are contiguous. Each topic is single-writer and idempotent per batch.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 64):
        self.spark = spark
        self.path = path
        self.partitions = partitions

    def topic(self, name: str) -> Log:
        """Return the log that stores a topic's records."""
        return Log(self.spark, f"{self.path}/{name}", schemas.BROKER_RECORDS)

    def _produce(self, records: DataFrame, topic: str, batch: Batch) -> None:
        row_id = monotonically_increasing_id()
        key = col("message_id") if "message_id" in records.columns else row_id
        partitioned_df = records.withColumns(
            {
                "partition": pmod(key, lit(self.partitions)).cast("int"),
                "timestamp": timestamp_millis(unix_millis(_publish_time(records))),
                "_origin": spark_partition_id(),
            }
        )

        def with_offsets(first_offset: Column) -> DataFrame:
            # A topic partition is too large for a single task, so number its rows in slices.
            sequenced = SequencedRows.of(
                partitioned_df, ["partition"], ["timestamp", "_origin"], lit(True)
            )
            numbered_df = sequenced.measure(offset=sequence.position()).rows()
            return numbered_df.withColumn("offset", first_offset + col("offset") - 1)

        _append_with_offsets(
            self.topic(topic), batch, "offset", col("partition"), with_offsets
        )

    def _consume(self, topic: str, max_bytes_per_batch: int) -> DataFrame:
        return self.topic(topic).stream(max_bytes_per_batch)


def _publish_time(df: DataFrame) -> Column:
    return col("publish_time") if "publish_time" in df.columns else current_timestamp()


def _append_with_offsets(
    log: Log,
    batch: Batch,
    offset_col: str,
    partition: Column,
    build_df: Callable[[Column], DataFrame],
) -> None:
    """Append ``build_df(start)``, where ``start`` is the next ``offset_col`` value per partition.

    Before appending, each publisher writes a marker file with its batch and starting offsets.
    The next publisher then reads only that batch; the full log is scanned only if no marker exists.
    """
    if log.has(batch):
        return
    marker_dir, start_offsets = log.location / "_published", {}
    if marker_names := marker_dir.names():
        writer, batch_number, offset_pairs = json.loads(
            (marker_dir / marker_names[-1]).read_text()
        )
        start_offsets, previous_batch = dict(offset_pairs), Batch(writer, batch_number)
        untracked_df = (
            log.read_batch(previous_batch) if log.has(previous_batch) else None
        )
    else:
        untracked_df = log.retained()
    if untracked_df is not None:
        start_offsets |= dict(
            untracked_df.groupBy(partition.alias("own"))
            .agg(F.max(offset_col) + 1)
            .collect()
        )

    staging_file = log.location.staging()
    staging_file.write_text(
        json.dumps([batch.writer, batch.number, list(start_offsets.items())])
    )
    staging_file.move_to(marker_dir / f"{len(marker_names):012}.json")
    offset_array = lit(
        [start_offsets.get(i, 0) for i in range(max(start_offsets, default=0) + 1)]
    )
    log.append(build_df(coalesce(get(offset_array, partition), lit(0))), batch)
