"""Idempotent merges of new input into existing tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, when

from eventweir import vocabulary
from eventweir.functions.times import period_end
from eventweir.operators.conform import conform, table_rows
from eventweir.operators.dead_letters import failures, build_dead_letters
from eventweir.operators.decode import (
    decode,
    identifier,
    producer_time,
    user_records,
    valid_records,
    with_column_computed_once,
)
from eventweir.operators.merging import keep_first
from eventweir.operators.notices import explode_file_lines
from eventweir.operators.skew import anti_join
from eventweir.schemas import declared_fields
from eventweir.session import stored
from eventweir.sinks.table import Batch, KeyedTable, Table
from eventweir.sinks.warehouse import Warehouse

_FILE_JOURNAL_SCHEMA = "file_path string, modified_at timestamp, event string, timestamp timestamp, total bigint"
_ACTIVITY_JOURNAL_SCHEMA = (
    "user_uuid string, like_uuid string, last_login_at timestamp, updated_at timestamp"
)


def insert_new_events(messages: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Insert the earliest record for each event id that is not already in the raw table.

    Existing rows are never updated. Invalid, rejected and id-less records are dead-lettered.
    """
    rejection = col("refusal")
    is_missing_id = rejection.isNull() & (coalesce("row.event_uuid", lit("")) == "")
    errors = failures({"raw": rejection, "merge": when(is_missing_id, "missing_uuid")})
    order_by = ["publish_time", "message_id", "payload"]
    fields = declared_fields(warehouse.raw.schema)
    validated = conform(decode(messages), fields).select(
        *order_by, "row", errors.alias("failures")
    )
    # Deduplication spans the whole input, so write it to storage instead of caching it in parts.
    staged = stored(validated, "judged")
    warehouse.dead_letters.append(
        build_dead_letters(staged, current_timestamp()), batch
    )
    valid_rows = staged.where(col("failures").isNull()).select(
        "row.event_uuid", *order_by, "row"
    )
    deduplicated = keep_first(valid_rows, ["event_uuid"], order_by)
    new_events = anti_join(deduplicated, warehouse.raw.read(), ["event_uuid"])
    warehouse.raw.append(table_rows(new_events, fields), batch)


def merge_late_files(files: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Merge events from uploaded files into the per-minute rollups by event time.

    Each upload, keyed by ``file_path`` and ``modified_at``, is counted once across all batches.
    Lines without a valid producer timestamp cannot be assigned to a window and are skipped.
    """
    journal = Table(
        warehouse.spark, warehouse.path("journals/late_files"), _FILE_JOURNAL_SCHEMA
    )
    upload_keys = ["file_path", "modified_at"]
    new_files = anti_join(files, journal.read(), upload_keys)
    counts = (
        with_column_computed_once(
            valid_records(explode_file_lines(new_files)), "happened", producer_time()
        )
        .where(col("happened").isNotNull())
        .groupBy(*upload_keys, "event", period_end("happened").alias("timestamp"))
        .agg(count("*").alias("total"))
    )
    journal.append(counts, batch)
    rollups = warehouse.rollups
    _apply_journal(
        journal, rollups, lambda entries: rollups.merge(entries.drop(*upload_keys))
    )


def update_accounts(messages: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert each account's latest login and update times, and increment its like count.

    Accounts are created for unknown users. Likes are deduplicated by user and event id across
    redeliveries and batches.
    """
    journal = Table(
        warehouse.spark, warehouse.path("journals/activity"), _ACTIVITY_JOURNAL_SCHEMA
    )
    event = col("event")
    like_keys = ["user_uuid", "like_uuid"]
    login_time = when(event == vocabulary.SIGN_IN, col("publish_time"))
    activity = (
        user_records(messages)
        .withColumn(
            "like_uuid", when(event == vocabulary.TRACK_LIKE, identifier("UUID"))
        )
        .groupBy(*like_keys)
        .agg(
            F.max(login_time).alias("last_login_at"),
            F.max("publish_time").alias("updated_at"),
        )
    )
    seen_likes = journal.read().select(*like_keys, lit(True).alias("counted"))
    new_like = when(col("counted").isNull(), col("like_uuid"))
    journal.append(
        activity.join(seen_likes, like_keys, "left").withColumn("like_uuid", new_like),
        batch,
    )

    def build_updates(entries: DataFrame) -> DataFrame:
        return entries.groupBy("user_uuid").agg(
            F.max("last_login_at").alias("last_login_at"),
            F.max("updated_at").alias("updated_at"),
            count("like_uuid").alias("likes"),
        )

    _apply_journal(journal, warehouse.accounts, build_updates)


def _apply_journal(
    journal: Table, target: KeyedTable, build_updates: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert every journal batch that has not yet been applied to the target.

    The journal is a write-ahead log that records what is new in a single write. If a load fails
    right after that write, the next load applies it, regardless of its own batch.
    """
    for batch in journal.batches():
        if not target.has(batch):
            target.upsert(build_updates(journal.read_batch(batch)), batch)
