"""Audits that reconcile input counts and check consistency between stores.

Uploaded files are passed as a DataFrame of ``file_path`` and ``file_text``. Each file is parsed
once, and its counts are multiplied by its number of upload notifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_values,
    sha2,
    size,
    unhex,
    when,
)

from eventweir.functions.times import HOUR, period_start
from eventweir.operators.cells import FAMILY, cell_value, with_row_key
from eventweir.operators.conform import conform
from eventweir.operators.decode import (
    decode,
    is_valid,
    producer_time,
    valid_records,
    with_identifier,
)
from eventweir.operators.merging import add_up
from eventweir.operators.notices import explode_file_lines, file_loads
from eventweir.operators.skew import detect_hot_keys, salted_join
from eventweir.schemas import RAW_FIELDS


def reconcile_ingestion_counts(
    messages: DataFrame, notifications: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the inputs stored or rejected by each ingestion branch, per source and hour."""
    hour_start = period_start("publish_time", HOUR).alias("hour_start")
    live_counts = _count_branch_outcomes(
        messages.select(hour_start, "payload"), "hour_start"
    )
    file_counts = _count_branch_outcomes(explode_file_lines(files), "file_path")
    count_cols = file_counts.columns[1:]
    loaded_counts = (
        file_loads(notifications, files, hour_start)
        .join(file_counts, "file_path")
        .select(
            "hour_start",
            *((col(name) * col("loads")).alias(name) for name in count_cols),
        )
    )
    return live_counts.select(lit("live").alias("source"), "*").unionByName(
        add_up(loaded_counts, ["hour_start"]).withColumn("source", lit("file"))
    )


def _count_branch_outcomes(inputs: DataFrame, group_key: str) -> DataFrame:
    valid = is_valid()
    is_rejected = col("refusal").isNotNull()
    has_row_key = col("row_key").isNotNull()
    cell_count = when(
        valid & has_row_key, size(array_compact(map_values("texts")))
    ).otherwise(0)
    return (
        with_row_key(conform(decode(inputs), RAW_FIELDS))
        .groupBy(group_key)
        .agg(
            count("*").alias("inputs"),
            count_if(~valid).alias("decode_rejects"),
            count_if(valid).alias("valid_records"),
            count_if(valid & ~is_rejected).alias("raw_rows"),
            count_if(valid & is_rejected).alias("raw_rejects"),
            count_if(valid & ~has_row_key).alias("cell_rejects"),
            F.sum(cell_count).alias("cell_writes"),
        )
    )


def build_file_report(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Report each file's load count, valid and invalid line counts, and event time range."""
    file_stats = (
        decode(explode_file_lines(files))
        .withColumn("happened", when(is_valid(), producer_time()))
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            count_if(is_valid()).alias("valid_lines"),
            count_if(~is_valid()).alias("bad_lines"),
            F.min("happened").alias("oldest_event"),
            F.max("happened").alias("newest_event"),
        )
    )
    return (
        files.select("file_path")
        .join(
            file_loads(notifications, files).select("file_path", "loads"),
            "file_path",
            "left",
        )
        .join(file_stats, "file_path", "left")
        .fillna(0)
    )


def find_duplicate_events(
    messages: DataFrame, notifications: DataFrame, files: DataFrame
) -> DataFrame:
    """Find event ids received more than once and classify the most likely cause."""

    def with_event_id_and_digest(inputs: DataFrame) -> DataFrame:
        # Payloads can be large, so compare their digests instead.
        records = with_identifier(valid_records(inputs), "UUID", "event_uuid")
        return records.withColumn("digest", unhex(sha2("payload", 256)))

    live_events = with_event_id_and_digest(messages).select(
        "event_uuid",
        "digest",
        "message_id",
        col("publish_time").alias("first_load"),
        col("publish_time").alias("last_load"),
    )
    loaded_files = files.join(file_loads(notifications, files), "file_path")
    file_events = with_event_id_and_digest(explode_file_lines(loaded_files)).select(
        "event_uuid", "digest", "loads", "first_load", "last_load"
    )
    live_row_count = col("live_rows")
    file_line_count = col("file_lines")
    cause = (
        when(col("payloads") > 1, "conflict")
        .when((live_row_count > 0) & (file_line_count > 0), "both_sources")
        .when(live_row_count == 0, "file_repeat")
        .when(col("several_ids"), "producer_retry")
        .otherwise("redelivery")
    )
    return (
        live_events.unionByName(file_events, allowMissingColumns=True)
        .groupBy("event_uuid")
        .agg(
            count("message_id").alias("live_rows"),
            coalesce(F.sum("loads"), lit(0)).alias("file_lines"),
            count_distinct("digest").alias("payloads"),
            F.min("first_load").alias("first_time"),
            F.max("last_load").alias("last_time"),
            (F.min("message_id") < F.max("message_id")).alias("several_ids"),
        )
        .where(live_row_count + file_line_count > 1)
        .withColumn("cause", cause)
        .drop("several_ids")
    )


def compare_stores(raw_events: DataFrame, cells: DataFrame) -> DataFrame:
    """Check whether each event id exists and matches in the raw table and the current ``cells``.

    The stores are not written in a single transaction. Amendments are stored as separate raw rows,
    so an event matches if its name and user cells each match at least one raw row with that id.
    """
    cell_events = (
        cells.where(col("family") == FAMILY)
        .groupBy(col("row_key").alias("event_uuid"))
        .agg(
            count("*").alias("cells"),
            cell_value("Name").alias("name_cell"),
            cell_value("UserUUID").alias("user_cell"),
        )
    )
    raw_rows = raw_events.where(col("event_uuid") != "").select(
        "event_uuid", "event_name", "user_uuid"
    )
    name_cell = col("name_cell")
    user_cell = col("user_cell")
    hot_keys = detect_hot_keys(raw_rows, ["event_uuid"])
    comparisons = salted_join(
        raw_rows, cell_events, ["event_uuid"], hot_keys, "left"
    ).select(
        "event_uuid",
        (name_cell.isNull() | name_cell.eqNullSafe(col("event_name"))).alias(
            "same_name"
        ),
        (user_cell.isNull() | user_cell.eqNullSafe(col("user_uuid"))).alias(
            "same_user"
        ),
    )
    status = (
        when(F.max("cells").isNull(), "raw_only")
        .when(count("same_name") == 0, "cells_only")
        .when(bool_or("same_name") & bool_or("same_user"), "agree")
        .otherwise("differ")
    )
    return (
        comparisons.unionByName(
            cell_events.select("event_uuid", "cells"), allowMissingColumns=True
        )
        .groupBy("event_uuid")
        .agg(
            count("same_name").alias("raw_rows"),
            coalesce(F.max("cells"), lit(0)).alias("cells"),
            status.alias("status"),
        )
    )
