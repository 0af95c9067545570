"""The wide-column view of events: one row per event id, one cell per field.

An *update* is what one record writes: a row key and a map of ``cells``. A *version* is a single
cell of an update.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode_outer,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from eventweir.functions.json_values import as_identifier
from eventweir.operators import sequence
from eventweir.operators.decode import with_column_computed_once
from eventweir.operators.sequence import SequencedRows
from eventweir.operators.skew import detect_hot_keys, lookup_join
from eventweir.session import materialize, parallelism

FAMILY = "events"
ROW_KEY_FIELD = "uuid"
CELL_KEY = ("row_key", "family", "qualifier")

# Message updates take precedence over imported ones, then the greatest by these columns is used.
# Lines of one file share a timestamp and id, so the payload breaks ties regardless of read order.
_PRECEDENCE = ("written_at", "message_id", "payload")

# Up to this many updates per row key, sorting in one task is faster than splitting them up.
_SMALL_UPDATE_COUNT = 10_000

# Target bytes to unpivot and sort per aggregation task, and the estimated overhead per version.
TASK_CELL_BYTES = 128 << 20
_VERSION_BYTES = 80

# Qualifiers that are pivoted to dedicated columns in the row view.
_ROW_COLUMNS = {
    "Name": "event_name",
    "UserUUID": "user_uuid",
    "Timestamp": "timestamp_text",
}


def with_row_key(records: DataFrame, key_field: str = ROW_KEY_FIELD) -> DataFrame:
    """Add a ``row_key`` to each decoded row without dropping any rows.

    The key comes from the non-null field matching ``key_field`` case-insensitively. If several
    match, the name that sorts last is used. The key is null unless the value is a non-empty string.
    """

    def is_key_field(name: Column, value: Column) -> Column:
        same_length = octet_length(name) == len(key_field.encode())
        return (
            same_length & name.rlike(f"(?i){re.escape(key_field)}") & value.isNotNull()
        )

    matching_fields = map_filter("texts", is_key_field)
    df = records.withColumn("_spelling", array_max(map_keys(matching_fields)))
    field_name = col("_spelling")
    row_key = as_identifier(col("record")[field_name], col("texts")[field_name])
    return with_column_computed_once(df, "row_key", row_key).drop("_spelling")


def cell_updates(records: DataFrame, family: str = FAMILY) -> DataFrame:
    """Build one update per :func:`with_row_key` row that has a key. Nested values stay JSON."""
    return records.where(col("row_key").isNotNull()).select(
        "row_key",
        lit(family).alias("family"),
        col("texts").alias("cells"),
        col("publish_time").alias("written_at"),
        "message_id",
        "payload",
    )


def cell_versions(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot updates to cell versions, passing through ``extra_cols``.

    Null fields are skipped, so a partial update preserves the older values.
    """
    # A plain explode adds filters for empty maps, which re-evaluate the cells expression.
    cell = explode_outer("cells").alias("qualifier", "value")
    return updates.select("row_key", "family", cell, *extra_cols).where(
        col("value").isNotNull()
    )


def imported_versions(history: DataFrame) -> DataFrame:
    """Convert a wide-column store export to cell versions."""
    return history.withColumnsRenamed({"cell_family": "family", "cell_value": "value"})


def imported_updates(history: DataFrame) -> DataFrame:
    """Convert a wide-column store export to single-cell updates with no message id."""
    return imported_versions(history).withColumn(
        "cells", create_map("qualifier", "value")
    )


def aggregate_by_row_key(
    updates: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which unpivots and aggregates updates per row key, with a small shuffle.

    Updates are shuffled before unpivoting, so the key and timestamp are not repeated per cell. Hot
    keys skip the repartition, so ``aggregate`` can reduce them map-side. The input size is
    estimated first, so more cells produce more partitions instead of larger ones.
    """
    total_bytes = updates.agg(F.sum(_unpivoted_bytes())).first()[0] or 0
    num_partitions = max(
        parallelism(updates.sparkSession), math.ceil(total_bytes / TASK_CELL_BYTES)
    )
    is_hot = detect_hot_keys(
        updates, ["row_key"], more_than=_SMALL_UPDATE_COUNT, tasks=num_partitions
    )
    if is_hot is None:
        return aggregate(updates.repartition(num_partitions, "row_key"))
    non_skewed = updates.where(~is_hot).repartition(num_partitions, "row_key")
    return aggregate(non_skewed).unionByName(aggregate(updates.where(is_hot)))


def latest_versions(versions: DataFrame, order: str = "written_at") -> DataFrame:
    """Return each cell's latest version by ``order``, with its number of ``versions``."""
    return (
        versions.groupBy(*CELL_KEY)
        .agg(F.max(struct(order, "value")).alias("last"), count("*").alias("versions"))
        .select(*CELL_KEY, "last.value", f"last.{order}", "versions")
    )


def leading_versions(updates: DataFrame) -> DataFrame:
    """Return each cell's latest ``value``, its ``written_at`` and its number of ``versions``.

    Uses a single aggregation that does not read payloads. If the latest versions share a timestamp
    and message id but differ in value, ``tie`` identifies their updates for :func:`break_ties`.
    """
    written_micros = unix_micros("written_at")
    message_id = col("message_id")
    latest_max = F.max(struct(_is_from_message(), "written_at", message_id, "value"))
    latest_min = F.min(
        struct(~_is_from_message(), -written_micros, bitwise_not(message_id), "value")
    )
    is_tied = _is_from_message() & (col("value") != col("least"))
    return (
        cell_versions(updates, "written_at", "message_id")
        .groupBy(*CELL_KEY)
        .agg(
            latest_max.alias("last"),
            latest_min["value"].alias("least"),
            count("*").alias("versions"),
        )
        .select(
            *CELL_KEY,
            "last.value",
            "last.written_at",
            "versions",
            "last.message_id",
            "least",
        )
        .withColumn("tie", when(is_tied, _tie_key()))
        .drop("message_id", "least")
    )


def break_ties(candidates: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current cells, comparing payloads only for updates involved in a ``tie``."""
    tied_cells = candidates.where(col("tie").isNotNull())
    if tied_cells.isEmpty():
        return candidates.drop("tie")
    tie_keys = tied_cells.select("tie").distinct()
    tied_updates = materialize(
        lookup_join(
            updates.withColumn("tie", _tie_key()), tie_keys, ["tie"], "left_semi"
        )
    )
    latest = latest_versions(
        cell_versions(_with_update_rank(tied_updates), "turn"), "turn"
    )
    resolved = tied_cells.drop("value").join(
        latest.select(*CELL_KEY, "value"), list(CELL_KEY)
    )
    return candidates.where(col("tie").isNull()).unionByName(resolved).drop("tie")


def current_value(qualifier: str, family: str = FAMILY) -> Column:
    """Aggregate a row's updates to the current value of a single cell."""
    value = col("cells")[qualifier]
    version = struct(_is_from_message(), *_PRECEDENCE, value.alias("value"))
    return F.max(when((col("family") == family) & value.isNotNull(), version))["value"]


def surviving_updates(updates: DataFrame) -> DataFrame:
    """Compact updates by dropping superseded cells and any updates left empty."""
    ranked = materialize(_with_update_rank(updates))
    current_cells = (
        latest_versions(cell_versions(ranked, "turn"), "turn")
        .groupBy("row_key", "turn")
        .agg(
            map_from_entries(collect_list(struct("qualifier", "value"))).alias("cells")
        )
    )
    return ranked.drop("cells").join(current_cells, ["row_key", "turn"]).drop("turn")


def _unpivoted_bytes() -> Column:
    """Estimate an update's size after unpivoting, where each version repeats the key."""
    key_bytes = octet_length(concat_ws("", "row_key", "family")).cast("long")
    text_bytes = octet_length(concat_ws("", map_keys("cells"), map_values("cells")))
    return text_bytes + greatest(size("cells"), lit(1)) * (key_bytes + _VERSION_BYTES)


def _is_from_message() -> Column:
    return col("message_id").isNotNull()


def _tie_key() -> Column:
    return xxhash64("row_key", "written_at", "message_id")


def _with_update_rank(updates: DataFrame) -> DataFrame:
    """Rank updates within each row key, so their cells can be compared without the payload."""
    # The partition id lets even exact duplicates of an update be split across slices.
    temp_columns = {
        "_from_message": _is_from_message(),
        "_origin": spark_partition_id(),
    }
    order = ["_from_message", *_PRECEDENCE, "_origin"]
    is_hot = detect_hot_keys(updates, ["row_key"], more_than=_SMALL_UPDATE_COUNT)
    sequenced = SequencedRows.of(
        updates.withColumns(temp_columns), ["row_key"], order, is_hot
    )
    return sequenced.measure(turn=sequence.position()).rows().drop(*temp_columns)


def cell_value(qualifier: str) -> Column:
    """Aggregate a row's current cells to the value of one qualifier."""
    return F.max(when(col("qualifier") == qualifier, col("value")))


def event_rows(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """Pivot current cells to one row per event, listing qualifiers with no dedicated column."""
    qualifier = col("qualifier")
    other_qualifiers = collect_list(when(~qualifier.isin(*_ROW_COLUMNS), qualifier))
    return (
        cells.where(col("family") == family)
        .groupBy("row_key")
        .agg(
            *(cell_value(name).alias(column) for name, column in _ROW_COLUMNS.items()),
            array_join(sort_array(other_qualifiers), ",").alias("other_qualifiers"),
            count("*").alias("cells"),
            F.sum("versions").alias("versions"),
            F.max("written_at").alias("last_written"),
        )
    )


def change_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of equal values in a cell.

    Each row is valid from the run's first write until the next run starts.
    """
    writes = versions.select(*CELL_KEY, "value", "written_at")
    runs = (
        SequencedRows.of(
            writes, CELL_KEY, ["written_at"], detect_hot_keys(writes, ["row_key"])
        )
        .measure(
            before=sequence.lag_struct("value"),
            position=sequence.position(),
            all_writes=sequence.total(lit(1)),
        )
        .where(~col("before.value").eqNullSafe(col("value")))
        .measure(
            revision=sequence.position(),
            after=sequence.lead_struct("written_at", "position"),
        )
        .rows()
    )
    end_position = coalesce("after.position", col("all_writes") + 1)
    return runs.select(
        *CELL_KEY,
        "revision",
        "value",
        col("written_at").alias("valid_from"),
        col("after.written_at").alias("valid_to"),
        (end_position - col("position")).alias("writes"),
    )
