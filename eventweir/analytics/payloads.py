"""Payload schema profiling: field paths and JSON types at any nesting depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from eventweir.functions.control import iterate, let
from eventweir.functions.json_values import RECORD_TYPE, json_type
from eventweir.operators.decode import with_column_computed_once, with_record

_CONTAINER_TYPES = ["object", "array"]


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute value counts, message counts and first and last seen times per path and JSON type.

    A path lists keys from the root, each prefixed with ``/``, and uses ``*`` for array elements.
    """
    records = with_record(messages).where(col("record").isNotNull())
    records_with_paths = with_column_computed_once(
        records, "labels", _extract_path_types(col("record"))
    )
    # Most messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = records_with_paths.groupBy(
        sort_array("labels").alias("labels")
    ).agg(
        count("*").alias("messages"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )
    entries = transform(
        "labels",
        lambda label, index: struct(label, ~label.eqNullSafe(get("labels", index - 1))),
    )
    return (
        schema_counts.select("*", inline(entries).alias("label", "is_first"))
        .groupBy("label.path", "label.json_type")
        .agg(
            F.sum("messages").alias("occurrences"),
            F.sum(when(col("is_first"), col("messages"))).alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_path_types(record: Column) -> Column:
    """Return the path and type of every value in a record, traversing breadth-first within the row."""

    def visit_level(level: Column, *visited: Column) -> Column:
        containers = F.filter(
            level, lambda node: node["label"]["json_type"].isin(_CONTAINER_TYPES)
        )
        return struct(
            containers.alias("open"), concat(*visited, level["label"]).alias("seen")
        )

    def visit_next_level(state: Column) -> Column:
        children = flatten(transform(state["open"], _get_child_nodes))
        return let(children, lambda level: visit_level(level, state["seen"]))

    initial_state = let(
        _get_member_nodes(lit(""), record), lambda level: visit_level(level)
    )
    return iterate(
        initial_state, lambda state: size(state["open"]) > 0, visit_next_level
    )["seen"]


def _make_node(path: Column, value: Column) -> Column:
    label = struct(path.alias("path"), json_type(value).alias("json_type"))
    return struct(label.alias("label"), value.alias("value"))


def _get_member_nodes(path: Column, record: Column) -> Column:
    return zip_with(
        map_keys(record),
        map_values(record),
        lambda key, value: _make_node(concat(path, lit("/"), key), value),
    )


def _get_child_nodes(node: Column) -> Column:
    path = node["label"]["path"]
    node_type = node["label"]["json_type"]
    value = node["value"]
    elements = transform(
        value.try_cast("array<variant>"),
        lambda item: _make_node(concat(path, lit("/*")), item),
    )
    return when(node_type == "array", elements).otherwise(
        _get_member_nodes(path, value.try_cast(RECORD_TYPE))
    )
