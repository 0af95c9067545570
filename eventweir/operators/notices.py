"""Parse upload notices and match them against a file inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    octet_length,
    right,
    size,
    split,
    struct,
    substring_index,
    when,
)

from eventweir.functions.text import split_lines, matches_glob
from eventweir.operators.skew import lookup_join

FINISHED_UPLOAD = "OBJECT_FINALIZE"

# Marks a notice whose object ID is a literal file name, even if it contains a ``*``.
LITERAL_ATTRIBUTE = "objectIdIsLiteral"


def is_finished_upload() -> Column:
    """Return whether a notice is for a finished upload. Other event types are ignored."""
    return col("attributes")["eventType"].eqNullSafe(FINISHED_UPLOAD)


def notice_target() -> Column:
    """Return a notice's target path or glob pattern, or null if an attribute is missing."""
    attributes = col("attributes")
    return concat(attributes["bucketId"], lit("/"), attributes["objectId"])


def is_literal() -> Column:
    """Return whether a notice's target is marked as a literal path rather than a glob pattern."""
    return col("attributes")[LITERAL_ATTRIBUTE].eqNullSafe("true")


def upload_attributes(target: Column, literal: bool = True) -> Column:
    """Build a finished-upload notice's attributes for a ``bucket/object`` path or glob pattern."""
    parts = split(target, "/", 2)
    return map_from_arrays(
        lit(["eventType", "bucketId", "objectId", LITERAL_ATTRIBUTE]),
        array(lit(FINISHED_UPLOAD), parts[0], parts[1], lit(literal).cast("string")),
    )


def upload_columns() -> list[Column | str]:
    """Return a notice's ``message_id``, ``publish_time``, ``target`` and ``is_literal`` columns."""
    target = notice_target().alias("target")
    literal = is_literal().alias("is_literal")
    return ["message_id", "publish_time", target, literal]


def finished_uploads(notices: DataFrame) -> DataFrame:
    """Filter to finished-upload notices and select their :func:`upload_columns`."""
    return notices.where(is_finished_upload()).select(*upload_columns())


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per line, as ``payload``."""
    return files.withColumn("payload", explode(split_lines("file_text"))).drop(
        "file_text"
    )


def match_inventory(targets: DataFrame, files: DataFrame) -> DataFrame:
    """Join each ``target`` to the files whose ``file_path`` it matches.

    Literal targets use an equi-join. Glob patterns also avoid a cross join: the join key is the
    path depth, the prefix before the first ``*`` and the suffix after the last, and only files
    that match all three are tested against the full pattern.
    """
    target, path = col("target"), col("file_path")
    is_pattern = target.contains("*") & ~col("is_literal")
    exact_matches = targets.where(~is_pattern).join(files, target == path)

    prefix = substring_index(target, "*", 1)
    suffix = substring_index(target, "*", -1)
    patterns = targets.where(is_pattern).withColumns(
        {"_depth": _depth(target), "_head": prefix, "_tail": suffix}
    )
    # Path length bounds the number of distinct shapes, regardless of the number of patterns.
    shape = struct(
        "_depth", length("_head").alias("head"), length("_tail").alias("tail")
    )
    candidates = (
        files.withColumn("_shapes", patterns.agg(collect_set(shape)).scalar())
        .withColumn("_shape", explode("_shapes"))
        .where(col("_shape._depth") == _depth(path))
        .where(col("_shape.head") + col("_shape.tail") <= length(path))
        .select(
            *files.columns,
            "_shape._depth",
            left(path, col("_shape.head")).alias("_head"),
            right(path, col("_shape.tail")).alias("_tail"),
        )
    )
    pairs = lookup_join(candidates, patterns, ["_depth", "_head", "_tail"])
    return exact_matches.unionByName(
        pairs.where(matches_glob(path, target)).select(*exact_matches.columns)
    )


def _depth(path: Column) -> Column:
    return size(split(path, "/"))


def file_loads(notices: DataFrame, files: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute ``loads``, ``first_load`` and ``last_load`` for each file matched by a notice.

    ``group_cols`` are named expressions over the notices, used as extra grouping keys. Notices
    are aggregated before the join, so a target with many notices is matched only once.
    """
    loads_by_target = (
        finished_uploads(notices)
        .groupBy("target", "is_literal", *group_cols)
        .agg(
            count("*").alias("loads"),
            F.min("publish_time").alias("first_load"),
            F.max("publish_time").alias("last_load"),
        )
    )
    group_names = loads_by_target.columns[2 : 2 + len(group_cols)]
    return (
        match_inventory(loads_by_target, files.select("file_path"))
        .groupBy("file_path", *group_names)
        .agg(
            F.sum("loads").alias("loads"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )


def resolve_notices(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Report how a load would handle each distinct notice, without loading anything."""
    distinct_notices = notices.groupBy(
        "message_id",
        notice_target().alias("named"),
        is_literal().alias("is_literal"),
        is_finished_upload().alias("finished"),
    ).agg(count("*").alias("deliveries"))
    is_loadable = col("finished") & col("named").isNotNull()
    file_sizes = files.select("file_path", octet_length("file_text").alias("bytes"))
    target_stats = (
        match_inventory(
            finished_uploads(notices).select("target", "is_literal").distinct(),
            file_sizes,
        )
        .groupBy("target", "is_literal")
        .agg(count("*").alias("file_count"), F.sum("bytes").alias("text_bytes"))
    )
    resolved = distinct_notices.withColumn("target", when(is_loadable, col("named")))
    return lookup_join(resolved, target_stats, ["target", "is_literal"], "left").select(
        "message_id",
        "deliveries",
        col("named").alias("target"),
        when(~col("finished"), "ignored")
        .when(~is_loadable, "incomplete")
        .when(col("file_count").isNull(), "unmatched")
        .otherwise("matched")
        .alias("status"),
        coalesce("file_count", lit(0)).alias("file_count"),
        coalesce("text_bytes", lit(0)).alias("text_bytes"),
    )
