"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from eventweir.functions.text import quoted_col
from eventweir.session import materialize, parallelism

# A key is hot if it exceeds this fraction of the rows that one task would get in an even split.
HOT_FRACTION_OF_TASK = 0.25

BROADCAST_BYTES = 32 << 20

_SALT = "_salt"

# Heavy-hitter sketch sizing, and the maximum size that Spark allows.
_COUNTERS_PER_HEAVY_HITTER = 16
_MAX_COUNTERS = 1_000_000


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], more_than: int = 1, tasks: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys of ``rows``, or ``None`` if there are none.

    Scans the key columns once, and each task emits one heavy-hitter sketch instead of its keys.
    A key needs a fixed fraction of all rows to be hot, so there are only a few per task regardless
    of data size. A borderline key may be classified either way, which affects only the plan.
    A hot key's row count must also exceed ``more_than``. Pass ``tasks`` if the rows will be split
    across more tasks than the session's parallelism.
    """
    tasks = tasks or parallelism(rows.sparkSession)
    hot_fraction = HOT_FRACTION_OF_TASK / tasks
    key_hash = xxhash64(*keys)
    num_candidates = min(math.ceil(2 / hot_fraction), _MAX_COUNTERS)
    num_counters = min(_COUNTERS_PER_HEAVY_HITTER * num_candidates, _MAX_COUNTERS)
    top_k = call_function(
        "approx_top_k", key_hash, lit(num_candidates), lit(num_counters)
    )
    total_entry = struct(
        lit(None).cast("long").alias("item"), F.count("*").alias("count")
    )
    sketches = (
        rows.withColumn("_task", spark_partition_id() % tasks)
        .groupBy("_task")
        .agg(concat(top_k, array(total_entry)).alias("top"))
    )
    merged_counts = (
        sketches.select(inline("top")).groupBy("item").agg(F.sum("count").alias("rows"))
    )
    counts = dict(merged_counts.orderBy(desc("rows"), "item").take(1 + num_candidates))
    threshold = max(counts.pop(None, 0) * hot_fraction, more_than)
    hot_hashes = [item for item, count in counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the keys matching ``hot`` to spread them over all tasks.

    Only the lookup rows of hot keys are replicated. ``how`` is ``inner`` or one of the left joins.
    """
    if hot is None:
        return rows.join(lookup, list(keys), how)
    num_salts = parallelism(rows.sparkSession)
    # Include the partition ID so that even exact duplicates are spread across tasks.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), lit(num_salts))
    lookup_salts = sequence(lit(0), when(hot, num_salts - 1).otherwise(0))
    # Size estimates ignore the replicated rows, so without the hint Spark might broadcast them.
    salted_lookup = lookup.withColumn(_SALT, explode(lookup_salts)).hint("merge")
    salted_rows = rows.withColumn(_SALT, when(hot, salt).otherwise(0))
    return salted_rows.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` of unknown size.

    The lookup is materialized and its size estimated first. A small one is broadcast to avoid
    shuffling ``rows``; a larger one uses :func:`salted_join`.
    """
    lookup = materialize(lookup)
    lookup_bytes = (
        lookup.agg(F.sum(sum(map(_estimate_broadcast_bytes, lookup.schema)))).first()[0]
        or 0
    )
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, detect_hot_keys(rows, keys), how)


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``other``, which may have heavily duplicated keys.

    Spark optimizes away a ``distinct`` on the right side of an anti join, which would shuffle all
    duplicates of a key to one task. A count aggregate stays in the plan.
    """
    key_counts = other.groupBy(*keys).agg(F.count("*").alias("_occurrences"))
    joined = rows.join(key_counts, list(keys), "left")
    return joined.where(col("_occurrences").isNull()).drop("_occurrences")


def _estimate_broadcast_bytes(field: StructField) -> Column:
    """Estimate a value's size in a broadcast row: a fixed slot plus any variable-length data."""
    value = quoted_col(field.name)
    slot_bytes = lit(16).cast("long")
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return slot_bytes
    return slot_bytes + coalesce(octet_length(value), lit(0))
