"""Merge strategies that reduce a DataFrame to one row per key.

Each uses partial aggregation before the shuffle, so a key shuffles at most one row per task,
however many rows it has. Each also preserves its input's columns, so it can be reapplied to its
own results in any order; keyed tables rely on that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_up(
    rows: DataFrame, keys: Sequence[str], sums: Sequence[str] | None = None
) -> DataFrame:
    """Sum the ``sums`` columns (default: all non-key columns) per key; take the max of the rest."""
    value_cols = [name for name in rows.columns if name not in keys]
    sums = value_cols if sums is None else sums
    return rows.groupBy(*keys).agg(
        *(
            (F.sum(name) if name in sums else F.max(name)).alias(name)
            for name in value_cols
        )
    )


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return _keep_one_per_key(F.min, rows, keys, order)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``."""
    return _keep_one_per_key(F.max, rows, keys, order)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("kept")
    )
    return deduplicated.select(*keys, "kept.*").select(*rows.columns)
