"""Skew-tolerant window functions.

A standard window sorts all rows of a key in one task, so it is used here only for non-hot keys.
Hot keys are range-partitioned into consecutive slices of roughly equal size. The function is
evaluated per slice, then adjusted using one summary row from each of the key's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from eventweir.session import materialize, parallelism

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``within`` evaluates it over a window of rows. ``summary`` aggregates a slice, given its sort
    key. ``across`` computes the other slices' contribution from a window of summaries, and
    ``combine`` merges that into the result of ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the previous row; null for a key's first row."""
    value = struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: lag(value).over(window),
        summary=lambda order: max_by(value, order),
        across=lambda last_value, window: lag(last_value).over(window),
        combine=coalesce,
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the next row; null for a key's last row."""
    value = struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: lead(value).over(window),
        summary=lambda order: min_by(value, order),
        across=lambda first_value, window: lead(first_value).over(window),
        combine=coalesce,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of ``value`` through the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=lambda order: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_cumulative_frame(window, 0))
        - sums,
        combine=lambda local_sum, offset: local_sum + offset,
    )


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum ``value`` through the current row, ignoring nulls."""
    return _running_extreme(value, F.min, least)


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum ``value`` through the current row, ignoring nulls."""
    return _running_extreme(value, F.max, greatest)


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


def total(value: Column) -> SlicedWindowFunction:
    """Return the sum of ``value`` over all rows of the key."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=lambda order: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda slice_total, key_total: key_total,
    )


def _running_extreme(
    value: Column,
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: agg_func(value).over(_cumulative_frame(window, 0)),
        summary=lambda order: agg_func(value),
        across=lambda extremes, window: agg_func(extremes).over(
            _cumulative_frame(window, -1)
        ),
        combine=combine_func,
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class SequencedRows:
    """Rows ordered by ``order`` within ``keys``, split into non-hot keys and sliced hot keys."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: Column | None,
    ) -> SequencedRows:
        """Slice the keys matching ``hot``, from ``detect_hot_keys``. Keys must not be null."""
        keys, order = tuple(keys), tuple(order)
        if hot is None:
            return cls(keys, order, rows, None)
        hot_rows = rows.where(hot).repartitionByRange(
            parallelism(rows.sparkSession), *keys, *order
        )
        return cls(
            keys,
            order,
            rows.where(~hot),
            hot_rows.withColumn(_SLICE, spark_partition_id()),
        )

    def measure(self, **window_funcs: SlicedWindowFunction) -> SequencedRows:
        """Add one column per window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {name: func.within(window) for name, func in window_funcs.items()}
        )
        sliced = (
            None
            if self.sliced is None
            else self._measure_slices(self.sliced, window_funcs)
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def where(self, condition: Column) -> SequencedRows:
        """Filter rows, so that later window functions see only those matching ``condition``."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, in no particular order."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def _measure_slices(
        self, rows: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        # Materialize because the slices are read twice and range bounds are nondeterministic.
        rows = materialize(rows)
        slice_key = [*self.keys, _SLICE]
        row_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        summary_cols = []
        adjustment_cols = []
        result_cols = {}
        for name, func in window_funcs.items():
            summary_cols.append(func.summary(struct(*self.order)).alias(name))
            adjustment_cols.append(func.across(col(name), summary_window).alias(name))
            result_cols[name] = func.combine(
                func.within(row_window), col("_others")[name]
            )
        adjustments = (
            rows.groupBy(*slice_key)
            .agg(*summary_cols)
            .select(*slice_key, struct(*adjustment_cols).alias("_others"))
        )
        return (
            rows.join(adjustments, slice_key).withColumns(result_cols).drop("_others")
        )


def with_row_offset(
    rows: DataFrame, order: Sequence[str], name: str, weight: Column | None = None
) -> DataFrame:
    """Add column ``name`` with the count, or total ``weight``, of preceding rows by ``order``."""
    weight = lit(1) if weight is None else weight
    sequenced = SequencedRows.of(
        rows.withColumn("_all", lit(0)), ["_all"], order, hot=lit(True)
    )
    running_totals = sequenced.measure(**{name: running_sum(weight)}).rows()
    return running_totals.withColumn(name, col(name) - weight).drop("_all")
