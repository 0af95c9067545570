"""HyperLogLog sketches for approximate distinct counts: bounded in size and losslessly mergeable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2^14 registers: at most 16 KB, for a standard error of 0.8%. Low cardinalities are nearly exact.
_LOG_REGISTERS = 14


def build_distinct_sketch(values: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(values, _LOG_REGISTERS)


def combine(sketches: Column | str) -> Column:
    """Aggregate the non-null sketches into their union."""
    return hll_union_agg(sketches)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values from a sketch."""
    return hll_sketch_estimate(sketch)
