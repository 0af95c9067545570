"""Per-row let bindings and while loops, built on Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    lit,
    raise_error,
    transform,
    when,
)

# ``aggregate`` cannot exit early and copies its state at every step. Iterations therefore run in
# batches of increasing size, and entire batches are skipped once the loop has terminated.
_ITERATION_BATCH_SIZES = [2, 16, 256, 65_536]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def iterate(
    start: Column,
    unfinished: Callable[[Column], Column],
    step: Callable[[Column], Column],
) -> Column:
    """Apply ``step`` while ``unfinished(state)`` is true. Fail if over 65,810 steps are needed."""

    def apply_step(state: Column, _: Column) -> Column:
        return when(unfinished(state), step(state)).otherwise(state)

    def run_batch(state: Column, batch_size: Column) -> Column:
        next_state = aggregate(array_repeat(lit(0), batch_size), state, apply_step)
        return when(unfinished(state), next_state).otherwise(state)

    def check_terminated(state: Column) -> Column:
        limit_error = raise_error(
            f"a loop has not ended after {sum(_ITERATION_BATCH_SIZES)} steps"
        )
        return when(unfinished(state), limit_error).otherwise(state)

    return aggregate(lit(_ITERATION_BATCH_SIZES), start, run_batch, check_terminated)
