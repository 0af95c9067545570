"""Predefined jobs over a directory of input tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that applies the library to the tables in
:mod:`eventweir.sources.dataset`. Jobs never write to the input directory: any output goes to a new
warehouse in the session's shared scratch directory, and the returned DataFrame reads from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventweir.plans import (
    drill,
    files,
    ingestion,
    live,
    monitoring,
    product,
    records,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            drill,
            records,
            files,
            live,
            upkeep,
            monitoring,
            product,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
