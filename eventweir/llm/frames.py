"""Spark helpers for the corpus operators: Arrow batching, checkpoints and salted aggregation."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.llm.arrays import slice_by_weight
from eventweir.session import parallelism, scratch_path, ship_library

# Bytes of text processed per block, to bound task memory. A single longer text is not split.
BLOCK_BYTES = 4 << 20

Columns = Mapping[str, Any]

_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    # Rows can be megabytes in size, so keep row groups small and check their size from row one.
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def select_text_columns(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to prune other columns and avoid name conflicts."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields columns by name. Missing columns are null."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield build_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to blocks of rows that hold about ``block_bytes`` of ``text`` each."""
    return map_batches(
        df, lambda batches: map(kernel, iter_blocks(batches, block_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps text to a struct by applying ``kernel`` to blocks of texts."""
    ship_library(spark)
    arrow_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = iter_blocks([pa.record_batch({"text": texts})], block_bytes)
            results = [
                build_record_batch(kernel(block["text"]), arrow_schema)
                for block in blocks
            ]
            structs = [result.to_struct_array() for result in results]
            yield pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()
        _release_memory()

    return lambda text: apply(text.cast("string"))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(text_sizes, block_bytes):
            yield batch[row_slice]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in shared scratch storage, so it survives executor loss."""
    return write_table(df, scratch_path(df.sparkSession, label))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to handle skewed keys.

    Each aggregation is a ``(function, column)`` pair. The function must be able to merge its own
    partial results, as ``sum`` and ``min`` can. A hash of ``salt_by`` distributes each group across
    tasks, and only one partial aggregate per salt is shuffled for the final merge. ``df`` is read
    twice, and its keys must not be null.
    """
    salt = pmod(xxhash64(salt_by), lit(parallelism(df.sparkSession)))
    salted_df = df.withColumn("_share", salt)
    group_window = Window.partitionBy(*keys)
    subtotals_df = salted_df.groupBy(*keys, "_share").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    totals = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregations.items()
    }
    return salted_df.join(subtotals_df.withColumns(totals), [*keys, "_share"]).drop(
        "_share"
    )


def _release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
