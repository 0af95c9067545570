"""A split-block Bloom filter stored as a table, so it never has to fit in one process's memory.

Each id hashes to one row, its *block*, and sets one bit in each of that row's words. Building the
filter is therefore an aggregation, and testing membership is a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Two bytes per id give a false positive rate of about 0.1%.
BITS_PER_ID = 16

_WORDS = tuple(f"word_{i}" for i in range(8))
_WORD_BITS = 64
_BIT_INDEX_WIDTH = 6

SCHEMA = ", ".join(f"{name} bigint" for name in ("blocks", "block", *_WORDS))


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter of a column's non-null values. Each row stores the number of ``blocks``."""
    ids = df.where(col(column).isNotNull())
    distinct_count = ids.agg(approx_count_distinct(column)).first()[0]
    num_blocks = max(
        1, math.ceil(distinct_count * BITS_PER_ID / (len(_WORDS) * _WORD_BITS))
    )
    return (
        ids.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()))
        .withColumn("blocks", lit(num_blocks))
    )


def with_membership(
    df: DataFrame, column: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Flag values that may be in the filter, with no false negatives. Values must be unique."""
    num_blocks = bloom.agg(F.max("blocks")).first()[0] or 1
    is_set = (
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
    )
    return df.join(
        bloom, _block_index(column, num_blocks) == bloom["block"], "left"
    ).select(*df.columns, coalesce(least(*is_set), lit(False)).alias(output_col))


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    hash_value = xxhash64(lit("bits"), column)
    one = lit(1).cast("bigint")
    masks = {}
    for i, word in enumerate(_WORDS):
        bit_index = shiftright(hash_value, i * _BIT_INDEX_WIDTH).bitwiseAND(
            _WORD_BITS - 1
        )
        masks[word] = call_function("shiftleft", one, bit_index.cast("int"))
    return masks
