"""Partition a corpus into shards under a byte limit using extendible hashing.

A shard holds the documents that share a hash prefix. Only oversized shards are split, by extending
the prefix one bit (Fagin et al., "Extendible Hashing", 1979). Shard assignment therefore depends
only on the directory, and corpus growth never moves documents out of a shard within the limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from eventweir.llm.frames import checkpoint_table, write_table
from eventweir.operators.skew import lookup_join
from eventweir.session import materialize

HASH_BITS = 62

# Number of split levels resolved in one pass over the hashes of the oversized shards.
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ShardDirectory:
    """Directory that maps every hash to exactly one row of ``shards``.

    ``shards`` has the columns ``depth``, ``prefix``, ``documents`` and ``bytes``. A shard exceeds
    the limit only if it cannot be split because it holds a single document or its duplicates.
    """

    shards: DataFrame

    def assign(self, documents: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct with ``n_bytes``, ``shard`` and ``shard_bytes``.

        Shards are named after their hash prefix, e.g. ``b0110``. Rows are joined to a slot lookup
        table keyed on as many bits as a balanced split needs. A shallower shard spans several
        slots and deeper shards share one, so the table stays small despite a few deep splits.
        """
        slot_bits = (self.shards.count() - 1).bit_length()
        start = expr(f"shiftleft(prefix, {HASH_BITS} - depth)")
        end = start + expr(f"shiftleft(1L, {HASH_BITS} - depth)") - 1
        slot_range = sequence(
            _hash_prefix(start, slot_bits), _hash_prefix(end, slot_bits)
        )
        slots = self.shards.select(
            explode(slot_range).alias("slot"),
            start.alias("first"),
            end.alias("last"),
            concat(lit("b"), lpad(F.bin("prefix"), col("depth"), "0")).alias("shard"),
            col("bytes").alias("shard_bytes"),
        )
        rows = _hash_documents(documents).withColumn(
            "slot", _hash_prefix(col("hash"), slot_bits)
        )
        joined = lookup_join(rows, slots, ["slot"])
        matched = joined.where(col("hash").between(col("first"), col("last")))
        return matched.select("document", "n_bytes", "shard", "shard_bytes")

    def write(self, documents: DataFrame, path: str) -> DataFrame:
        """Write the rows to a new ``path``, partitioned by ``shard``, and read them back.

        All columns are preserved, except that an existing ``shard`` column is replaced.
        """
        column_names = (name for name in documents.columns if name.lower() != "shard")
        columns = [col("document")[name].alias(name) for name in column_names]
        # Rebalancing writes a small shard to one file and splits a large one across several tasks.
        rows = (
            self.assign(documents).select(*columns, "shard").hint("rebalance", "shard")
        )
        return write_table(rows, path, "shard")


def build_directory(documents: DataFrame, max_bytes: int) -> ShardDirectory:
    """Split shards until each has at most ``max_bytes`` bytes of ``text`` (inclusive).

    Rows are hashed on ``doc_id`` and ``text``, so null or duplicate ids cause no skew, while
    duplicate rows share a shard. Null text counts as zero bytes, and a text over the limit gets
    its own shard. An empty table produces one empty shard. Other columns are ignored.
    """
    sizes = checkpoint_table(_hash_documents(documents).drop("document"), "hashes")
    aggs = _bucket_aggregates(lit(1), col("n_bytes"), col("hash"), col("hash"))
    needs_split = (col("bytes") > max_bytes) & (col("least") < col("greatest"))

    root = sizes.agg(*aggs).withColumns(
        {"depth": lit(0), "prefix": lit(0).cast("long")}
    )
    levels, depth = [materialize(root)], 0
    while not (
        oversized := levels[-1].where((col("depth") == depth) & needs_split)
    ).isEmpty():
        to_split = lookup_join(
            sizes.withColumn("prefix", _hash_prefix(col("hash"), depth)),
            oversized.select("prefix"),
            ["prefix"],
            "left_semi",
        )
        max_depth = min(depth + _BITS_PER_PASS, HASH_BITS)
        cells = to_split.groupBy(
            _hash_prefix(col("hash"), max_depth).alias("cell")
        ).agg(*aggs)
        levels.append(materialize(_split(cells, depth, max_depth, needs_split)))
        depth = max_depth
    shards = reduce(DataFrame.unionByName, levels).where(~needs_split.eqNullSafe(True))
    return ShardDirectory(
        materialize(shards.select("depth", "prefix", "documents", "bytes"))
    )


def _split(
    cells: DataFrame, depth: int, max_depth: int, needs_split: Column
) -> DataFrame:
    """Return both children of each bucket matching ``needs_split``, from ``depth`` downwards.

    ``cells`` holds the bucket aggregates at ``max_depth``. If a bucket needs splitting, so does
    its parent, so all levels can be evaluated at once.
    """
    levels = cells.withColumn(
        "depth", explode(sequence(lit(depth), lit(max_depth - 1)))
    )
    child_prefix = expr(f"shiftright(cell, {max_depth - 1} - depth)")

    def agg_if(cond: Column) -> list[Column]:
        inputs = (
            when(cond, col(name))
            for name in ("documents", "bytes", "least", "greatest")
        )
        return _bucket_aggregates(*inputs)

    children = [
        struct(lit(bit).alias("bit"), *agg_if(child_prefix % 2 == bit))
        for bit in (0, 1)
    ]
    return (
        levels.groupBy("depth", shiftright(child_prefix, 1).alias("prefix"))
        .agg(*agg_if(lit(True)), array(*children).alias("halves"))
        .where(needs_split)
        .select("depth", "prefix", inline("halves"))
        .withColumns(
            {"depth": col("depth") + 1, "prefix": 2 * col("prefix") + col("bit")}
        )
        .drop("bit")
    )


def _bucket_aggregates(
    n_docs: Column, n_bytes: Column, min_hash: Column, max_hash: Column
) -> list[Column]:
    """Return aggregates for a bucket's row count, total bytes, and minimum and maximum hash."""
    return [
        coalesce(F.sum(n_docs), lit(0)).alias("documents"),
        coalesce(F.sum(n_bytes), lit(0)).alias("bytes"),
        F.min(min_hash).alias("least"),
        F.max(max_hash).alias("greatest"),
    ]


def _hash_documents(documents: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    full_hash = xxhash64(col("doc_id").cast("long"), text)
    return documents.select(
        struct("*").alias("document"),
        shiftrightunsigned(full_hash, 64 - HASH_BITS).alias("hash"),
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
    )


def _hash_prefix(hashes: Column, n_bits: int) -> Column:
    return shiftright(hashes, HASH_BITS - n_bits)
