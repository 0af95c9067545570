"""Connected components under a pairwise predicate, for candidate groups of any size.

The result matches an all-pairs comparison within each group, without materializing pairs as rows.
Each task processes a *tile* (one block or a pair of blocks) of bounded weight, skips pairs that
are already connected and emits only a spanning forest. Groups too large for one tile take two
passes. The first hashes each member into two random blocks, which connects large clusters of
near-duplicates at linear cost. The second compares the members outside the group's largest
component against all other members, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventweir.llm.arrays import find_run_offsets
from eventweir.llm.frames import (
    Columns,
    map_batches,
    checkpoint_table,
    with_group_totals,
)
from eventweir.operators.components import connected_components
from eventweir.session import materialize

# A predicate tests which candidate rows link to a given row. The factory builds one per table.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.Table], LinkPredicate]

_MEMBER_COLUMNS = ("group", "node", "weight", "group_weight")
_TILE_KEY = ("group", "first", "second")


def find_linked_components(
    members: DataFrame, make_predicate: LinkPredicateFactory, block_weight: int
) -> DataFrame:
    """Map each linked ``node`` to its ``component`` root, the smallest node. Roots are omitted.

    ``members`` has one row per ``group`` and ``node``, with ``weight``, ``group_weight`` and any
    columns the predicate reads. A tile's weight is about ``block_weight``, or twice that.
    """
    members = checkpoint_table(members, "candidates")
    payload_cols = [name for name in members.columns if name not in _MEMBER_COLUMNS]
    first_pass = _assign_random_blocks(members, block_weight)
    components = connected_components(
        _build_spanning_forests(first_pass, payload_cols, make_predicate)
    )

    oversized_df = members.where(col("group_weight") > block_weight)
    if oversized_df.select("node").isEmpty():
        return components
    blocks = materialize(
        _assign_unconnected_blocks(
            oversized_df.select(*_MEMBER_COLUMNS), components, block_weight
        )
    )
    if blocks.isEmpty():
        return components
    second_pass = _build_block_pairs(oversized_df.join(blocks, ["group", "node"]))
    new_edges = materialize(
        _build_spanning_forests(second_pass, payload_cols, make_predicate)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _assign_random_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign small groups to one tile, and each member of larger groups to two so tiles overlap."""
    num_blocks = ceil(col("group_weight") / block_weight)
    replicated_df = members.withColumn(
        "deal", explode(sequence(lit(0), (num_blocks > 1).cast("int")))
    )
    block_id = col("deal") * num_blocks + pmod(
        xxhash64("group", "node", "deal"), num_blocks
    )
    return replicated_df.withColumns(
        {"label": col("node"), "block": block_id, "first": block_id, "second": block_id}
    )


def _assign_unconnected_blocks(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Hash each disconnected group into blocks, numbering its largest component (the core) last."""
    labelled_df = members.join(components, "node", "left").select(
        *_MEMBER_COLUMNS, coalesce("component", "node").alias("label")
    )
    weighted_df = with_group_totals(
        materialize(labelled_df),
        ["group", "label"],
        "node",
        part_weight=(F.sum, "weight"),
    )
    with_core_df = with_group_totals(
        materialize(weighted_df),
        ["group"],
        "node",
        core=(F.max, struct("part_weight", "label")),
    )
    num_noncore_blocks = ceil(
        (col("group_weight") - col("core.part_weight")) / block_weight
    )
    num_core_blocks = ceil(col("core.part_weight") / block_weight)

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("node"), num_blocks)

    in_core = col("label") == col("core.label")
    return with_core_df.where(num_noncore_blocks > 0).select(
        "group",
        "node",
        "label",
        when(in_core, num_noncore_blocks + hash_to_block(num_core_blocks))
        .otherwise(hash_to_block(num_noncore_blocks))
        .alias("block"),
        when(in_core, num_noncore_blocks)
        .otherwise(num_noncore_blocks + num_core_blocks)
        .alias("partners"),
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build tiles by pairing each block with the first ``partners`` blocks of its group."""
    paired_df = members.withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    )
    return paired_df.withColumns(
        {"first": least("block", "other"), "second": greatest("block", "other")}
    )


def _build_spanning_forests(
    tiles: DataFrame, payload_cols: list[str], make_predicate: LinkPredicateFactory
) -> DataFrame:
    """Return the edges of a spanning forest over the linked labels in each tile."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table, offsets in _iter_complete_tiles(batches):
            is_linked = make_predicate(table)
            labels = table["label"].to_numpy()
            block_ids = table["block"].to_numpy()
            is_cross_block = table["first"].to_numpy() != table["second"].to_numpy()
            roots = labels.copy()
            for start, stop in zip(offsets, offsets[1:]):
                tile_block_ids = block_ids if is_cross_block[start] else None
                _propagate_min_labels(
                    np.arange(start, stop), roots, tile_block_ids, is_linked
                )
            yield {"node": labels[roots != labels], "component": roots[roots != labels]}

    sorted_df = (
        tiles.select(*_TILE_KEY, "label", "block", *payload_cols)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "label")
    )
    return map_batches(sorted_df, emit_edges, "node long, component long")


def _propagate_min_labels(
    unvisited: np.ndarray,
    labels: np.ndarray,
    block_ids: np.ndarray | None,
    is_linked: LinkPredicate,
) -> None:
    """Relabel each row of a tile in place with the smallest label reachable from it.

    Rows must be sorted by label. Each row is compared only with unvisited rows and, if
    ``block_ids`` is given, only with those in the other block.
    """
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        stack = []
        matches = unvisited[:1]
        while True:
            if len(matches):
                matched_labels = labels[matches]
                positions = np.searchsorted(matched_labels, labels[unvisited])
                is_connected = (
                    matched_labels.take(positions, mode="clip") == labels[unvisited]
                )
                stack += unvisited[is_connected].tolist()
                labels[unvisited[is_connected]] = root
                unvisited = unvisited[~is_connected]
            if not (stack and len(unvisited)):
                break
            row = stack.pop()
            candidates = (
                unvisited
                if block_ids is None
                else unvisited[block_ids[unvisited] != block_ids[row]]
            )
            matches = candidates[is_linked(row, candidates)]


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so that no tile is split, yielding ``(table, tile offsets)`` pairs."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        offsets = find_run_offsets(*(table[name].to_numpy() for name in _TILE_KEY))
        pending_batches = table.slice(offsets[-2]).to_batches()
        if offsets[-2]:
            yield table.slice(0, offsets[-2]), offsets[:-1]
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, table.num_rows])
