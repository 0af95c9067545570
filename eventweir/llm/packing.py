"""Online, bounded-space bin packing of documents into training sequences.

Each partition keeps a fixed number of windows open. A piece goes into the best-fitting window; if
none has room, the fullest window is emitted and a new one is opened (Csirik and Johnson,
"Bounded Space On-Line Bin Packing: Best Is Better than First", 2001). Only windows that are still
underfilled at the end of a partition are shuffled and merged with those of adjacent partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    make_valid_utf8,
    shiftright,
    substring,
    transform,
)

from eventweir.llm.frames import (
    Columns,
    iter_blocks,
    map_batches,
    checkpoint_table,
    select_text_columns,
)
from eventweir.llm.tokens import broadcast_tokenizer
from eventweir.llm.transducer import Transducer

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens int, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)

ID_BYTES = 4

# Number of partitions whose leftovers are merged together.
_MERGE_FAN_IN = 64
_SEQUENCES_PER_BATCH = 512
_FREE_SPACE_KEY = attrgetter("free")


@dataclass(frozen=True)
class PackingOptions:
    """Packing options: ``capacity`` tokens per sequence, with up to ``open_windows`` open at once.

    If an evicted window has more than ``max_padding`` tokens free, the incoming piece is split to
    fill it. With ``max_padding = capacity``, only documents longer than ``capacity`` are split.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"not a usable packing: {self}")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.start + offset, self.doc_tokens, ids)


@dataclass
class PackingWindow:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


def pack_best_fit(
    pieces: Iterable[Piece], options: PackingOptions
) -> Iterator[PackingWindow]:
    """Pack pieces of at most ``capacity`` tokens by best fit, flushing open windows at the end."""
    windows: list[PackingWindow] = []
    for piece in pieces:
        best_index = bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
        if best_index == options.open_windows and piece.length < options.capacity:
            fullest = windows.pop(0)
            if fullest.free > options.max_padding:
                head = piece.part(0, fullest.free)
                piece = piece.part(fullest.free, piece.length)
                fullest.add(head)
            yield fullest
            best_index = bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else PackingWindow(options.capacity)
        )
        window.add(piece)
        if window.free:
            insort(windows, window, key=_FREE_SPACE_KEY)
        else:
            yield window
    yield from windows


def merge_leftovers(
    pieces: Iterable[Piece], options: PackingOptions
) -> Iterator[PackingWindow]:
    """Repack with best-fit decreasing, then repack any underfilled windows with next-fit."""
    longest_first = sorted(
        pieces, key=lambda p: (-p.length, p.doc_id or 0, p.start, p.ids)
    )
    remaining: list[Piece] = []
    for window in pack_best_fit(longest_first, options):
        if window.free > options.max_padding:
            remaining += window.pieces
        else:
            yield window
    yield from pack_best_fit(
        remaining, PackingOptions(options.capacity, 1, options.max_padding)
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Tokenize ``documents``, append ``eos_id`` to each, and pack them into sequences.

    The result is checkpointed and follows ``SEQUENCES_SCHEMA``. ``ids`` holds a sequence's tokens
    as little-endian 32-bit integers, without padding, and ``pieces`` maps them to their source
    documents. Every token belongs to exactly one piece. At most one sequence per 64 partitions
    needs more than ``max_padding`` tokens of padding. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``eos_id``, and a long text is split into full sequences and
    a remainder. Every row is packed, including duplicates and rows with a null id; empty input
    gives no sequences. Other columns are ignored. Best-fit ties go to the least recently updated
    window.
    """
    get_transducer = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pieces = _tokenize_into_pieces(
            batches, get_transducer(), eos_id, options.capacity
        )
        return _iter_sequence_batches(
            pack_best_fit(pieces, options), options, merged=False
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        return _iter_sequence_batches(
            merge_leftovers(pieces, options), options, merged=True
        )

    texts = select_text_columns(documents).withColumn("text", make_valid_utf8("text"))
    packed = checkpoint_table(
        map_batches(texts, pack_partition, SEQUENCES_SCHEMA), "sequences"
    )
    is_underfilled = col("n_tokens") < options.capacity - options.max_padding
    merge_group = floor(shiftright("sequence_id", 33) / _MERGE_FAN_IN)
    num_groups = 1 + (packed.agg(F.max(merge_group)).first()[0] or 0)
    leftovers = explode_pieces(packed.where(is_underfilled)).repartition(
        num_groups, merge_group
    )
    merged = checkpoint_table(
        map_batches(
            leftovers.select(*Piece._fields), merge_partition, SEQUENCES_SCHEMA
        ),
        "sequences",
    )
    return packed.where(~is_underfilled).unionByName(merged)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""

    def with_ids(piece):
        ids = substring("ids", piece.offset * ID_BYTES + 1, piece.length * ID_BYTES)
        return piece.withField("ids", ids)

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    transducer: Transducer,
    eos_id: int,
    capacity: int,
) -> Iterator[Piece]:
    for block in iter_blocks(batches):
        ids, offsets = transducer.encode(block["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_stop in zip(
            block["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(doc_start, doc_stop, capacity):
                token_bytes = ids[start : min(start + capacity, doc_stop)].tobytes()
                yield Piece(
                    doc_id, start - doc_start, doc_stop - doc_start, token_bytes
                )


def _iter_sequence_batches(
    windows: Iterator[PackingWindow], options: PackingOptions, merged: bool
):
    """Assign sequence ids to this task's windows and yield them in batches."""
    sequence_ids = count(TaskContext.get().partitionId() << 33 | merged << 32)
    while batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
        yield {
            "sequence_id": list(islice(sequence_ids, len(batch))),
            "n_tokens": [options.capacity - window.free for window in batch],
            "ids": [b"".join(piece.ids for piece in window.pieces) for window in batch],
            "pieces": [list(_iter_placements(window)) for window in batch],
        }


def _iter_placements(window: PackingWindow) -> Iterator[tuple]:
    offset = 0
    for piece in window.pieces:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset
        offset += piece.length
