"""Small numpy helpers for work on ragged arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element each. Order matters."""
    return mix_hash64(hashes * _GOLDEN_RATIO + following)


def hash_pairs(numbers: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Keys that tell pairs apart as well as :func:`chain` does, but are not evenly spread."""
    keys = numbers.astype(np.uint64)
    keys *= _GOLDEN_RATIO
    keys += symbols.astype(np.uint64, copy=False)
    return keys


def sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of non-negative 64-bit integers, in order of the first and then the second.

    Pairs that fit into one integer are sorted as such, several times faster than by ``argsort``.
    """
    bits = max_bit_length(values)
    if max_bit_length(keys) + bits > 63:
        order = np.lexsort((values, keys))
        return keys[order], values[order]
    both = keys << bits
    both |= values
    both.sort()
    return both >> bits, np.bitwise_and(both, (1 << bits) - 1, out=both)


def max_bit_length(values: np.ndarray) -> int:
    """How many bits the greatest of some non-negative integers takes."""
    return int(values.max(initial=0)).bit_length()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``columns``."""
    changed = np.ones(len(columns[0]) + 1, bool)
    changed[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``, or hold one heavier element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def arrow_to_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of Arrow strings or binaries, and their offsets. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binaries that hold the stretches of ``values`` between ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values).ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
