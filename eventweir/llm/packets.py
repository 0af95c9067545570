"""Serialization of integer columns into compressed binary packets.

Shuffling a row costs about 30 bytes and a microsecond, which is too expensive for every token in a
corpus. In a packet, a token costs about four bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from eventweir.llm.arrays import find_run_offsets

# Per-array header: value count, value width in bytes, and compressed size.
_HEADER = struct.Struct("<IBI")
_CODEC = pa.Codec("zstd", 1)

# A column with hashes is stored as two arrays: the hashes, and the small values plus one, with 0
# as a placeholder for each hash.
_HASH_THRESHOLD = np.uint64(2**32 - 1)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize columns of non-negative integers into a packet."""
    return b"".join(
        _pack_column_segments(_downcast(column), [0, len(column)])[0]
        for column in columns
    )


def pack_by_route(
    routes: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct routes and one packet per route, preserving row order within each."""
    downcast_routes = _downcast(routes)
    order = np.argsort(downcast_routes, kind="stable")
    offsets = find_run_offsets(downcast_routes.take(order))
    packed_columns = [
        _pack_column_segments(_downcast(column).take(order), offsets.tolist())
        for column in columns
    ]
    return routes[order[offsets[:-1]]], [
        b"".join(segments) for segments in zip(*packed_columns)
    ]


def unpack(packet: bytes) -> Iterator[np.ndarray]:
    """Yield each column of a packet in the smallest unsigned integer dtype that fits it."""
    arrays = _iter_packet_arrays(memoryview(packet))
    for values in arrays:
        if values.itemsize == 8:
            hashes, small_values = values, next(arrays)
            values = np.subtract(small_values, 1, dtype=np.uint64)
            values[(small_values == 0).nonzero()[0]] = hashes
        yield values


def unpack_all(packets: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack packets with the same column layout and concatenate each column."""
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, packets))]


def get_packet_length(packet: bytes) -> int:
    """Return the number of values in a packet's first column."""
    count, width, size = _HEADER.unpack_from(packet)
    return count if width < 8 else _HEADER.unpack_from(packet, _HEADER.size + size)[0]


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(
        np.min_scalar_type(column.max(initial=0)).newbyteorder("<"), copy=False
    )


def _pack_column_segments(column: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    """Serialize each column segment delimited by ``offsets``."""
    if column.itemsize < 8:
        return _compress_segments(column, offsets)
    hash_indices = np.flatnonzero(column >= _HASH_THRESHOLD)
    small_values = column.astype(np.uint32) + np.uint32(1)
    small_values[hash_indices] = 0
    hash_segments = _compress_segments(
        column.take(hash_indices), np.searchsorted(hash_indices, offsets).tolist()
    )
    return [
        b"".join(pair)
        for pair in zip(
            hash_segments, _compress_segments(_downcast(small_values), offsets)
        )
    ]


def _compress_segments(values: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    # Small integers compress best when split into byte planes. Hashes only repeat as whole values,
    # so they are left intact.
    width, segments = values.itemsize, []
    raw = values.view(np.uint8).reshape(-1, width)
    for start, stop in zip(offsets, offsets[1:]):
        planes = raw[start:stop] if width == 8 else raw[start:stop].T
        data = _CODEC.compress(planes.ravel(), asbytes=True)
        segments.append(_HEADER.pack(stop - start, width, len(data)) + data)
    return segments


def _iter_packet_arrays(packet: memoryview) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(packet):
        count, width, size = _HEADER.unpack_from(packet, offset)
        offset += _HEADER.size + size
        data = _CODEC.decompress(
            packet[offset - size : offset], count * width, asbytes=True
        )
        values = raw = np.frombuffer(data, np.uint8)
        if 1 < width < 8:
            values = np.empty_like(raw)
            for plane in range(width):
                values[plane::width] = raw[plane * count : (plane + 1) * count]
        yield values.view(f"<u{width}")
