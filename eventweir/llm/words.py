"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from eventweir.llm.arrays import (
    to_arrow_binary,
    arrow_to_bytes,
    chain,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)

# Character classes for word bytes, applied after lowercasing. Neither splits on non-ASCII bytes.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Longer words are hashed individually; hashing of the rest is vectorized, eight bytes at a time.
_LONG_WORD_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:][:lengths[i]]``; text ``t`` has ``counts[t]`` words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.lengths
        prefixes = uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = chain(mix_hash64(lengths.astype(np.uint64)), prefixes)
        pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD_BYTES))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending = pending[lengths[pending] > offset]
            mask = _BYTE_PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = chain(
                hashes[pending], uint64_view[self.starts[pending] + offset] & mask
            )
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[index]]
            )
        return hashes

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning codes and the distinct words as Arrow binaries."""
        codes, unique_hashes = pd.factorize(
            self.hashes(), size_hint=len(self.starts) // 4
        )
        indices = np.empty(len(unique_hashes), np.intp)
        indices[codes] = np.arange(len(codes))
        lengths = self.lengths[indices]
        values = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return codes, to_arrow_binary(values, lengths_to_offsets(lengths))


def split_words(texts: pa.Array, byte_pattern: str) -> Words:
    """Lowercase ASCII letters and find maximal runs of ``byte_pattern``. Nulls yield no words."""
    buffer, offsets = arrow_to_bytes(texts)
    # A space before each text separates words; trailing padding keeps 8-byte reads in bounds.
    slices = (buffer[start:stop] for start, stop in zip(offsets[:-1], offsets[1:]))
    data = b" ".join([b"", *slices, b" " * 8]).lower()
    lookup_table = bytes(bool(re.match(byte_pattern, chr(byte))) for byte in range(256))
    is_word_byte = np.frombuffer(data.translate(lookup_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return Words(data, starts, boundaries[1::2] - starts, counts)
