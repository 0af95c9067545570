"""Subword segmentation lattices and the forward-backward algorithm, vectorised across words."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from eventweir.llm.arrays import (
    arrow_to_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class Vocabulary:
    """A trie of byte-level pieces. Ids 0-255 are the single bytes, so any word can be segmented.

    Words contain only a leading space, so pieces with a space elsewhere are excluded.
    """

    def __init__(self, pieces: Iterable[bytes]):
        multibyte = (
            piece
            for piece in pieces
            if len(piece) > 1 and re.fullmatch(rb" ?\S+", piece)
        )
        self.pieces = [
            *(bytes([byte]) for byte in range(256)),
            *dict.fromkeys(multibyte),
        ]
        node_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        for piece in self.pieces:
            for length in range(2, len(piece)):
                node_ids.setdefault(piece[:length], len(node_ids))
        # The lowest node ids are the piece ids. Branch ``i`` leads to node ``256 + i``.
        self._branches = pd.Index(
            [node_ids[path[:-1]] << 8 | path[-1] for path in node_ids if len(path) > 1],
            np.int64,
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has one Base64-encoded piece and its rank per line."""
        return cls(map(base64.b64decode, Path(path).read_bytes().split()[::2]))

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return start, inclusive end and piece id of each match within ``max_lengths[start]``."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        results = []
        length = 1
        while len(starts):
            terminal = np.flatnonzero(nodes < len(self))
            results.append(
                (starts[terminal], starts[terminal] + (length - 1), nodes[terminal])
            )
            extendable = np.flatnonzero(max_lengths[starts] > length)
            starts = starts[extendable]
            branches = self._branches.get_indexer(
                nodes[extendable] << 8 | data[starts + length]
            )
            matched = np.flatnonzero(branches >= 0)
            starts = starts[matched]
            nodes = branches[matched] + 256
            length = length + 1
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Segmentation lattice for non-empty words: one node per byte boundary, one edge per match."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = arrow_to_bytes(words)
        lengths = np.diff(offsets)
        word_ids = lengths_to_segment_ids(lengths)
        remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
        starts, ends, self.pieces = vocabulary.matches(data, remaining_bytes)
        self.words = word_ids[starts]
        self._sources, self._targets = starts + self.words, ends + self.words + 1
        self._depths = concat_ranges(0, lengths + 1)
        self._heights = np.repeat(lengths, lengths + 1) - self._depths

    def log_probabilities(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log probability for each column of ``piece_log_probs``."""
        return self._forward(piece_log_probs)[self._heights == 0]

    def usage(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability of being in its word's segmentation."""
        forward = self._forward(piece_log_probs)
        backward = _compute_forward_log_probs(
            self._heights, self._targets, self._sources, self.pieces, piece_log_probs
        )
        edge_log_probs = (
            forward[self._sources]
            + piece_log_probs[self.pieces]
            + backward[self._targets]
        )
        return np.exp(edge_log_probs - forward[self._heights == 0][self.words])

    def _forward(self, piece_log_probs: np.ndarray) -> np.ndarray:
        return _compute_forward_log_probs(
            self._depths, self._sources, self._targets, self.pieces, piece_log_probs
        )


def _compute_forward_log_probs(
    levels: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    pieces: np.ndarray,
    piece_log_probs: np.ndarray,
) -> np.ndarray:
    """Run the forward algorithm: log-sum-exp over all paths from a level-0 node to each node.

    Nodes are renumbered by level, so each step processes one contiguous slice for all words.
    """
    level_order = np.argsort(
        levels.astype(np.min_scalar_type(levels.max())), kind="stable"
    )
    rank = np.empty(len(levels), np.intp)
    rank[level_order] = np.arange(len(levels))
    edge_keys = np.sort(rank[targets] << 32 | np.arange(len(targets)))
    edge_order = edge_keys & 0xFFFFFFFF
    targets = edge_keys >> 32
    sources = rank[sources[edge_order]]
    pieces = pieces[edge_order]
    edge_offsets = lengths_to_offsets(np.bincount(targets, minlength=len(levels)))
    level_offsets = lengths_to_offsets(np.bincount(levels)).tolist()

    log_probs = np.zeros((len(levels), *piece_log_probs.shape[1:]))
    for start, stop in zip(level_offsets[1:], level_offsets[2:]):
        in_edges = slice(edge_offsets[start], edge_offsets[stop])
        path_log_probs = log_probs.take(
            sources[in_edges], axis=0
        ) + piece_log_probs.take(pieces[in_edges], axis=0)
        log_probs[start:stop] = np.logaddexp.reduceat(
            path_log_probs, edge_offsets[start:stop] - in_edges.start
        )
    return log_probs.take(rank, axis=0)
