"""Frequent nodes of a probabilistic suffix tree and their sharded next-word counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from eventweir.llm.arrays import (
    max_bit_length,
    chain,
    lengths_to_offsets,
    hash_pairs,
    concat_ranges,
    find_run_offsets,
    mix_hash64,
    sort_pairs,
)
from eventweir.llm.packets import pack, unpack
from eventweir.llm.words import NON_WHITESPACE_PATTERN, split_words

# End-of-text marker, also used as the context of a text's first word. Like any word hash, it is
# greater than every state id.
END_TOKEN = np.uint64(2**64 - 1)
ROOT = 0


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with ``END_TOKEN`` after each text, and the token count per text."""
    words = split_words(texts, NON_WHITESPACE_PATTERN)
    return (
        np.insert(words.hashes(), lengths_to_offsets(words.counts)[1:], END_TOKEN),
        words.counts + 1,
    )


def compute_discounted_probs(
    counts: np.ndarray,
    totals: np.ndarray,
    followers: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
    held_out: int = 0,
) -> np.ndarray:
    """Compute pair probabilities by absolute discounting, interpolated with ``parent_probs``."""
    counts = counts - held_out
    totals = totals - held_out
    followers = followers - held_out * (counts == 0)
    mass = np.maximum(counts - discount, 0) + discount * followers * parent_probs
    return np.divide(mass, totals, out=parent_probs.copy(), where=totals > 0)


class Contexts:
    """Contexts for a block of tokens, extended backwards one token at a time."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        self._tokens = tokens
        self._before = concat_ranges(0, lengths)
        self._depth = 0
        self.places = np.arange(len(tokens))
        self.keys = np.zeros(len(tokens), np.uint64)

    def extend(self) -> np.ndarray:
        """Prepend a token to each context that has not reached the start of its text.

        Returns the previous keys of the extended contexts.
        """
        if self._depth:
            self.keep(self._before[self.places] >= self._depth)
        self._depth += 1
        parent_keys, self.keys = self.keys, chain(
            self.keys, self._tokens[self.places - self._depth]
        )
        return parent_keys

    def keep(self, selection: np.ndarray) -> None:
        selection = np.flatnonzero(selection)
        self.places, self.keys = self.places[selection], self.keys[selection]


class LocatedTokens(NamedTuple):
    """Each token's symbol and longest matching state, plus the length of each text.

    ``tags`` holds additional columns with one value per text.
    """

    symbols: np.ndarray
    states: np.ndarray
    lengths: np.ndarray
    tags: Sequence[np.ndarray] = ()


@dataclass(frozen=True)
class States:
    """Contexts indexed by state id, root first. Dropping the oldest token gives the parent.

    ``totals`` and ``followers`` hold each state's total and distinct next-token counts.
    A word that is itself a context is *common*: its symbol is that state's id, and its count is
    that state's total. Any other word uses its hash as its symbol.
    """

    keys: pd.Index
    parents: np.ndarray
    depths: np.ndarray
    shards: int
    totals: np.ndarray | None = None
    followers: np.ndarray | None = None

    def locate(self, tokens: np.ndarray, lengths: np.ndarray) -> LocatedTokens:
        """Map each token to its symbol and the longest suffix of its history that is a state."""
        contexts = Contexts(tokens, lengths)
        states = np.zeros(len(tokens), np.intp)
        for _ in range(self.depths.max()):
            contexts.extend()
            state_ids = self.keys.get_indexer(contexts.keys)
            matched = state_ids >= 0
            contexts.keep(matched)
            states[contexts.places] = state_ids.compress(matched)
        common_symbols = self._common_words(states)
        return LocatedTokens(
            common_symbols + tokens * (common_symbols == 0), states, lengths
        )

    def packed(self, tokens: LocatedTokens) -> bytes:
        """Serialize ``tokens``, omitting common words, which are recoverable from the next state."""
        rare_symbols = tokens.symbols.compress(self._common_words(tokens.states) == 0)
        return pack([rare_symbols, tokens.states, tokens.lengths, *tokens.tags])

    def unpacked(self, packet: bytes) -> LocatedTokens:
        """Deserialize a packet produced by :meth:`packed`."""
        rare_symbols, states, lengths, *tags = unpack(packet)
        states = states.astype(np.intp)
        symbols = self._common_words(states)
        symbols[np.flatnonzero(symbols == 0)] = rare_symbols
        return LocatedTokens(symbols, states, lengths.astype(np.intp), tags)

    def _common_words(self, states: np.ndarray) -> np.ndarray:
        """Recover the symbols of consecutive tokens from their states, with 0 for rare words."""
        return self._last_words.take(np.roll(states, -1))

    def shards_of(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the shard holding each symbol's counts for its state and that state's suffixes.

        Common words are salted with the preceding word so that frequent words do not skew a shard.
        """
        salt = np.where(
            symbols < len(self.keys), self._last_words[states], np.uint64(0)
        )
        hash32 = mix_hash64(symbols + (salt << np.uint64(32))) >> np.uint64(32)
        return (hash32 * np.uint64(self.shards) >> np.uint64(32)).view(np.int64)

    @cached_property
    def _last_words(self) -> np.ndarray:
        """The id of each state's one-word suffix."""
        suffixes = np.arange(len(self.keys))
        for _ in range(self.depths.max()):
            suffixes = np.where(
                self.depths[suffixes] > 1, self.parents[suffixes], suffixes
            )
        return suffixes.astype(np.uint64)

    def with_suffixes(self, counts: Counts) -> Iterator[Counts]:
        """Yield ``counts``, then the same counts for each shorter suffix of their states."""
        while len(counts.states):
            yield counts
            non_root = counts.states != ROOT
            parent_states = self.parents[counts.states[non_root]]
            counts = Counts(
                counts.symbols[non_root], parent_states, counts.counts[non_root]
            )


@dataclass(frozen=True)
class Counts:
    """Occurrence counts of (state, next symbol) pairs."""

    symbols: np.ndarray
    states: np.ndarray
    counts: np.ndarray

    @staticmethod
    def total(parts: list[Counts]) -> Counts:
        """Sum ``parts`` into one entry per pair, keeping each symbol's entries contiguous."""
        symbols, states, counts = (
            np.concatenate(column, dtype=dtype, casting="unsafe")
            for column, dtype in zip(
                zip(*map(Counts.columns, parts)), (np.uint64, int, int)
            )
        )
        codes, uniques = pd.factorize(symbols, size_hint=len(symbols) // 4)
        bits = max_bit_length(states)
        pairs, counts = sort_pairs(codes << bits | states, counts)
        run_ends = find_run_offsets(pairs)[1:] - 1
        pairs = pairs[run_ends]
        sums = np.diff(np.cumsum(counts)[run_ends], prepend=0)
        return Counts(uniques[pairs >> bits], pairs & (1 << bits) - 1, sums)

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.symbols, self.states, self.counts

    def of(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Look up the count of each pair, returning 0 for unseen pairs."""
        index, counts = self._lookup
        return counts[index.get_indexer(hash_pairs(states, symbols))]

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(hash_pairs(self.states, self.symbols)), np.append(
            self.counts, 0.0
        )


EMPTY_COUNTS = Counts(*np.zeros((3, 0), np.uint64))
