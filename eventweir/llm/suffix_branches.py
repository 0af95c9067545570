"""Probabilistic suffix tree contexts that are too numerous to broadcast.

A *branch* is the subtree rooted at a context that extends a broadcast state by one preceding token.
Branches are never frequent, so all occurrences of one go to a single shard, which can count, test
and score it independently. Within a shard, context ids are assigned per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from eventweir.llm.arrays import (
    max_bit_length,
    lengths_to_offsets,
    lengths_to_segment_ids,
    hash_pairs,
    find_run_offsets,
    mix_hash64,
    sort_pairs,
)
from eventweir.llm.packets import pack, unpack
from eventweir.llm.suffix_states import States, compute_discounted_probs

# A token with its history needs several times the memory of a count, so these shards are smaller.
_SHARDS_PER_COUNT_SHARD = 4


class Histories(NamedTuple):
    """Tokens with their longest matching state and the symbols preceding that state.

    ``older`` has one column per preceding symbol, padded with 0. ``tags`` holds metadata columns
    for each token's text. During training, the first tag is 1 if the text is in the training set.
    """

    symbols: np.ndarray
    states: np.ndarray
    older: Sequence[np.ndarray]
    tags: Sequence[np.ndarray]

    @staticmethod
    def of(columns: Sequence[np.ndarray], depth: int) -> Histories:
        symbols, states, *rest = columns
        return Histories(symbols, states, rest[:depth], rest[depth:])

    def columns(self) -> list[np.ndarray]:
        return [self.symbols, self.states, *self.older, *self.tags]

    def admitted(self, min_count: int) -> Histories:
        """Truncate histories to contexts with at least ``min_count`` training occurrences.

        Expects complete branches, and drops those below the threshold.
        """
        nodes, frequent = _extend_contexts(
            self.states, self.older[0], self.tags[0], min_count
        )
        # Sorting by branch makes the columns compress much better.
        nodes, rows = sort_pairs(nodes, frequent)
        positions = np.arange(len(rows))
        older = [self.older[0][rows]]
        tags = [column[rows] for column in self.tags]
        for column in self.older[1:]:
            oldest = column[rows[positions]]
            nodes, frequent = _extend_contexts(
                nodes, oldest, tags[0][positions], min_count
            )
            positions = positions[frequent]
            older.append(np.zeros(len(rows), column.dtype))
            older[-1][positions] = oldest[frequent]
        return Histories(self.symbols[rows], self.states[rows], older, tags)


def assign_branch_shards(
    tree: States, states: np.ndarray, prev_symbols: np.ndarray
) -> np.ndarray:
    """Return the shard id of each branch, keyed on its state and the preceding symbol."""
    hash32 = mix_hash64(hash_pairs(states, prev_symbols)) >> np.uint64(32)
    return hash32.view(np.int64) * (tree.shards * _SHARDS_PER_COUNT_SHARD) >> 32


class _Level(NamedTuple):
    """One tree level: contexts that prepend an ``oldest`` symbol to their ``parents``.

    For each observed (context, next symbol) pair, ``owners`` holds the context id (sorted), ``own``
    the probability in that context and ``shorter`` the probability in its parent. ``pairs`` holds
    the pair id for each token position in ``places``.
    """

    parents: np.ndarray
    oldest: np.ndarray
    followers: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    shorter: np.ndarray
    places: np.ndarray
    pairs: np.ndarray


class GrownBranches(NamedTuple):
    """Contexts built from the tokens in ``seen``.

    ``kept`` has one mask per level, selecting the divergent contexts and their suffixes.
    """

    seen: Histories
    levels: Sequence[_Level]
    kept: Sequence[np.ndarray]

    def states(self) -> np.ndarray:
        """Return the distinct states extended by a retained context."""
        return np.unique(self.levels[0].parents[self.kept[0]]).astype(np.int32)

    def changes(self) -> np.ndarray:
        """Compute :meth:`Branches.changes` for the tokens in ``seen``, without lookups."""
        result = np.zeros(len(self.seen.symbols))
        for level, mask in zip(self.levels, self.kept):
            log_ratios = np.log10(
                np.where(mask[level.owners], level.own / level.shorter, 1)
            )
            result[level.places] += log_ratios[level.pairs]
        return result

    def packet(self) -> bytes:
        """Serialize the retained contexts.

        Their probabilities can be recomputed from the stored counts and state probabilities.
        """
        columns = []
        for depth, (level, mask) in enumerate(zip(self.levels, self.kept)):
            pairs = np.flatnonzero(mask[level.owners] & (level.counts > 0))
            if depth:
                parents = (np.cumsum(self.kept[depth - 1]) - 1)[level.parents]
            else:
                codes, state_probs = pd.factorize(level.shorter[pairs])
                parents, columns = level.parents, [state_probs.view(np.uint64), codes]
            pair_positions = level.places[find_run_offsets(level.pairs)[pairs]]
            columns += [
                column[mask] for column in (parents, level.oldest, level.followers)
            ]
            columns += [self.seen.symbols[pair_positions], level.counts[pairs]]
        return pack(columns)


def grow_branches(
    histories: Histories,
    pairs: np.ndarray,
    probs: Sequence[np.ndarray],
    discount: float,
    min_divergence: float,
) -> GrownBranches:
    """Count every context in ``histories`` and test its divergence from its parent.

    ``pairs`` holds each token's (state, symbol) pair id. ``probs`` has two rows: each pair's
    probability and its leave-one-out probability.
    """
    positions, parents, levels, keep_masks = (
        np.arange(len(histories.symbols)),
        histories.states,
        [],
        [],
    )
    for column in histories.older:
        oldest = column[positions]
        active = np.flatnonzero(oldest > 0)
        positions, parents, pairs, oldest = (
            arr[active] for arr in (positions, parents, pairs, oldest)
        )
        (nodes, node_rows), bits = factorize_pairs(parents, oldest), max_bit_length(
            pairs
        )
        keys, positions = sort_pairs(nodes << bits | pairs, positions)
        offsets = find_run_offsets(keys)
        train_cumsum = lengths_to_offsets(histories.tags[0][positions])
        pairs, counts = lengths_to_segment_ids(np.diff(offsets)), np.diff(
            train_cumsum[offsets]
        )
        unique_keys = keys[offsets[:-1]]
        context_ids, parent_pairs = unique_keys >> bits, unique_keys & (1 << bits) - 1
        totals = np.bincount(context_ids, counts)
        followers = np.bincount(context_ids, counts > 0).astype(np.intp)
        stats, parent_probs = (totals[context_ids], followers[context_ids]), [
            row[parent_pairs] for row in probs
        ]
        probs = [
            compute_discounted_probs(
                counts, *stats, parent_probs[held_out], discount, held_out
            )
            for held_out in (0, 1)
        ]
        ratios = np.divide(
            probs[1], parent_probs[1], out=np.ones(len(counts)), where=counts > 0
        )
        pair_fields = context_ids, counts, probs[0], parent_probs[0], positions, pairs
        levels.append(
            _Level(parents[node_rows], oldest[node_rows], followers, *pair_fields)
        )
        keep_masks.append(
            np.bincount(context_ids, counts * np.log(ratios)) > min_divergence * totals
        )
        parents = keys >> bits

    for depth in reversed(range(1, len(levels))):
        keep_masks[depth - 1][levels[depth].parents[keep_masks[depth]]] = True
    return GrownBranches(histories, levels, keep_masks)


class Branches:
    """Lookup tables deserialized from a :meth:`GrownBranches.packet`."""

    def __init__(self, packet: bytes, discount: float):
        state_probs, codes, *columns = unpack(packet)
        self._in_states = state_probs.astype(np.uint64).view(float).take(codes)
        self._levels = []
        while columns:
            parents, oldest, followers, symbols, counts, *columns = columns
            context_ids = lengths_to_segment_ids(followers.astype(np.intp))
            counts = counts.astype(float)
            totals = np.bincount(context_ids, counts)
            context_index = pd.Index(hash_pairs(parents, oldest))
            pair_index = pd.Index(hash_pairs(context_ids, symbols))
            backoffs = followers / totals * discount
            discounted = np.maximum(counts - discount, 0)
            self._levels.append(
                (context_index, backoffs, pair_index, discounted / totals[context_ids])
            )

    def changes(self, histories: Histories) -> np.ndarray:
        """Return each token's log10 probability delta: longest retained context minus state."""
        positions = np.arange(len(histories.symbols))
        nodes = histories.states
        factors = np.ones(len(positions))
        state_probs = np.zeros(len(positions))
        for depth, (context_index, backoffs, pair_index, discounted_probs) in enumerate(
            self._levels
        ):
            nodes = context_index.get_indexer(
                hash_pairs(nodes, histories.older[depth][positions])
            )
            matched = np.flatnonzero(nodes >= 0)
            positions = positions[matched]
            nodes = nodes[matched]
            factors[positions] *= backoffs[nodes]
            pair_ids = pair_index.get_indexer(
                hash_pairs(nodes, histories.symbols[positions])
            )
            matched = np.flatnonzero(pair_ids >= 0)
            hit_positions = positions[matched]
            pair_ids = pair_ids[matched]
            # A symbol seen in a context also occurs in its suffixes, so it matches at the first level.
            if not depth:
                state_probs[hit_positions] = self._in_states[pair_ids]
            factors[hit_positions] += (
                discounted_probs[pair_ids] / state_probs[hit_positions]
            )
        return np.log10(factors)


def factorize_pairs(
    nodes: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each (node, symbol) pair and one input position per code."""
    codes, uniques = pd.factorize(hash_pairs(nodes, symbols), size_hint=len(nodes) // 2)
    positions = np.empty(len(uniques), np.intp)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def _extend_contexts(
    nodes: np.ndarray, oldest: np.ndarray, is_train: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend contexts by one symbol and return the ids and positions of the frequent ones.

    A context is frequent if it has at least ``min_count`` training occurrences.
    """
    codes, _ = pd.factorize(hash_pairs(nodes, oldest))
    frequent = np.flatnonzero(
        (np.bincount(codes, is_train) >= min_count)[codes] & (oldest > 0)
    )
    return codes[frequent], frequent
