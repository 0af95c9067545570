"""Run a tokenizer as a compiled transducer, vectorized over thousands of text chunks.

Each transition of :class:`~eventweir.llm.bpe_machine.BpeMachine` is compiled lazily into a lookup
table that gives the next state and the number of tokens emitted. Texts are split into short chunks
that all advance in lockstep. Every chunk yields a map from its possible entry states to its exit
state and token count, and a parallel prefix scan composes these maps
(Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from eventweir.llm.arrays import arrow_to_bytes, lengths_to_offsets, concat_ranges
from eventweir.llm.bpe_machine import END_OF_TEXT_BYTE, START_STATE, BpeMachine, State

CHUNK_BYTES = 128
WINDOW_CHUNKS = 8192

# Few of a state's 256 transitions are ever used, so the table is a two-level lookup by nibble,
# with 16 cells per row. When the table fills up, it is cleared and recompiled.
TABLE_ROWS = 1 << 20

# Number of preceding bytes used to predict a chunk's entry state. Tokens rarely depend on more.
_LOOK_BACK = 16


@dataclass
class TokenizerSource:
    """Broadcastable wrapper around a tokenizer's JSON ``definition``.

    A worker caches a broadcast value for as long as its tasks use it, so later tasks of a job reuse
    the transitions compiled by earlier ones. The table is freed when the worker moves to other work.
    """

    definition: str

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(BpeMachine(self.definition))


class _TableFullError(Exception):
    pass


class Transducer:
    """Encodes valid UTF-8 texts and counts their tokens exactly as the machine's tokenizer does."""

    def __init__(self, machine: BpeMachine, table_rows: int = TABLE_ROWS):
        if table_rows < 4 * CHUNK_BYTES:
            raise ValueError("the table must hold the states of at least one chunk")
        self._machine = machine
        self._cells = 16 * table_rows
        self._clear()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing the tokens."""
        chunks, chunk_offsets = _split_into_padded_chunks(texts)
        token_offsets = np.zeros(len(chunks) + 1, np.int64)
        for start, prefix_sums, _ in self._windows(chunks):
            token_offsets[start : start + len(prefix_sums)] = (
                token_offsets[start] + prefix_sums
            )
        return np.diff(token_offsets[chunk_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        chunks, chunk_offsets = _split_into_padded_chunks(texts)
        token_offsets = np.zeros(len(chunks) + 1, np.int64)
        ids = []
        for start, prefix_sums, transitions in self._windows(chunks):
            token_offsets[start : start + len(prefix_sums)] = (
                token_offsets[start] + prefix_sums
            )
            transitions = transitions.T.ravel()
            counts = np.take(self._emitted, transitions)
            emitting = np.flatnonzero(counts > 0)
            indices = concat_ranges(
                np.take(self._first_id, transitions[emitting]), counts[emitting]
            )
            ids.append(np.take(self._ids, indices))
        return np.concatenate(ids), token_offsets[chunk_offsets]

    def _windows(
        self, chunks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start index, cumulative token counts and transitions of each chunk window."""
        state = START_STATE
        start = 0
        window_size = WINDOW_CHUNKS
        while start < len(chunks):
            columns = np.ascontiguousarray(chunks[start : start + window_size].T)
            try:
                keys, exit_keys, transitions = self._state_maps(
                    columns, self._row(state)
                )
            except _TableFullError:
                self._clear()
                window_size = max(1, columns.shape[1] // 2)
                continue
            counts = np.take(self._emitted, transitions).sum(axis=0, dtype=np.int64)
            order = np.argsort(keys)
            successors = order[np.searchsorted(keys[order], exit_keys) % len(keys)]
            path, prefix_sums = _prefix_scan(successors, counts, columns.shape[1])
            yield start, prefix_sums, transitions[:, path]
            state = self._states[(exit_keys[path[-1]] & 0xFFFFFFFF) >> 4]
            start += columns.shape[1]

    def _state_maps(
        self, columns: np.ndarray, entry_row: int
    ) -> tuple[np.ndarray, ...]:
        """Speculatively run each chunk from every observed exit state of the previous chunk.

        Each map entry has a key, ``chunk << 32 | row of its entry state``, the key of its successor
        in the next chunk, and its transitions. The first entry corresponds to ``entry_row``.
        """
        num_chunks = columns.shape[1]
        predicted = self._run(
            columns[-_LOOK_BACK:, :-1], np.full(num_chunks - 1, self._row(START_STATE))
        )[0]
        predicted = np.concatenate([[entry_row], predicted])
        pending = np.arange(num_chunks) << 32 | predicted
        lookahead = 1
        keys = np.empty(0, np.intp)
        exit_keys = np.empty(0, np.intp)
        all_transitions = []
        while len(pending):
            chunk_ids = pending >> 32
            rows, transitions = self._run(
                columns.take(chunk_ids, axis=1), pending & 0xFFFFFFFF
            )
            reached = (chunk_ids + 1) << 32 | rows
            keys = np.concatenate([keys, pending])
            exit_keys = np.concatenate([exit_keys, reached])
            all_transitions.append(transitions)
            # In periodic text the same misprediction repeats across chunks, so propagate each
            # correction to a growing range of later chunks that had the same prediction.
            unseen = np.setdiff1d(reached[chunk_ids + 1 < num_chunks], keys)
            next_chunks = np.minimum(
                (unseen >> 32)[:, None] + np.arange(lookahead), num_chunks - 1
            )
            matches = predicted[next_chunks] == predicted[unseen >> 32][:, None]
            pending = np.setdiff1d(
                (next_chunks << 32 | (unseen & 0xFFFFFFFF)[:, None])[matches], keys
            )
            lookahead = min(
                2 * lookahead,
                max(1, 64 * num_chunks // max(1, len(pending))),
                num_chunks,
            )
        return keys, exit_keys, np.concatenate(all_transitions, axis=1)

    def _run(
        self, columns: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all chunks byte by byte and return their final state rows and transitions."""
        table = self._table
        transitions = np.empty(columns.shape, np.int32)
        for step, (high, low) in enumerate(zip(columns >> 4, columns & 15)):
            transitions[step] = table.take(table.take(rows + high) + low)
            if not transitions[step].all():
                misses = np.flatnonzero(transitions[step] == 0)
                pairs = zip(rows[misses].tolist(), columns[step, misses].tolist())
                transitions[step, misses] = [
                    self._transition(row, byte) for row, byte in pairs
                ]
            rows = np.take(self._target, transitions[step])
        return rows, transitions

    def _transition(self, row: int, byte: int) -> int:
        """Return a transition's id, compiling the transition on first use."""
        table = self._table.data
        branch = row + (byte >> 4)
        if not table[branch]:
            table[branch] = self._new_row(None)
        cell = table[branch] + (byte & 15)
        if not table[cell]:
            state, ids = self._machine.step(self._states[row >> 4], byte)
            self._target.append(self._row(state))
            self._emitted.append(len(ids))
            self._first_id.append(len(self._ids))
            self._ids.extend(ids)
            table[cell] = len(self._target) - 1
        return table[cell]

    def _row(self, state: State) -> int:
        """Return the table offset of a state's row, allocating the row if needed."""
        return self._rows.get(state) or self._rows.setdefault(
            state, self._new_row(state)
        )

    def _new_row(self, state: State | None) -> int:
        row = 16 * len(self._states)
        if row == self._cells:
            raise _TableFullError
        self._states.append(state)
        return row

    def _clear(self) -> None:
        """Reset the table. Row 0 stays empty, and transition 0 is the "not compiled" sentinel."""
        self._table = np.zeros(self._cells, np.int32)
        self._states: list[State | None] = [None]
        self._rows: dict[State, int] = {}
        self._target, self._first_id = array("i", [0]), array("i", [0])
        self._emitted, self._ids = array("i", [0]), array("I", [0])


def _split_into_padded_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size chunks padded with ``END_OF_TEXT_BYTE``, and each text's chunk offset."""
    data, offsets = arrow_to_bytes(texts)
    chunk_offsets = lengths_to_offsets(np.diff(offsets) // CHUNK_BYTES + 1)
    chunks = np.full(chunk_offsets[-1] * CHUNK_BYTES, END_OF_TEXT_BYTE, np.uint8)
    for dest, start, stop in zip(chunk_offsets * CHUNK_BYTES, offsets, offsets[1:]):
        chunks[dest : dest + stop - start] = data[start:stop]
    return chunks.reshape(-1, CHUNK_BYTES), chunk_offsets


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the path of map entries from entry 0, and the token counts before each and in total.

    Uses pointer doubling: each round composes all maps with their successors so that they span
    twice as many chunks, and doubles the length of the resolved prefix.
    """
    path = np.zeros(1, np.intp)
    prefix_sums = np.zeros(1, np.int64)
    while len(path) <= chunks:
        prefix_sums = np.concatenate([prefix_sums, prefix_sums + counts[path]])
        path = np.concatenate([path, successors[path]])
        counts = counts + counts[successors]
        successors = successors[successors]
    return path[:chunks], prefix_sums[: chunks + 1]
