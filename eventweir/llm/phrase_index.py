"""Positional inverted index and phrase search over a corpus.

The index is partitioned by document, as in a search engine: each block of texts becomes a segment
with a posting list per term. It is built without a shuffle, and posting lists are bounded by the
segment size, even for frequent terms. A search fetches only the lists of its query terms. In each
segment it starts from a phrase's rarest term and intersects the offset-adjusted lists in order of
increasing frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from eventweir.llm.arrays import (
    to_arrow_binary,
    arrow_to_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_weight,
)
from eventweir.llm.frames import (
    Columns,
    ddl_to_arrow_schema,
    iter_blocks,
    map_batches,
    checkpoint_table,
    select_text_columns,
    write_table,
)
from eventweir.llm.words import WORD_CHAR_PATTERN, split_words
from eventweir.session import materialize, scratch_path, ship_library

# Each row is a term's posting list (32-bit deltas) or, if the term is empty, document metadata.
INDEX_SCHEMA = (
    "segment long, term binary, gaps binary, ordinal int, doc_id long, n_words long"
)
MATCHES_SCHEMA = (
    "segment long, ordinal int, doc_id long, item_id string, start long, stop long"
)

SEGMENT_BYTES = 8 << 20

# Approximate text size of a block of phrases. Blocks are broadcast one at a time.
PHRASE_BLOCK_BYTES = 8 << 20

_CANDIDATES_PER_BATCH = 1 << 18
_DOCUMENT_TERM = b""


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. Words are ASCII-lowercased runs of letters, digits and non-ASCII text."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index ``documents`` and write to a new ``path``, by default in shared scratch storage.

        Every row is a separate document, including duplicates and rows with a null id. A null text
        has no words, and a text longer than ``segment_bytes`` gets its own segment. Other columns
        are ignored.
        """
        rows = map_batches(
            select_text_columns(documents),
            partial(_build_segments, segment_bytes),
            INDEX_SCHEMA,
        )
        return cls(
            write_table(rows, path or scratch_path(rows.sparkSession, "phrase-index"))
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` per document, keyed by ``segment`` and ``ordinal``."""
        rows = self.rows.where(col("ordinal").isNotNull())
        return rows.select("segment", "ordinal", "doc_id", "n_words")

    def find(
        self,
        phrases: DataFrame,
        window_size: int | None = None,
        slop: int = 0,
        block_bytes: int = PHRASE_BLOCK_BYTES,
    ) -> DataFrame:
        """Search for ``phrases`` (``item_id``, ``text``) and return ``MATCHES_SCHEMA`` rows.

        If ``window_size`` is set, longer phrases are split into sliding windows of that many words,
        each searched independently. An occurrence has the words in order, with at most ``slop``
        intervening words in total. A match is a maximal document span covered by one phrase's
        occurrences, from word ``start`` to ``stop`` (exclusive). A phrase without words matches
        nothing, and duplicate phrase rows are searched once.
        """
        ship_library(phrases.sparkSession)
        item_id = col("item_id").cast("string")
        text = col("text").cast("string")
        phrases = materialize(phrases.select(item_id, text).distinct())
        row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
        num_blocks = 1 + (phrases.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        matches = (
            self._search(phrases.where(block_id == n), window_size, slop)
            for n in range(num_blocks)
        )
        return reduce(DataFrame.union, matches)

    def _search(
        self, phrases: DataFrame, window_size: int | None, slop: int
    ) -> DataFrame:
        spark = phrases.sparkSession
        terms, windows = _PhraseWindows.of(phrases.toArrow(), window_size)
        term_codes = pa.table(
            {
                "term": [_DOCUMENT_TERM, *terms.to_pylist()],
                "code": np.arange(-1, len(terms)),
            }
        )
        index_rows = self.rows.join(
            broadcast(spark.createDataFrame(term_codes)), "term"
        ).drop("term")
        broadcast_windows = spark.sparkContext.broadcast(windows)
        search = partial(
            _search_segment,
            broadcast_windows,
            slop,
            ddl_to_arrow_schema(MATCHES_SCHEMA),
        )
        matches = index_rows.groupBy("segment").applyInArrow(
            lambda rows: search(rows), MATCHES_SCHEMA
        )
        matches = checkpoint_table(matches, "matches")
        broadcast_windows.destroy()
        return matches


@dataclass(frozen=True)
class _PhraseWindows:
    """Dictionary-encoded sliding windows over the query phrases.

    Window ``w`` belongs to ``item_ids[items[w]]`` and has terms ``codes[starts[w]:][:lengths[w]]``.
    """

    item_ids: pa.Array
    term_count: int
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, phrases: pa.Table, window_size: int | None
    ) -> tuple[pa.Array, _PhraseWindows]:
        """Return the distinct terms and the sliding windows of ``phrases``."""
        words = split_words(phrases["text"], WORD_CHAR_PATTERN)
        codes, terms = words.dictionary()
        lengths = np.minimum(words.counts, window_size) if window_size else words.counts
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = lengths_to_segment_ids(counts)
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
        columns = (
            column.astype(np.int32) for column in (codes, items, starts, lengths[items])
        )
        return terms, cls(phrases["item_id"].combine_chunks(), len(terms), *columns)


class _Postings:
    """A segment's fetched posting lists as one sorted array of ``term code << 32 | position``."""

    def __init__(self, posting_lists: pa.Table, term_count: int):
        posting_lists = posting_lists.sort_by("code")
        data, offsets = arrow_to_bytes(posting_lists["gaps"])
        codes = posting_lists["code"].to_numpy()
        sizes = np.diff(offsets) // 4
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        entries = prefix_sums[1:] + np.repeat(
            (codes << 32) - prefix_sums[offsets[:-1] // 4], sizes
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)
        self.frequencies = np.zeros(term_count, np.int64)
        self.frequencies[codes] = sizes
        self._firsts = lengths_to_offsets(self.frequencies)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._entries[concat_ranges(self._firsts[codes], self.frequencies[codes])]
            & 0xFFFFFFFF
        )

    def next_position(self, codes: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_positions``, or a value past any segment."""
        term_prefixes = codes.astype(np.int64) << 32
        return (
            self._entries[np.searchsorted(self._entries, term_prefixes + min_positions)]
            - term_prefixes
        )


def _build_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield index rows. Positions are segment-relative, with one skipped after each document."""
    first_segment = TaskContext.get().partitionId() << 32
    for segment, block in enumerate(iter_blocks(batches, segment_bytes), first_segment):
        words = split_words(block["text"], WORD_CHAR_PATTERN)
        yield {
            "segment": np.full(len(block), segment),
            "term": [_DOCUMENT_TERM] * len(block),
            "ordinal": np.arange(len(block)),
            "doc_id": block["doc_id"],
            "n_words": words.counts,
        }
        codes, terms = words.dictionary()
        entries = np.sort(
            codes << 32 | np.arange(len(codes)) + lengths_to_segment_ids(words.counts)
        )
        positions = entries.astype("<u4")
        offsets = lengths_to_offsets(np.bincount(codes))
        gaps = positions - np.roll(positions, 1)
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        yield {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "gaps": to_arrow_binary(gaps, offsets),
        }


def _search_segment(
    shared: Broadcast, slop: int, fields: pa.Schema, rows: pa.Table
) -> pa.Table:
    windows = shared.value
    documents = rows.filter(rows["ordinal"].is_valid()).sort_by("ordinal")
    doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy() + 1)
    postings = _Postings(rows.filter(rows["ordinal"].is_null()), windows.term_count)

    starts, stops = np.zeros((2, 0), np.int64)
    for window_ids, start, stop in _find_occurrences(windows, postings, slop):
        within_doc = stop < doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        item_prefix = windows.items[window_ids].astype(np.int64) << 32
        starts, stops = _merge_intervals(
            np.append(starts, (item_prefix + start)[within_doc]),
            np.append(stops, (item_prefix + stop)[within_doc]),
        )
    ordinals = np.searchsorted(doc_offsets, starts & 0xFFFFFFFF, "right") - 1
    matches = {
        **{
            name: documents[name].take(ordinals)
            for name in ("segment", "ordinal", "doc_id")
        },
        "item_id": windows.item_ids.take(starts >> 32),
        "start": (starts & 0xFFFFFFFF) - doc_offsets[ordinals],
        "stop": (stops & 0xFFFFFFFF) - doc_offsets[ordinals],
    }
    return pa.table(matches, fields)


def _find_occurrences(
    windows: _PhraseWindows, postings: _Postings, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window id, start and stop of every occurrence, in bounded batches."""
    cumulative_missing = lengths_to_offsets(postings.frequencies[windows.codes] == 0)
    has_all_terms = (
        cumulative_missing[windows.starts + windows.lengths]
        == cumulative_missing[windows.starts]
    )
    for length in np.unique(windows.lengths[has_all_terms]):
        same_length_ids = np.flatnonzero(has_all_terms & (windows.lengths == length))
        for window_ids in np.array_split(
            same_length_ids, 1 + len(same_length_ids) * length // _CANDIDATES_PER_BATCH
        ):
            terms = windows.codes[windows.starts[window_ids, None] + np.arange(length)]
            candidate_counts = postings.frequencies[terms].min(axis=1) * (slop + 1)
            for batch_slice in slice_by_weight(candidate_counts, _CANDIDATES_PER_BATCH):
                phrase_ids, start, stop = _intersect_postings(
                    terms[batch_slice], postings, slop
                )
                yield window_ids[batch_slice][phrase_ids], start, stop


def _intersect_postings(
    terms: np.ndarray, postings: _Postings, slop: int
) -> tuple[np.ndarray, ...]:
    """Match each row of ``terms`` as a phrase by intersecting posting lists, rarest term first."""
    frequency_order = np.argsort(postings.frequencies[terms], axis=1, kind="stable")
    rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
    phrase_ids = lengths_to_segment_ids(postings.frequencies[rarest_terms])
    latest_start = postings.positions(rarest_terms) - frequency_order[phrase_ids, 0]
    start = (latest_start[:, None] - np.arange(slop + 1)).ravel()
    phrase_ids = np.repeat(phrase_ids, slop + 1)[start >= 0]
    start = start[start >= 0]
    for offsets in frequency_order.T[1:]:
        expected_pos = start + offsets[phrase_ids]
        within_slop = (
            postings.next_position(terms[phrase_ids, offsets[phrase_ids]], expected_pos)
            <= expected_pos + slop
        )
        phrase_ids = phrase_ids[within_slop]
        start = start[within_slop]
    if not slop:
        return phrase_ids, start, start + terms.shape[1]
    # Each term is within slop of its expected position. Scan in order to verify and find the end.
    stop, limit = start, start + terms.shape[1] + slop
    for codes in terms.T:
        stop = np.minimum(postings.next_position(codes[phrase_ids], stop), limit) + 1
    is_match = (stop <= limit) & (
        postings.next_position(terms[phrase_ids, 0], start) == start
    )
    return phrase_ids[is_match], start[is_match], stop[is_match]


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]
