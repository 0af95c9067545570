"""Tests that sequence packing uses best fit, runs in bounded memory and preserves every token."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import jobs
from eventweir.llm.packing import (
    ID_BYTES,
    PackingOptions,
    Piece,
    pack_best_fit,
    pack_sequences,
)
from eventweir.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_texts,
    encode_text,
)

EOS_TOKEN_ID = 1


def pieces(lengths):
    return (
        Piece(doc_id, 0, size, bytes(ID_BYTES * size))
        for doc_id, size in enumerate(lengths)
    )


def get_packed_lengths(lengths, options):
    return [
        [piece.length for piece in w.pieces]
        for w in pack_best_fit(pieces(lengths), options)
    ]


def test_selects_best_fit_window_and_emits_fullest():
    options = PackingOptions(capacity=10, open_windows=2, max_padding=10)
    assert get_packed_lengths([5, 7, 2, 6, 4, 3], options) == [[7, 2], [6, 4], [5, 3]]


def test_splits_piece_to_avoid_exceeding_max_padding():
    assert get_packed_lengths(
        [6, 7], PackingOptions(capacity=10, open_windows=1, max_padding=3)
    ) == [[6, 4], [3]]


def test_breaks_window_ties_in_fifo_order():
    first_window, _ = pack_best_fit(pieces([6, 6, 4]), PackingOptions(capacity=10))
    assert [piece.doc_id for piece in first_window.pieces] == [0, 2]


@settings(derandomize=True)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4), st.integers(0, 20))
def test_buffer_is_bounded_and_no_tokens_are_lost(lengths, open_windows, max_padding):
    buffered_tokens = 0

    def iter_pieces():
        nonlocal buffered_tokens
        for piece in pieces(lengths):
            assert buffered_tokens <= 20 * open_windows
            buffered_tokens += piece.length
            yield piece

    for window in pack_best_fit(
        iter_pieces(), PackingOptions(20, open_windows, max_padding)
    ):
        assert 0 <= window.free == 20 - sum(piece.length for piece in window.pieces)
        buffered_tokens -= 20 - window.free
    assert buffered_tokens == 0


def test_tokens_round_trip_for_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(seed, seed)) for seed in range(120)
    ]
    options = PackingOptions(capacity=256, open_windows=4, max_padding=3)
    packed_df = pack_sequences(
        documents(spark, rows, 5),
        get_tokenizer_path(jobs.TOKENIZER),
        EOS_TOKEN_ID,
        options,
    )
    sequences = packed_df.toArrow().to_pylist()

    token_counts = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert (
            len(token_ids)
            == sequence["n_tokens"]
            == sum(p["length"] for p in sequence["pieces"])
        )
        for piece in sequence["pieces"]:
            piece_tokens = enumerate(
                token_ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            token_counts.update((piece["doc_id"], *token) for token in piece_tokens)
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_text(text), EOS_TOKEN_ID])
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(not 253 <= sequence["n_tokens"] <= 256 for sequence in sequences) <= 1


def test_empty_table_produces_no_sequences(spark):
    assert pack_sequences(
        documents(spark, []), get_tokenizer_path(jobs.TOKENIZER), EOS_TOKEN_ID
    ).isEmpty()


def test_job_packs_every_token_once_with_low_padding(spark, typical_dir):
    tokens_by_doc = {
        doc_id: [*encode_text(text), EOS_TOKEN_ID]
        for doc_id, text in read_document_texts(typical_dir).items()
    }
    result = jobs.packed_pieces(spark, typical_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(result, key=lambda piece: piece.start):
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.start == doc_lengths[piece.doc_id]
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(result, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.99 * 2048 * len(seq_lengths)
