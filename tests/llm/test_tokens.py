"""Test that the compiled transducer produces exactly the same tokens as its source tokenizer."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import jobs, transducer
from eventweir.llm.bpe_machine import BpeMachine
from eventweir.llm.tokens import count_tokens, get_tokenizer_path
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_texts,
    encode_text,
)

FRAGMENTS = [
    *"abehinorstTL019 \n\t'.-<|>é数٣  \x00\x1c\x85\U0001f600",
    *["'s", "'ll", "'re", "  ", " the", "tion", "<|endoftext|>", "<|endof", "=" * 70],
]


def definition():
    return Path(get_tokenizer_path(jobs.TOKENIZER)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def compiled():
    return transducer.TokenizerSource(definition()).transducer


def assert_same_tokens(compiled, texts):
    expected = [encode_text(text) for text in texts]
    ids, offsets = compiled.encode(pa.array(texts, pa.string()))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected
    assert compiled.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(max_examples=150, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join), min_size=1
    )
)
def test_matches_tokenizer_on_random_edge_case_fragments(compiled, texts):
    assert_same_tokens(compiled, texts)


@pytest.mark.parametrize(
    "unit", ["a", " ", "-", "0", "ab", "\n", "数", "'s", "<|endoftext|>"]
)
def test_matches_tokenizer_on_periodic_text_with_long_range_dependencies(
    compiled, unit
):
    texts = [prefix + unit * 3001 for prefix in ("", "x", " x", "xyz ")]
    assert_same_tokens(compiled, texts)


def test_state_is_preserved_across_windows_and_table_overflow(monkeypatch):
    monkeypatch.setattr(transducer, "WINDOW_CHUNKS", 7)
    small_transducer = transducer.Transducer(BpeMachine(definition()), table_rows=600)
    assert_same_tokens(small_transducer, [generate_text(1, 1500), "", "a" * 2000])


def test_counts_match_tokenizer_on_edge_cases(spark):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(jobs.TOKENIZER)
    )
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode_text(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(
        documents(spark, []), get_tokenizer_path(jobs.TOKENIZER)
    ).isEmpty()


def test_non_byte_level_tokenizer_raises(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_job_counts_tokens_for_every_document(spark, typical_dir):
    counts = {
        doc_id: len(encode_text(text))
        for doc_id, text in read_document_texts(typical_dir).items()
    }
    result_df = jobs.token_counts(spark, typical_dir)
    assert collect_sorted(result_df, "doc_id", "n_tokens", "over_limit") == sorted(
        (doc_id, count, count > 512) for doc_id, count in counts.items()
    )
