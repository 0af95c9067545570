"""Tests for decontamination, checking positional index search against a brute-force scan."""

import random

import pytest

from eventweir.llm import jobs, sql
from eventweir.llm.decontamination import drop_contaminated, measure_contamination
from eventweir.llm.phrase_index import PhraseIndex
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.llm.statements import run_duckdb_query
from tests.tables import make_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, rows))


def reference_covered_positions(text, phrase, window, slop):
    """Return the word positions in ``text`` covered by a match of any window of ``phrase``."""
    words = extract_words(text, WORD_PATTERN)
    phrase_words = extract_words(phrase, WORD_PATTERN)
    covered = set()
    size = min(window or len(phrase_words), len(phrase_words))
    for offset in range(len(phrase_words) - size + 1 if phrase_words else 0):
        for start in (
            pos for pos, word in enumerate(words) if word == phrase_words[offset]
        ):
            unmatched = phrase_words[offset : offset + size]
            for pos, word in enumerate(words[start : start + size + slop], start):
                unmatched = unmatched[word == unmatched[0] :]
                if not unmatched:
                    covered.update(range(start, pos + 1))
                    break
    return covered


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["a", "A,", "b", "c-a", "é", "É", "x" * 70, "rare"]
    return [
        " ".join(rng.choices(words, [9, 3, 9, 3, 3, 2, 2, 1], k=n % 40))
        for n in range(120)
    ]


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("phrases") / "index")
    PhraseIndex.build(
        documents(spark, list(enumerate(texts))), path, segment_bytes=2000
    )
    return PhraseIndex.open(spark, path)


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (4, 0), (None, 3), (5, 1)])
def test_exact_and_proximity_search_match_brute_force(
    spark, texts, index, window, slop
):
    phrases = list(enumerate(texts[:10] + texts[40:47]))
    matches = index.find(
        make_benchmark_df(spark, phrases), window, slop, block_bytes=400
    ).collect()
    actual = [
        (m.doc_id, int(m.item_id), pos)
        for m in matches
        for pos in range(m.start, m.stop)
    ]
    assert sorted(actual) == [
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, phrase in phrases
        for pos in sorted(reference_covered_positions(text, phrase, window, slop))
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    passage = " ".join(generate_text(7, 60).split()[:15])
    items = [
        (1, None),
        (2, "?!"),
        (3, suffix),
        (10, passage),
        (9, passage),
        (9, passage),
    ]
    index = PhraseIndex.build(documents(spark, EDGE_CASE_ROWS))
    report = measure_contamination(
        index, make_benchmark_df(spark, [*items, (None, "ONE.")])
    )
    expected_hits = {
        4: (1, [], True),
        6: (20, ["3"], False),
        7: (15, ["10", "9"], True),
    }
    assert collect_sorted(report) == sort_rows(
        (
            doc_id,
            len(extract_words(text, WORD_PATTERN)),
            *expected_hits.get(doc_id, (0, [], False)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    clean_report = measure_contamination(index, make_benchmark_df(spark, []))
    assert collect_sorted(clean_report, "n_hit") == [(0,)] * len(EDGE_CASE_ROWS)
    empty_index = PhraseIndex.build(documents(spark, []))
    assert measure_contamination(empty_index, make_benchmark_df(spark, items)).isEmpty()


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    clean_rows = [
        (1, f"{generate_text(2, 248)} {item}"),
        (2, None),
        (2, None),
        (None, generate_text(1, 12)),
    ]
    contaminated_rows = [
        (1, f"{generate_text(2, 247)} {item}"),
        (None, item.upper().replace(" ", ", ")),
    ]
    result = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert collect_sorted(result) == collect_sorted(documents(spark, clean_rows))


def test_job_matches_reference_sql(spark, typical_dir):
    expected = run_duckdb_query(sql.load_query("benchmark_contamination"), typical_dir)
    result = jobs.benchmark_contamination(spark, typical_dir)
    assert any(expected["contaminated"].to_pylist())
    assert result.columns == expected.column_names and collect_sorted(
        result
    ) == collect_sorted(expected)
