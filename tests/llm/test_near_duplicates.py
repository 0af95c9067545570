"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from eventweir.llm import jobs
from eventweir.llm.near_duplicates import (
    NearDuplicateOptions,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_components,
)
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    reference_connected_components,
    generate_text,
    read_document_texts,
    extract_words,
)
from tests.tables import make_df


def build_shingles(text):
    words = extract_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_duplicate_groups(texts):
    shingle_sets = {
        doc_id: set(map(hash, build_shingles(text))) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(*map(shingle_sets.get, pair))
    )
    components = reference_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.mark.parametrize(("bits", "errors"), [(16, 1), (3, 2)])
def test_hamming_join_finds_all_close_pairs_regardless_of_error_positions(
    spark, bits, errors
):
    options = NearDuplicateOptions(
        bits=bits, chunks=6, chunk_errors=errors, block_signatures=16
    )
    rng = np.random.default_rng(1)
    signatures = []
    for distance in (options.max_distance, options.max_distance + 1) * 30:
        # Spread the errors evenly so that at most one chunk is within the per-chunk error limit.
        positions = np.array(
            [5 * chunk + rng.permutation(5) for chunk in rng.permutation(6)]
        )
        base = rng.integers(0, 1 << bits, options.length).astype("<u2")
        signatures += [
            base,
            base ^ np.isin(np.arange(options.length), positions.T.ravel()[:distance]),
        ]

    nodes = range(len(signatures))
    close_pairs = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if (signatures[left] != signatures[right]).sum() <= options.max_distance
    ]
    df = make_df(
        spark, "node long, signature binary", list(enumerate(map(bytes, signatures)))
    )
    expected = [
        pair
        for pair in reference_connected_components(nodes, close_pairs).items()
        if pair[0] != pair[1]
    ]
    assert (
        len(expected) >= 30
        and collect_sorted(find_hamming_components(df, options)) == expected
    )


def test_handles_clusters_chains_and_shared_passages_exceeding_block_size(spark):
    rng = random.Random(1)
    words = generate_text(1, 900).split()
    texts = [" ".join(words[i : i + 150]) for i in range(0, 700, 12)]
    texts += [
        f"{generate_text(2, 120)} {generate_text(seed, seed % 45)}"
        for seed in range(100, 200)
    ]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, 17)}" for seed in range(200, 260)
    ]
    texts += [
        generate_text(4, 30),
        generate_text(4, 30).upper().replace(" ", "\n"),
    ] * 40
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    options = NearDuplicateOptions(block_signatures=20, block_shingles=5000)
    groups = find_near_duplicates(documents(spark, list(texts_by_id.items())), options)
    assert collect_sorted(groups) == reference_duplicate_groups(texts_by_id)


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    extra_rows = [
        (8, "ONE"),
        (9, "Another start. " + LONG_TEXT),
        (10, " ".join(words)),
        (11, " ".join(words[:79])),
        (12, " ".join(words[-78:])),
        (13, None),
    ]
    groups = find_near_duplicates(documents(spark, EDGE_CASE_ROWS + extra_rows))
    canonical_ids = {8: 4, 9: 6, 11: 10}
    assert collect_sorted(groups) == sort_rows(
        (doc_id, len(build_shingles(text)), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    )


def test_keeps_one_complete_row_per_group(spark):
    unique_rows = [
        (1, generate_text(1, 80), "en", None),
        (2, None),
        (3, ""),
        (None, generate_text(2, 80)),
    ]
    duplicates = [
        unique_rows[0],
        unique_rows[3],
        (5, generate_text(1, 80) + " more", "de", "mirror"),
    ]
    result = drop_near_duplicates(documents(spark, duplicates + unique_rows))
    assert collect_sorted(result) == collect_sorted(documents(spark, unique_rows))


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_pairwise_comparison(spark, typical_dir):
    expected = reference_duplicate_groups(read_document_texts(typical_dir))
    groups = jobs.near_duplicate_groups(spark, typical_dir)
    assert collect_sorted(groups) == [(*row, row[0] == row[2]) for row in expected]
