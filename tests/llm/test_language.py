"""Tests for language identification, checking the forward algorithm against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventweir.llm import jobs
from eventweir.llm.language import fit_languages
from eventweir.llm.lattice import Lattice, Vocabulary
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

VOCABULARY = Vocabulary(
    [b"ab", b"ba", b" a", b" ab", b"abab", b"bb", "é".encode(), b"a b"]
)
WORDS = [" a", " abab", " babbaba", " éab", " c"]
OTHER_LETTERS = "mnopqrsuvw"


def iter_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_text(seed, 40), "aa") for seed in range(30)]
    rows += [
        (seed, generate_text(seed, 40, letters=OTHER_LETTERS), "mm")
        for seed in range(10)
    ]
    incomplete_rows = [
        (None, None, "aa"),
        (50, generate_text(1, 900, letters=OTHER_LETTERS), None),
    ]
    return fit_languages(
        documents(spark, rows + incomplete_rows), VOCABULARY, sample_per_language=12
    )


def test_lattice_sums_match_enumerated_segmentations():
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY)), 2)
    ).T
    lattice = Lattice(pa.array(WORDS), VOCABULARY)
    piece_counts = Counter()
    for word, actual in zip(WORDS, lattice.log_probabilities(log_probs)):
        paths = list(iter_segmentations(word.encode()))
        path_probs = np.exp([log_probs[path].sum(axis=0) for path in paths])
        assert actual == pytest.approx(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            for piece_id in path:
                piece_counts[piece_id] += posterior
    expected = np.bincount(list(piece_counts), list(piece_counts.values()))
    assert np.bincount(lattice.pieces, lattice.usage(log_probs[:, 0])) == pytest.approx(
        expected
    )


def test_handles_edge_case_rows(spark, model):
    extra_rows = [
        (8, "12 + 3 = ½"),
        (9, generate_text(99, 5, letters=OTHER_LETTERS).upper()),
        (10, "m" * 20_000),
    ]
    predictions = collect_sorted(
        model.identify(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for _, lang, score in predictions
    )
    assert [row[:2] for row in predictions if row[0] not in (4, -5)] == [
        (None, "aa"),
        *((doc_id, "und") for doc_id in (1, 2, 3)),
        *((doc_id, "aa") for doc_id in (6, 7, 7)),
        (8, "und"),
        (9, "mm"),
        (10, "mm"),
    ]
    assert model.identify(documents(spark, [])).isEmpty()


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(1, 2000)} {generate_text(2, 6000, letters=OTHER_LETTERS)}"
    assert collect_sorted(
        model.identify(documents(spark, [(1, text, "aa")])), "lang_pred"
    ) == [("mm",)]


def test_identified_rows_are_kept_unchanged(spark, model):
    valid_rows = [
        (1, generate_text(1, 50), None),
        (1, generate_text(1, 50), None),
        (None, generate_text(2, 50), "wrong"),
    ]
    result = model.keep_identified(
        documents(spark, [*valid_rows, (2, None), (3, "404 " * 60)])
    )
    assert collect_sorted(result) == collect_sorted(documents(spark, valid_rows))


def test_drops_mixed_language_texts_but_allows_foreign_quotes(spark, model):
    rows = [
        (
            n_foreign,
            f"{generate_text(1, 200 - n_foreign)} {generate_text(2, n_foreign, letters=OTHER_LETTERS)}",
        )
        for n_foreign in (0, 20, 90, 100, 110, 180, 200)
    ]
    rows.append((1, f"{generate_text(3, 50, letters=OTHER_LETTERS)} {'404 ' * 50}"))
    retained_ids = collect_sorted(
        model.keep_identified(documents(spark, rows)), "doc_id"
    )
    assert retained_ids == [(0,), (1,), (20,), (180,), (200,)]


def test_handles_tied_languages_and_empty_training_set(spark):
    input_df = documents(spark, [(1, "abab")])
    tied_model = fit_languages(
        documents(spark, [(1, "ab ba", "zz"), (2, "ab ba", "yy")]), VOCABULARY
    )
    [(_, language, score)] = collect_sorted(tied_model.identify(input_df))
    assert language == "yy" and math.isclose(score, 0.5)
    assert tied_model.keep_identified(input_df).isEmpty()
    untrained_model = fit_languages(documents(spark, []), VOCABULARY)
    assert collect_sorted(untrained_model.identify(input_df)) == [(1, "und", 0.0)]


def test_duplicates_and_null_texts_affect_priors_but_not_training_sample(spark):
    rows = [(seed, generate_text(seed, 40), "aa") for seed in range(20)]
    rows += [
        (seed, generate_text(seed, 40, letters=OTHER_LETTERS), "mm")
        for seed in range(20)
    ]
    baseline_model, skewed_model = (
        fit_languages(
            documents(spark, train_rows),
            VOCABULARY,
            sample_per_language=20,
            iterations=1,
        )
        for train_rows in (rows, rows + [rows[0], (None, None, "aa")] * 480)
    )
    assert skewed_model.piece_logs == pytest.approx(baseline_model.piece_logs)
    assert np.exp(skewed_model.priors) == pytest.approx([0.98, 0.02])


def test_job_is_accurate_on_held_out_documents(spark, typical_dir):
    predictions_df = jobs.document_languages(spark, typical_dir).where("held_out")
    labelled_df = predictions_df.join(
        jobs.read_table(spark, typical_dir, "documents"), "doc_id"
    )
    pairs = collect_sorted(labelled_df, "lang", "lang_pred")
    assert len(pairs) > 200 and sum(lang == pred for lang, pred in pairs) > 0.98 * len(
        pairs
    )
