"""Test the distributed suffix tree against a pure-Python reference and on held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from eventweir.llm import jobs
from eventweir.llm.arrays import sort_pairs
from eventweir.llm.packets import get_packet_length, pack_by_route, unpack
from eventweir.llm.suffix_tree import TreeOptions, fit_suffix_tree
from eventweir.session import shared_folder
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_document_texts,
    extract_words,
)

END_TOKEN = ""


class ReferenceSuffixTree:
    def __init__(self, texts, options):
        self.options = options
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, word in self.steps(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:]][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        retained = [
            context for context in self.counts if context and self.diverges(context)
        ]
        self.states = {
            (),
            *(state[start:] for state in retained for start in range(len(state))),
        }

    def steps(self, text):
        tokens = [END_TOKEN, *extract_words(text), END_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.options.max_depth, 0) : i]), tokens[i]

    def diverges(self, context):
        total = self.totals[context]
        if total < self.options.min_count:
            return False
        gain = sum(
            count
            * math.log(
                self.chance(word, context, 1) / self.chance(word, context[1:], 1)
            )
            for word, count in self.counts[context].items()
        )
        return gain > self.options.min_divergence * total

    def chance(self, word, context, n_excluded=0):
        counts = self.counts[context]
        discount = self.options.discount
        count = counts[word] - n_excluded
        total = self.totals[context] - n_excluded
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_prob = self.chance(word, context[1:], n_excluded)
        n_successors = len(counts) - (n_excluded and not count)
        mass = max(count - discount, 0) + discount * n_successors * backoff_prob
        return mass / total if total else backoff_prob

    def figures(self, text):
        ngrams = list(self.steps(text))
        score = 0.0
        for history, word in ngrams:
            while history not in self.states:
                history = history[1:]
            score += math.log10(self.chance(word, history))
        n_known = sum(word in self.counts[()] for _, word in ngrams)
        return (
            len(ngrams),
            n_known,
            sum(math.log10(self.chance(w, ())) for _, w in ngrams),
            score,
        )


def generate_patterned_text(seed):
    """Generate random text with phrases whose last word depends on the word 2-3 positions back."""
    rng = random.Random(seed)
    phrases = [
        "red x y apple",
        "blue x y sea",
        "one Z two",
        "three z four",
        *map(str, range(30)),
    ]
    return " ".join(
        [*rng.choices(phrases, k=rng.randrange(40)), f"rare{rng.randrange(400)}"]
    )


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores_match_reference_regardless_of_partitioning(spark, partitions):
    options = TreeOptions(broadcast_share=0.002, min_shards=5)
    rows = [(seed, generate_patterned_text(seed)) for seed in range(400)]
    reference = ReferenceSuffixTree([text for _, text in rows[:300]], options)
    assert ("red", "x", "y") in reference.states and ("7", "8") not in reference.states
    vocabulary = [*reference.counts[()], "never seen"]
    for state in reference.states:
        assert sum(
            reference.chance(word, state) for word in vocabulary
        ) == pytest.approx(1)

    model = fit_suffix_tree(documents(spark, rows[:300], partitions), options)
    assert model.train_tokens == reference.totals[()]
    scores = collect_sorted(model.score(documents(spark, rows, partitions)))
    assert_close(scores, [(doc_id, *reference.figures(text)) for doc_id, text in rows])


def test_rare_contexts_are_retained_in_large_corpus(spark):
    phrases = [(1, "red x y apple"), (2, "blue x y sea")]
    rows = [*phrases * 3, (3, "filler " * 400_000)]
    reference = ReferenceSuffixTree([text for _, text in rows], TreeOptions())
    model = fit_suffix_tree(documents(spark, rows))
    eval_rows = [*phrases, (4, "red x y sea")]
    scores = collect_sorted(model.score(documents(spark, eval_rows)))
    assert scores[0][-1] > scores[2][-1] + 0.5
    assert_close(
        scores, [(doc_id, *reference.figures(text)) for doc_id, text in eval_rows]
    )


@pytest.mark.parametrize("share", [1e-9, 1.0])
def test_pruning_depends_only_on_divergence_regardless_of_broadcast_share(spark, share):
    rows = [(seed, generate_patterned_text(seed)) for seed in range(200)]
    reference = ReferenceSuffixTree(
        [text for _, text in rows[:150]], TreeOptions(min_count=1)
    )
    options = TreeOptions(broadcast_share=share, min_shards=3)
    model = fit_suffix_tree(documents(spark, rows[:150]), options)
    scores = collect_sorted(model.score(documents(spark, rows)))
    assert_close(scores, [(doc_id, *reference.figures(text)) for doc_id, text in rows])


def test_scores_match_reference_on_edge_cases(spark):
    options = TreeOptions(broadcast_share=0.01)
    reference = ReferenceSuffixTree([text for _, text in EDGE_CASE_ROWS], options)
    model = fit_suffix_tree(documents(spark, EDGE_CASE_ROWS), options)
    expected = (
        (doc_id, *(count * metric for metric in reference.figures(text)))
        for (doc_id, text), count in Counter(EDGE_CASE_ROWS).items()
    )
    assert_close(
        collect_sorted(model.score(documents(spark, EDGE_CASE_ROWS))),
        sort_rows(expected),
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_empty_corpus_yields_empty_vocabulary(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert collect_sorted(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_job_computes_exact_unigram_baseline_and_outperforms_it_on_held_out_text(
    spark, typical_dir
):
    texts = read_document_texts(typical_dir)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_model = ReferenceSuffixTree(
        (texts[train_id] for train_id in texts.keys() - held_out_ids),
        TreeOptions(max_depth=0),
    )
    result = collect_sorted(jobs.language_model_scores(spark, typical_dir))
    metrics_by_doc = {
        doc_id: unigram_model.figures(text) for doc_id, text in sorted(texts.items())
    }
    assert_close(
        [row[:-1] for row in result],
        [
            (
                doc_id,
                doc_id in held_out_ids,
                n_tokens,
                n_known,
                unigram_model.totals[()],
                baseline,
            )
            for doc_id, (n_tokens, n_known, baseline, _) in metrics_by_doc.items()
        ],
    )
    gains = [
        score - baseline
        for _, is_held_out, *_, baseline, score in result
        if is_held_out
    ]
    assert sum(gains) > 0


def test_corpus_is_scored_during_fit_and_scanned_only_twice(spark):
    options = TreeOptions(broadcast_share=0.01, min_shards=3)
    ids = [None, None, 0, -5, 2**62, 7, 7, *range(100, 300)]
    rows = [(doc_id, generate_patterned_text(seed)) for seed, doc_id in enumerate(ids)]
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if doc_id and doc_id % 4], options
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    texts_df = documents(spark, rows).select("doc_id", "text")
    corpus_df = texts_df.mapInArrow(count_rows, texts_df.schema)
    model = fit_suffix_tree(corpus_df, options, learn_from=corpus_df["doc_id"] % 4 != 0)
    metrics_by_doc = defaultdict(list)
    for doc_id, text in rows:
        metrics_by_doc[doc_id].append(reference.figures(text))
    expected = (
        (doc_id, *map(sum, zip(*metrics))) for doc_id, metrics in metrics_by_doc.items()
    )
    assert_close(collect_sorted(model.score(corpus_df)), sort_rows(expected))
    assert rows_read.value == 2 * len(rows)
    assert not list(Path(shared_folder(spark)).glob("temporary-*"))

    unseen_rows = [(1, "red x y apple"), (2, generate_patterned_text(999))]
    scores = collect_sorted(model.score(documents(spark, unseen_rows)))
    assert_close(
        scores, [(doc_id, *reference.figures(text)) for doc_id, text in unseen_rows]
    )


def test_corpus_is_scored_when_training_split_is_empty(spark):
    corpus_df = documents(spark, [(1, "two words")])
    model = fit_suffix_tree(corpus_df, learn_from=corpus_df["doc_id"] > 1)
    assert collect_sorted(model.score(corpus_df)) == [(1, 3, 0, 0.0, 0.0)]


def test_packets_round_trip_small_integers_and_hashes_in_order():
    values = np.array([0, 2**64 - 1, 5, 2**32 - 2, 2**32 - 1, 2**32, 0], np.uint64)
    routes = np.array([3, 3, 1, 3, 3, 8, 3])
    for route, packet in zip(*pack_by_route(routes, [values, routes])):
        expected = values[routes == route].tolist()
        assert [column.tolist() for column in unpack(packet)] == [
            expected,
            [route] * len(expected),
        ]
        assert get_packet_length(packet) == len(expected)


@pytest.mark.parametrize("large", [9, 2**62])
def test_pairs_are_sorted_with_or_without_integer_packing(large):
    keys, values = sort_pairs(np.array([large, 1, large]), np.array([7, 4, 2]))
    assert list(zip(keys, values)) == [(1, 4), (large, 2), (large, 7)]
