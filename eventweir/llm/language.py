"""Language identification with unigram subword models, marginalised over all segmentations.

Each language has a probability distribution over the pieces of a fixed public vocabulary, trained
by expectation maximisation (Kudo, "Subword Regularization", 2018). A text's likelihood is the sum
over all its segmentations. Pieces never cross word boundaries, so the likelihood factorises by
word, and the forward algorithm runs once per distinct word in a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    get,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    when,
    xxhash64,
)

from eventweir.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_weight,
)
from eventweir.llm.frames import Columns, map_batches, map_blocks, make_text_udf
from eventweir.llm.lattice import Lattice, Vocabulary
from eventweir.llm.words import NON_WHITESPACE_PATTERN, split_words
from eventweir.session import materialize, parallelism

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, share double"

# The broadcast model has one weight per piece and language. More labels indicate bad input.
MAX_LANGUAGES = 1000

_BLOCK_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 16
_TERMS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language ID model with log ``priors`` and (piece, language) log probs in ``piece_logs``."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    priors: np.ndarray
    piece_logs: np.ndarray

    def predictor(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a column function that maps text to a ``PREDICTION_SCHEMA`` struct."""
        broadcast_model = spark.sparkContext.broadcast(self)
        predict = make_text_udf(
            spark,
            lambda texts: broadcast_model.value.predictions(texts),
            PREDICTION_SCHEMA,
            _BLOCK_BYTES,
        )
        return lambda text: predict(make_valid_utf8(text.cast("string")))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score``.

        Texts are never truncated. Null texts and texts without letters get ``und`` with score 0,
        as do all texts if the model has no languages. Ties are broken alphabetically. Rows are
        scored independently, so duplicate rows and null ids are preserved, and empty input gives
        an empty result. Other columns are ignored.
        """
        prediction = self.predictor(documents.sparkSession)(col("text"))
        predictions_df = documents.select("doc_id", prediction.alias("found"))
        return predictions_df.select("doc_id", "found.lang_pred", "found.score")

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.65
    ) -> DataFrame:
        """Return the rows confidently identified as a single language, unchanged.

        Both the language's probability and its share of word-level votes must reach ``min_score``.
        The probability alone is near 1 for almost any long text, even a bilingual one.
        """
        prediction = self.predictor(documents.sparkSession)(col("text"))
        is_confident = least(prediction["score"], prediction["share"]) >= min_score
        return documents.where((prediction["lang_pred"] != UNDETERMINED) & is_confident)

    def predictions(self, texts: pa.Array) -> Columns:
        if not self.languages:
            zeros = np.zeros(len(texts))
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": zeros,
                "share": zeros,
            }
        log_likelihoods, votes = self.evidence(texts)
        log_joint = log_likelihoods + self.priors
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        best_ids = log_joint.argmax(axis=1)
        total_votes = votes.sum(axis=1)
        vote_share = votes[np.arange(len(texts)), best_ids] / np.where(
            total_votes > 0, total_votes, 1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return {
            "lang_pred": pc.if_else(
                has_letter, pa.array(self.languages).take(best_ids), UNDETERMINED
            ),
            "score": pc.if_else(has_letter, score, 0.0),
            "share": vote_share,
        }

    def evidence(self, texts: pa.Array) -> list[np.ndarray]:
        """Return log-likelihoods and word-level vote totals, each of shape (texts, languages)."""
        words, codes, word_counts = _dictionary_encode_words(texts)
        word_log_probs = np.empty((len(words), len(self.languages)))
        for chunk, lattice in _iter_lattices(words, self.vocabulary):
            word_log_probs[chunk] = lattice.log_probabilities(self.piece_logs)
        word_scores = np.hstack(
            [word_log_probs, _compute_language_votes(words, word_log_probs)]
        )
        totals = np.zeros((len(texts), word_scores.shape[1]))
        nonempty_rows = np.flatnonzero(word_counts)
        offsets = lengths_to_offsets(word_counts[word_counts > 0])
        for chunk in slice_by_weight(
            word_counts[nonempty_rows], _TERMS_PER_BATCH // word_scores.shape[1]
        ):
            terms = word_scores.take(
                codes[offsets[chunk.start] : offsets[chunk.stop]], axis=0
            )
            totals[nonempty_rows[chunk]] = np.add.reduceat(
                terms, offsets[chunk] - offsets[chunk.start]
            )
        return np.hsplit(totals, 2)


def fit_languages(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sample_per_language: int = 2000,
    iterations: int = 3,
    smoothing: float = 0.02,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of ``documents``, skipping rows where either is null.

    Each language is trained on at most ``sample_per_language`` distinct texts, sampled by hash;
    its prior is estimated from all rows. Each distribution is interpolated with the mean over all
    languages, with weight ``smoothing``, so a few foreign words cannot dominate a text's score.
    """
    spark = documents.sparkSession
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    labelled_df = documents.select(col("lang").cast("string"), text).where(
        col("lang").isNotNull()
    )
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    stats_df = labelled_df.groupBy("lang").agg(count("*"), count_distinct(text_hash))
    language_stats = stats_df.take(MAX_LANGUAGES + 1)
    row_counts = {language: num_rows for language, num_rows, _ in language_stats}
    distinct_counts = {language: num_texts for language, _, num_texts in language_stats}
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"a model of more than {MAX_LANGUAGES} languages cannot be broadcast"
        )
    languages = tuple(sorted(row_counts))
    piece_log_probs = np.full(
        (len(vocabulary), len(languages)), -np.log(len(vocabulary))
    )
    if not languages:
        return LanguageModel(vocabulary, (), np.empty(0), piece_log_probs)

    word_counts_df = map_blocks(
        _sample_by_language(
            labelled_df, languages, distinct_counts, sample_per_language
        ),
        _count_words,
        "language int, word string, count long",
    )
    word_counts_df = word_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    word_counts_df = materialize(
        word_counts_df.repartition(min(parallelism(spark), 4 * len(languages)))
    )
    for _ in range(iterations):
        broadcast_model = spark.sparkContext.broadcast((vocabulary, piece_log_probs))
        partial_counts_df = map_batches(
            word_counts_df,
            partial(_compute_expected_counts, broadcast_model),
            "piece int, language int, uses double",
        )
        expected_df = partial_counts_df.groupBy("piece", "language").agg(F.sum("uses"))
        piece_ids, language_ids, expected_counts = (
            column.to_numpy() for column in expected_df.toArrow()
        )
        broadcast_model.destroy()
        counts = np.full(piece_log_probs.shape, 0.01)
        counts[piece_ids, language_ids] += expected_counts
        probs = counts / counts.sum(axis=0)
        piece_log_probs = np.log(
            (1 - smoothing) * probs + smoothing * probs.mean(axis=1)[:, None]
        )
    log_priors = np.log(
        [row_counts[language] / sum(row_counts.values()) for language in languages]
    )
    return LanguageModel(vocabulary, languages, log_priors, piece_log_probs)


def _sample_by_language(
    labelled_df: DataFrame,
    languages: tuple[str, ...],
    distinct_counts: dict[str, int],
    max_samples: int,
) -> DataFrame:
    """Sample up to ``max_samples`` texts per language, pre-filtering so few extra are shuffled."""
    language_id = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    # Duplicates have the same hash, so the sampling rate is based on the distinct text count.
    rates = [
        1.25 * max_samples / max(distinct_counts[language], 1) for language in languages
    ]
    rate = get(lit(rates), language_id)
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sampled_df = labelled_df.where(col("text").isNotNull() & (hash_fraction < rate))
    rank = row_number().over(Window.partitionBy("language").orderBy(hash_fraction))
    distinct_df = sampled_df.select(language_id.alias("language"), "text").distinct()
    return (
        distinct_df.withColumn("rank", rank)
        .where(col("rank") <= max_samples)
        .drop("rank")
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased, space-prefixed dictionary, word codes and per-text word counts."""
    words = split_words(texts, NON_WHITESPACE_PATTERN)
    codes, dictionary = words.dictionary()
    lowercased = pc.utf8_lower(dictionary.cast(pa.string()))
    return pc.binary_join_element_wise(" ", lowercased, ""), codes, words.counts


def _compute_language_votes(words: pa.Array, word_log_probs: np.ndarray) -> np.ndarray:
    """Return each word's vote for its top language, weighted by its margin over the runner-up.

    Words common to several languages have a small probability margin. Words without letters get 0.
    """
    relative_probs = np.exp(word_log_probs - word_log_probs.max(axis=1, keepdims=True))
    totals = relative_probs.sum(axis=1)
    best_indices = (np.arange(len(words)), word_log_probs.argmax(axis=1))
    relative_probs[best_indices] = 0
    has_letter = pc.match_substring_regex(words, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    votes = np.zeros_like(word_log_probs)
    votes[best_indices] = has_letter * (1 - relative_probs.max(axis=1)) / totals
    return votes


def _count_words(block: pa.RecordBatch) -> Columns:
    words, codes, word_counts = _dictionary_encode_words(block["text"])
    word_languages = block["language"].to_numpy()[lengths_to_segment_ids(word_counts)]
    pair_keys, pair_counts = np.unique(
        codes * MAX_LANGUAGES + word_languages, return_counts=True
    )
    word_ids, language_ids = np.divmod(pair_keys, MAX_LANGUAGES)
    return {
        "language": language_ids,
        "word": words.take(word_ids),
        "count": pair_counts,
    }


def _compute_expected_counts(
    current: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute expected piece counts per language over all segmentations (the EM E-step)."""
    vocabulary, piece_log_probs = current.value
    expected_counts = np.zeros(piece_log_probs.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language))
            for chunk, lattice in _iter_lattices(language_batch["word"], vocabulary):
                counts = language_batch["count"].to_numpy()[chunk][lattice.words]
                weights = counts * lattice.usage(
                    np.ascontiguousarray(piece_log_probs[:, language])
                )
                expected_counts[:, language] += np.bincount(
                    lattice.pieces, weights, len(vocabulary)
                )
    piece, language = np.nonzero(expected_counts)
    yield {
        "piece": piece,
        "language": language,
        "uses": expected_counts[piece, language],
    }


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_weight(pc.binary_length(words).to_numpy(), _LATTICE_BYTES):
        yield chunk, Lattice(words[chunk], vocabulary)
