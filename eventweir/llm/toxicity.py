"""Score toxicity with two Kneser-Ney language models, one for toxic and one for ordinary texts.

Each word is encoded as two symbols, its stem and then the whole word, so that unseen inflections
still contribute. An n-gram is counted by the number of distinct symbols that precede it, so a
passage duplicated a thousand times has the same weight as a single copy. Both classes share these
continuation counts. An n-gram's count is split by its own class ratio only if a likelihood-ratio
test supports it; a rare n-gram inherits the ratio of the lower-order n-gram that it backs off to.
The difference between the two per-word log-likelihoods is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from eventweir.llm.arrays import chain, lengths_to_segment_ids, concat_ranges
from eventweir.llm.frames import (
    Columns,
    map_blocks,
    checkpoint_table,
    make_text_udf,
    select_text_columns,
)
from eventweir.llm.words import WORD_CHAR_PATTERN, split_words
from eventweir.operators.merging import add_up
from eventweir.session import materialize, parallelism

SCORES_SCHEMA = (
    "toxic_log_likelihood double, ordinary_log_likelihood double, score double"
)

_STEM_BYTES = 6
_TEXT_START = np.uint64(1)
_UNSEEN_PROBABILITY = 1e-7
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class _NgramTable:
    """N-grams of one order. Arrays have one row per class, and a last column for lookup misses."""

    expressions: pd.Index
    probabilities: np.ndarray
    contexts: pd.Index
    backoffs: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    orders: tuple[_NgramTable, ...]
    slope: float = 0.0
    intercept: float = -np.inf

    def scorer(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a UDF that maps a text column to a ``SCORES_SCHEMA`` struct."""
        model_broadcast = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark,
            lambda texts: model_broadcast.value.scores(texts),
            SCORES_SCHEMA,
            _BLOCK_BYTES,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, both per-word log-likelihoods and the probability ``score`` per row.

        Texts are never truncated. A text that is null or has no words scores 0. Rows are processed
        independently, so duplicate rows and null ids are preserved, and empty input gives an empty
        result. Other columns are ignored.
        """
        scores = self.scorer(documents.sparkSession)(col("text"))
        return documents.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )

    def scores(self, texts: pa.Array) -> Columns:
        history, word_counts = _build_symbol_history(texts, len(self.orders))
        probs = np.full((2, len(history[0])), _UNSEEN_PROBABILITY)
        for n, table in enumerate(self.orders, 1):
            context_indices = table.contexts.get_indexer(_hash_ngrams(history[1:n]))
            probs *= table.backoffs.take(context_indices, axis=1)
            ngram_indices = table.expressions.get_indexer(_hash_ngrams(history[:n]))
            probs += table.probabilities.take(ngram_indices, axis=1)
        text_indices = lengths_to_segment_ids(2 * word_counts)
        toxic_loglik, ordinary_loglik = (
            np.bincount(text_indices, log_probs, len(word_counts))
            / np.maximum(word_counts, 1)
            for log_probs in np.log(probs)
        )
        score = _logistic(
            self.slope * (toxic_loglik - ordinary_loglik) + self.intercept
        )
        return {
            "toxic_log_likelihood": toxic_loglik,
            "ordinary_log_likelihood": ordinary_loglik,
            "score": np.where(word_counts > 0, score, 0.0),
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 3000,
    order: int = 2,
    discount: float = 0.9,
    lr_threshold: float = 20.0,
) -> ToxicityModel:
    """Fit a model on the ``documents`` that have a ``toxic`` value of 1 or 0 in ``labels``.

    At most ``sample_per_class`` labels per class are sampled by a hash of the id, and calibration
    reweights them to the original class sizes. ``lr_threshold`` is the value that the
    likelihood-ratio statistic must exceed. The model stores every n-gram that follows at least two
    distinct symbols in the sample, and the remaining counts go to the backoff. The amount of data
    collected and broadcast grows with the sample size.

    Null labels and ids are skipped, and rows are deduplicated. Unless both classes contain words,
    the model assigns the only observed class to every text with words, or 0 if it observed none.
    """
    sample, class_sizes = _sample_labelled_documents(
        documents, labels, sample_per_class
    )
    symbol_columns = [f"s{lag}" for lag in range(order + 1)]
    occurrences = map_blocks(
        sample,
        partial(_extract_ngrams, symbol_columns),
        ", ".join([*(f"{name} long" for name in symbol_columns), "toxic int"]),
        _BLOCK_BYTES,
    )
    ngram_counts = checkpoint_table(
        occurrences.groupBy(*symbol_columns).agg(
            count("*").alias("seen"), F.sum("toxic").alias("toxic")
        ),
        "expressions",
    )
    continuation_counts = [
        _count_continuations(ngram_counts, symbol_columns[: n + 1])
        for n in range(1, order + 1)
    ]
    model = ToxicityModel(_smooth_counts(continuation_counts, discount, lr_threshold))

    scores = model.scorer(documents.sparkSession)(col("text"))
    margin = scores["toxic_log_likelihood"] - scores["ordinary_log_likelihood"]
    margins, classes = (
        column.to_numpy() for column in sample.select(margin, "toxic").toArrow()
    )
    if len(set(classes)) < 2:
        return replace(model, intercept=np.inf if classes.any() else -np.inf)
    weights = (class_sizes / np.bincount(classes))[classes]
    slope, intercept = _fit_platt_scaling(margins, classes, weights)
    return replace(model, slope=slope, intercept=intercept)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    valid_labels = materialize(valid_labels.where(col("toxic").isin(0, 1)).distinct())
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    ordinary_labels, toxic_labels = (
        valid_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_per_class)
        for label in (0, 1)
    )
    sample = (
        select_text_columns(documents)
        .join(broadcast(ordinary_labels.union(toxic_labels)), "doc_id")
        .distinct()
    )
    repartitioned = sample.repartition(
        min(parallelism(documents.sparkSession), sample_per_class), "doc_id"
    )
    return materialize(repartitioned), np.array(
        [class_sizes.get(0, 0), class_sizes.get(1, 0)]
    )


def _build_symbol_history(
    texts: pa.Array, depth: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the symbols of all texts at lags 0 to ``depth - 1``, and each text's word count."""
    words = split_words(texts, WORD_CHAR_PATTERN)
    stems = replace(words, lengths=np.minimum(words.lengths, _STEM_BYTES))
    symbols = np.stack([~stems.hashes(), words.hashes()], axis=1).ravel()
    positions = concat_ranges(0, 2 * words.counts)
    history = (
        np.where(positions < lag, _TEXT_START, np.roll(symbols, lag))
        for lag in range(1, depth)
    )
    return [symbols, *history], words.counts


def _extract_ngrams(names: list[str], block: pa.RecordBatch) -> Columns:
    history, word_counts = _build_symbol_history(block["text"], len(names))
    columns = {name: symbols.view(np.int64) for name, symbols in zip(names, history)}
    return {**columns, "toxic": np.repeat(block["toxic"].to_numpy(), 2 * word_counts)}


def _count_continuations(ngram_counts: DataFrame, names: list[str]) -> pd.DataFrame:
    """Count each n-gram's distinct left extensions, which are keyed by the columns in ``names``.

    Each extension adds 1 to ``shared``, and its fraction of toxic occurrences to ``toxic``.
    N-grams with a single extension are not returned, but are included in ``context_total``.
    """
    ngram_columns = names[:-1]
    context_columns = names[1:-1]
    extensions = ngram_counts.select(*names, "seen", "toxic")
    if extensions.columns != ngram_counts.columns:
        extensions = add_up(extensions, names)
    counts = (
        extensions.groupBy(*ngram_columns)
        .agg(
            count("*").alias("shared"), F.sum(col("toxic") / col("seen")).alias("toxic")
        )
        .withColumn("context", xxhash64(lit(0), *context_columns))
    )
    counts = checkpoint_table(counts, "expressions")
    context_totals = counts.groupBy("context").agg(
        F.sum("shared").alias("context_total")
    )
    frequent_ngrams = counts.where(col("shared") > 1)
    return (
        context_totals.join(broadcast(frequent_ngrams), "context").toArrow().to_pandas()
    )


def _smooth_counts(
    counts: list[pd.DataFrame], discount: float, lr_threshold: float
) -> tuple[_NgramTable, ...]:
    """Split the shared counts by class; compute discounted probabilities and backoff weights."""
    toxic_prior = (counts[0]["toxic"].sum() + 0.5) / (counts[0]["shared"].sum() + 1)
    ngram_tables = []
    toxic_rates = np.array([toxic_prior])
    for n, table in enumerate(counts, 1):
        symbols = [table[f"s{lag}"].to_numpy().view(np.uint64) for lag in range(n)]
        shared_counts = table["shared"].to_numpy()
        toxic_counts = table["toxic"].to_numpy()
        backoff_rate = toxic_rates[
            (
                ngram_tables[-1].expressions.get_indexer(_hash_ngrams(symbols[:-1]))
                if ngram_tables
                else 0
            )
        ]
        ngram_rate = (toxic_counts + 0.5 * backoff_rate) / (shared_counts + 0.5)
        lr_statistic = 2 * (
            toxic_counts * np.log(ngram_rate / backoff_rate)
            + (shared_counts - toxic_counts)
            * np.log((1 - ngram_rate) / (1 - backoff_rate))
        )
        selected_rate = np.where(lr_statistic > lr_threshold, ngram_rate, backoff_rate)
        toxic_rates = np.append(selected_rate, toxic_prior)

        context_codes, contexts = pd.factorize(
            np.broadcast_to(_hash_ngrams(symbols[1:]), len(table))
        )
        pruned_counts = np.zeros(len(contexts))
        pruned_counts[context_codes] = table["context_total"]
        pruned_counts -= np.bincount(context_codes, shared_counts)
        probabilities, backoffs = [], []
        for weight in (
            selected_rate / toxic_prior,
            (1 - selected_rate) / (1 - toxic_prior),
        ):
            context_totals = (
                np.bincount(context_codes, weight * shared_counts) + pruned_counts
            )
            probabilities.append(
                np.append(
                    weight * (shared_counts - discount) / context_totals[context_codes],
                    0,
                )
            )
            backoff_mass = discount * np.bincount(context_codes, weight) + pruned_counts
            backoffs.append(np.append(backoff_mass / context_totals, 1))
        ngrams = pd.Index(_hash_ngrams(symbols))
        ngram_tables.append(
            _NgramTable(
                ngrams, np.array(probabilities), pd.Index(contexts), np.array(backoffs)
            )
        )
    return tuple(ngram_tables)


def _fit_platt_scaling(
    margins: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with Newton's method, using smoothed labels."""
    num_ordinary, num_toxic = np.bincount(classes)
    targets = np.where(
        classes, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    # A text of just a few insults has a huge margin. Clip outliers so they don't flatten the curve.
    scale = max(
        np.median(margins[classes == 1]) - np.median(margins[classes == 0]), 1e-6
    )
    features = np.stack(
        [np.clip(margins / scale, -2, 2), np.ones(len(margins))], axis=1
    )
    coefficients, l2_penalty = np.zeros(2), 1e-3
    for _ in range(50):
        predicted = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (targets - predicted)) - l2_penalty * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        coefficients += np.linalg.solve(hessian + l2_penalty * np.eye(2), gradient)
    return float(coefficients[0] / scale), float(coefficients[1])


def _hash_ngrams(symbols: list[np.ndarray]) -> np.ndarray:
    """Return one hash per n-gram, or a single shared hash if the n-grams are empty."""
    return reduce(chain, symbols) if symbols else np.zeros(1, np.uint64)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
