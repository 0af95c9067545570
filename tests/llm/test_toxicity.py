"""Test toxicity classification on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from eventweir.llm import jobs
from eventweir.llm.toxicity import fit_toxicity
from tests.compare import collect_sorted
from tests.llm.corpus import LABELS_SCHEMA, EDGE_CASE_ROWS, documents, generate_text
from tests.tables import make_df

INSULTS = [
    "blorg",
    "snarfwit",
    *(f"grumblefink{suffix}" for suffix in ("s", "er", "ish", "y")),
]


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(seed, 80, 300).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, 300) if seed % 4 else generate_toxic_text(seed))
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)]
    invalid_labels = [(None, 1), (1, None), (999, 1), labels[0]]
    return fit_toxicity(
        documents(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels + invalid_labels),
        200,
    )


def scores(spark, model, rows):
    return dict(collect_sorted(model.score(documents(spark, rows)), "doc_id", "score"))


def test_generalizes_to_unseen_texts_and_inflections(spark, model):
    toxic_rows = [(seed, generate_toxic_text(seed)) for seed in range(500, 520)]
    toxic_rows.append((520, generate_toxic_text(520, ["GRUMBLEFINKIEST"])))
    non_toxic_rows = [(seed, generate_text(seed, 80, 3000)) for seed in range(600, 620)]
    assert min(scores(spark, model, toxic_rows).values()) > 0.5
    assert max(scores(spark, model, non_toxic_rows).values()) < 0.1


def test_likelihoods_are_length_normalized_and_include_end_of_text(spark, model):
    text = generate_toxic_text(700)
    text_with_toxic_suffix = f"{generate_text(1, 4000, 300)} {' '.join(INSULTS * 40)}"
    actual = scores(
        spark,
        model,
        [(1, text), (2, " ".join([text] * 50)), (3, text_with_toxic_suffix)],
    )
    assert actual[1] == pytest.approx(actual[2], abs=0.01) and actual[3] > 0.5


def test_probability_mass_per_class_equals_context_count(model):
    for order in model.orders:
        total_mass = order.probabilities.sum(axis=1) + order.backoffs[:, :-1].sum(
            axis=1
        )
        assert total_mass == pytest.approx([len(order.contexts)] * 2)


def test_learns_every_repeated_ngram_in_long_texts(spark):
    words = [f"{number:06}" for number in range(210_000)]
    rows = [(0, " ".join(words)), (1, " ".join(reversed(words)))]
    model = fit_toxicity(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    )
    assert [len(order.expressions) for order in model.orders] == [len(words)] * 2


def test_scores_edge_case_rows(spark, model):
    actual = collect_sorted(
        model.score(documents(spark, EDGE_CASE_ROWS)), "doc_id", "score"
    )
    assert [doc_id for doc_id, _ in actual] == [None, -5, 1, 2, 3, 4, 6, 7, 7]
    assert all(
        0 <= score < 0.3 and (score == 0) == (doc_id in (1, 2, 3))
        for doc_id, score in actual
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(4, 0)], 0), ([(4, 1), (1, 1)], 1)]
)
def test_fit_with_fewer_than_two_classes(spark, labels, score):
    model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS[:4]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert scores(spark, model, EDGE_CASE_ROWS[:4]) == {1: 0, 2: 0, 3: 0, 4: score}


def test_job_precision_and_recall_on_held_out_documents(spark, large_dir):
    held_out_df = jobs.toxicity_scores(spark, large_dir).where("held_out")
    labelled_df = held_out_df.join(
        jobs.read_table(spark, large_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_sorted(labelled_df, "predicted", "toxic"), bool
    ).T
    assert toxic[predicted].mean() > 0.95 and predicted[toxic].mean() > 0.85


def test_job_does_not_leak_held_out_labels(spark, typical_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{typical_dir}/documents.parquet")
    flipped_label = when(jobs.held_out(4), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = jobs.read_table(spark, typical_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        dict(collect_sorted(jobs.toxicity_scores(spark, data_dir), "doc_id", "score"))
        for data_dir in (typical_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)
