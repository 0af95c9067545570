"""Models beat naive baselines on held-out events, do not leak future data, and are deterministic."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from eventweir.models import segments
from eventweir.models.forecast import forecast_week
from eventweir.models.next_event import predict_transitions
from eventweir.models.returning import score_return_probability
from eventweir.plans import product
from eventweir.plans.product import CUTOFF
from eventweir.sources.dataset import read_table
from tests.compare import collect_sorted, sql_rows
from tests.tables import make_df

WEEK = timedelta(weeks=1)


@pytest.fixture
def raw(spark, typical_dir):
    return read_table(spark, typical_dir, "raw_history")


@pytest.fixture
def shuffled_past(raw):
    return raw.where(col("event_time") < CUTOFF).repartition(5, "event_uuid")


def make_raw_history_df(spark, events):
    """Build a raw history DataFrame from (user, event name, seconds from cutoff) tuples."""
    rows = [
        (f"e{i:03}", name, user, CUTOFF + timedelta(seconds=seconds))
        for i, (user, name, seconds) in enumerate(events)
    ]
    return make_df(spark, "raw_history", rows)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    hourly_query = "SELECT event_name, date_trunc('hour', event_time) FROM raw_history"
    counts = Counter(row for row in sql_rows(hourly_query, data_dir) if None not in row)
    names = sorted(
        {name for name, hour in counts if CUTOFF - 3 * WEEK <= hour < CUTOFF}
    )
    hours = [CUTOFF + timedelta(hours=hour) for hour in range(168)]

    rows = collect_sorted(product.forecast_hourly_traffic(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (n, h, counts[n, h]) for n in names for h in hours
    ]
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    baseline_error = sum(
        abs(counts[name, hour - WEEK] - actual) for name, hour, actual, _ in rows
    )
    assert (
        sum(abs(forecast - actual) for *_, actual, forecast in rows)
        <= 0.95 * baseline_error
    )


def test_forecast_does_not_leak_future_data(raw, shuffled_past):
    columns = ("event", "hour_start", "forecast")
    assert collect_sorted(forecast_week(raw, CUTOFF), *columns) == collect_sorted(
        forecast_week(shuffled_past, CUTOFF), *columns
    )


def test_return_scores_beat_recency_and_constant_baselines(spark, large_dir):
    users_query = """
        SELECT user_uuid,
               bool_or(day BETWEEN '2025-02-24' AND '2025-03-02'),
               max(event_time) FILTER (day BETWEEN '2025-02-03' AND '2025-02-23') AS latest
        FROM user_events GROUP BY user_uuid HAVING latest IS NOT NULL"""
    ground_truth = sql_rows(users_query, large_dir)
    rows = collect_sorted(product.predict_user_return(spark, large_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in ground_truth]

    labels, scores = (pd.Series([row[index] for row in rows]) for index in (1, 2))
    recency = pd.Series([row[2] for row in ground_truth])
    assert scores.between(0, 1).all()
    assert compute_roc_auc(scores, labels) >= compute_roc_auc(recency, labels)
    assert ((scores - labels) ** 2).mean() < labels.var(ddof=0)


def test_return_scores_do_not_leak_future_data(raw, shuffled_past):
    assert collect_sorted(
        score_return_probability(raw, CUTOFF), "user_uuid", "score"
    ) == collect_sorted(
        score_return_probability(shuffled_past, CUTOFF), "user_uuid", "score"
    )


def test_return_score_uses_default_without_training_data(spark):
    events = [("new", "a", -1), ("new", "a", 0), ("only later", "a", 0)]
    assert collect_sorted(
        score_return_probability(make_raw_history_df(spark, events), CUTOFF)
    ) == [("new", True, 0.5)]


def test_next_event_beats_most_frequent_successor_baseline(spark, typical_dir):
    transitions_query = """
        SELECT later.user_uuid, later.number, earlier.event_name, later.event_name, later.event_time
        FROM user_events AS earlier
        JOIN user_events AS later
          ON later.user_uuid = earlier.user_uuid AND later.number = earlier.number + 1
        WHERE later.event_time <= earlier.event_time + INTERVAL 30 MINUTE"""
    transitions = sql_rows(transitions_query, typical_dir)
    successor_counts = defaultdict(Counter)
    for *_, previous, actual, event_time in transitions:
        successor_counts[previous][actual] += event_time < CUTOFF
    baseline_predictions = {
        name: max(sorted(counts), key=counts.get)
        for name, counts in successor_counts.items()
    }

    rows = collect_sorted(product.predict_next_event(spark, typical_dir))
    assert [row[:4] for row in rows] == [
        transition[:4] for transition in transitions if transition[4] >= CUTOFF
    ]
    baseline_hits = sum(
        baseline_predictions[previous] == actual for *_, previous, actual, _ in rows
    )
    assert sum(predicted == actual for *_, actual, predicted in rows) > baseline_hits


def test_next_event_falls_back_from_user_to_global_transitions_to_prior(spark):
    def make_event_pairs(user, first, second, *offsets):
        return [(user, name, offset) for offset in offsets for name in (first, second)]

    train_offsets = range(-99_000, 0, 9000)
    train_events = make_event_pairs(
        "many", "a", "b", *train_offsets
    ) + make_event_pairs("odd", "a", "c", *train_offsets[:5])
    holdout_events = (
        make_event_pairs("odd", "a", "z", 0)
        + make_event_pairs("new", "a", "z", 0)
        + make_event_pairs("rare", "q", "z", 0)
    )

    def predict_by_user(events):
        predictions_df = predict_transitions(make_raw_history_df(spark, events), CUTOFF)
        return dict(collect_sorted(predictions_df, "user_uuid", "predicted_event"))

    assert predict_by_user(train_events + holdout_events) == {
        "odd": "c",
        "new": "b",
        "rare": "b",
    }
    assert predict_by_user(holdout_events) == {"odd": None, "new": None, "rare": None}


def test_segments_converge_and_distances_are_exact(raw, typical_dir):
    events = sql_rows("SELECT user_uuid, event_name FROM user_events", typical_dir)
    counts = pd.DataFrame(events).value_counts().unstack(fill_value=0).sort_index()
    counts = counts[counts.sum(axis=1) >= 10]
    result = segments.segment_users(raw).toPandas().set_index("user_uuid").sort_index()
    assert result["events"].to_dict() == counts.sum(axis=1).to_dict()
    assert set(result["segment"]) == {0, 1, 2, 3}

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result["segment"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result["segment"]]
    assert np.allclose(result["distance"], assigned_distances, rtol=0, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98


def test_segments_do_not_depend_on_row_order(raw):
    reordered_df = segments.segment_users(raw.repartition(5, "event_uuid"))
    assert collect_sorted(reordered_df, "user_uuid", "segment") == collect_sorted(
        segments.segment_users(raw), "user_uuid", "segment"
    )


def test_profiles_differing_only_in_rare_events_get_separate_segments(spark):
    common_names = [f"name {i}" for i in range(600)]
    events = [
        (f"u{user}", name, 0)
        for user in range(4)
        for name in (*common_names, f"own {user}")
    ]
    result_df = segments.segment_users(make_raw_history_df(spark, events))
    assert collect_sorted(result_df, "segment", "distance") == [
        (segment, 0) for segment in range(4)
    ]


@pytest.mark.parametrize("names", ["aa", "aab", "aaaaaabcd"])
def test_few_distinct_profiles_get_separate_segments(spark, names):
    events = [
        (f"u{user}", name, 0)
        for user, name in enumerate(names)
        for _ in range(10 + user)
    ]
    rows = collect_sorted(
        segments.segment_users(
            make_raw_history_df(spark, [*events, ("too few", "a", 0)])
        )
    )
    assert [distance for *_, distance in rows] == [0] * len(names)
    assert len({segment for _, _, segment, _ in rows}) == len(set(names))


@pytest.mark.parametrize(
    "job",
    [
        "forecast_hourly_traffic",
        "predict_user_return",
        "predict_next_event",
        "cluster_users",
    ],
)
def test_models_return_no_nulls_for_edge_case_rows(spark, awkward_dir, job):
    rows = collect_sorted(getattr(product, job)(spark, awkward_dir))
    assert rows and all(None not in row for row in rows)
