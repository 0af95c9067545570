"""Predict a user's next event from their previous one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct

from eventweir.analytics.journeys import compute_transitions
from eventweir.operators.skew import lookup_join
from eventweir.session import materialize

# Pseudocount: the global prior for an event counts as this many of a user's own transitions.
PRIOR_WEIGHT = 5


def predict_transitions(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the transitions that end before ``cutoff`` and predict each later one.

    The model is a per-user Markov chain, smoothed towards the global chain. For an event not seen
    in training, it falls back to the most frequent next event overall.
    """
    transitions = materialize(compute_transitions(raw).drop("micros"))
    is_training = col("event_time") < lit(cutoff)
    user_counts = materialize(
        transitions.where(is_training)
        .groupBy("user_uuid", "from_event", "to_event")
        .count()
    )

    outgoing_total = F.sum("count").over(Window.partitionBy("from_event"))
    prior = (
        user_counts.groupBy("from_event", "to_event")
        .agg(F.sum("count").alias("count"))
        .select(
            "from_event",
            "to_event",
            (col("count") / outgoing_total * PRIOR_WEIGHT).alias("prior"),
        )
    )
    global_predictions = _top_prediction(prior, col("prior"), ["from_event"], "common")
    user_predictions = _top_prediction(
        lookup_join(user_counts, prior, ["from_event", "to_event"]),
        col("count") + col("prior"),
        ["user_uuid", "from_event"],
        "personal",
    )
    next_event_counts = user_counts.groupBy("to_event").agg(
        F.sum("count").alias("count")
    )
    fallback = _top_prediction(next_event_counts, col("count"), [], "fallback").scalar()

    holdout = lookup_join(
        transitions.where(~is_training), global_predictions, ["from_event"], "left"
    )
    return lookup_join(
        holdout, user_predictions, ["user_uuid", "from_event"], "left"
    ).select(
        "user_uuid",
        "event_number",
        col("from_event").alias("previous_event"),
        col("to_event").alias("actual_event"),
        coalesce(least("personal", "common")["to_event"], fallback["to_event"]).alias(
            "predicted_event"
        ),
    )


def _top_prediction(
    candidates: DataFrame, score: Column, keys: list[str], output_col: str
) -> DataFrame:
    """Return the top-scoring next event per key, as a struct that sorts higher scores first."""
    return candidates.groupBy(*keys).agg(
        F.min(struct((-score).alias("rank"), "to_event")).alias(output_col)
    )
