"""Score each user's probability of returning within a week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    log1p,
    unix_seconds,
    when,
)

from eventweir.analytics.activity import WEEK_DAYS, filter_attributable_events
from eventweir.functions.times import DAY
from eventweir.session import materialize

_REGULARISATION = 0.01

# Round scores so that they do not depend on floating-point summation order.
_SCORE_DIGITS = 6


def score_return_probability(
    raw: DataFrame, cutoff: datetime, history_weeks: int = 3
) -> DataFrame:
    """Return a score and a ``returned`` label for users active in the weeks before ``cutoff``.

    A logistic regression is trained on earlier weekly snapshots, whose labels were known by
    ``cutoff``. Later events are used only for ``returned``.
    """
    examples = materialize(_build_examples(raw, cutoff, history_weeks))
    training_set = examples.where(col("asked") < 0)
    scoring_set = examples.where(col("asked") == 0)
    training_count, positive_count = training_set.agg(
        count("*"), count_if("returned")
    ).first()
    if 0 < positive_count < training_count:
        labelled = training_set.withColumn("label", col("returned").cast("double"))
        model = LogisticRegression(regParam=_REGULARISATION).fit(labelled)
        scoring_set = model.transform(scoring_set)
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((positive_count + 1) / (training_count + 2))
    return scoring_set.select(
        "user_uuid", "returned", F.round(score, _SCORE_DIGITS).alias("score")
    )


def _build_examples(raw: DataFrame, cutoff: datetime, history_weeks: int) -> DataFrame:
    """Build features and labels per user and weekly snapshot, ``asked`` days from ``cutoff``."""
    event_time = col("event_time")
    day = col("day")
    snapshot_day = col("asked")
    is_observed = day < snapshot_day
    recency = snapshot_day - F.max(when(is_observed, day))
    tenure = snapshot_day - F.min(when(is_observed, day))
    active_days = count_if(is_observed)
    features = array(
        recency,
        log1p(recency),
        log(active_days),
        active_days / (tenure + WEEK_DAYS),
        log1p(count_if(is_observed & (day >= snapshot_day - WEEK_DAYS))),
    )
    snapshot_offsets = [-week * WEEK_DAYS for week in range(history_weeks)]
    return (
        filter_attributable_events(raw)
        .where(event_time >= cutoff - timedelta(weeks=history_weeks))
        .where(event_time < cutoff + timedelta(weeks=1))
        .withColumn("day", (unix_seconds(event_time) - unix_seconds(lit(cutoff))) / DAY)
        .groupBy("user_uuid", floor(day))
        .agg(F.max(day).alias("day"))
        .withColumn("asked", explode(lit(snapshot_offsets)))
        .where(day < snapshot_day + WEEK_DAYS)
        .groupBy("user_uuid", snapshot_day)
        .agg(
            bool_or(is_observed).alias("seen"),
            bool_or(~is_observed).alias("returned"),
            features.alias("features"),
        )
        .where("seen")
        .withColumn("features", array_to_vector(col("features")))
    )
