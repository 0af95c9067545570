"""Segment users by their event distribution using k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from eventweir.analytics.activity import deduplicate_user_events
from eventweir.operators.sequence import with_row_offset
from eventweir.operators.skew import lookup_join
from eventweir.session import materialize

_POINTS_PER_TASK = 5_000
_MAX_ITERATIONS = 300
_MAX_INITIALISATIONS = 10

# Round squared distances to this many digits to remove floating-point summation noise.
_ROUNDING_DIGITS = 13


def segment_users(
    raw: DataFrame, num_segments: int = 4, min_events: int = 10
) -> DataFrame:
    """Assign each user with enough events a ``segment`` and a ``distance`` from its centroid.

    A user's profile holds each event name's share of their events. A centroid is the mean of its
    members' profiles. Profiles are sparse, so a user's cost scales with their distinct event names.
    """
    counts = materialize(
        deduplicate_user_events(raw).groupBy("user_uuid", "event_name").count()
    )
    totals = counts.groupBy("user_uuid").agg(F.sum("count").alias("events"))
    shares = counts.join(
        totals.where(col("events") >= min_events), "user_uuid"
    ).withColumn("share", col("count") / col("events"))
    vocabulary = materialize(
        with_row_offset(counts.select("event_name").distinct(), ["event_name"], "index")
    )
    profiles = materialize(_build_profiles(shares, vocabulary))
    features = _as_vector(vocabulary.count())
    model = _fit_kmeans(profiles, features, num_segments)
    if model is None:
        assignments = profiles.withColumn("segment", lit(0))
    else:
        assignments = model.transform(profiles.withColumn("features", features))
    return _with_distances(
        shares, materialize(assignments.select("user_uuid", "segment"))
    )


def _build_profiles(shares: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect each user's ``(index, share)`` pairs, sorted by vocabulary index."""
    return (
        lookup_join(shares, vocabulary, ["event_name"])
        .groupBy("user_uuid")
        .agg(sort_array(collect_list(struct("index", "share"))).alias("profile"))
    )


def _as_vector(size: int) -> Column:
    """Convert ``profile`` to a sparse vector. Parsing JSON is the only built-in way to do so."""
    profile = col("profile")
    sparse = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        profile["index"].alias("indices"),
        profile["share"].alias("values"),
    )
    vector_json = to_json(struct(sparse.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_kmeans(
    profiles: DataFrame, features: Column, num_segments: int
) -> KMeansModel | None:
    """Fit k-means, retrying with a new seed if any cluster is empty.

    Returns ``None`` if there are fewer than two distinct profiles.
    """
    distinct_profiles = profiles.groupBy("profile").count()
    num_points = distinct_profiles.count()
    if num_points < 2:
        return None
    # Random initialisation depends on partitioning and row order, so make both deterministic.
    points = materialize(
        distinct_profiles.repartition(
            math.ceil(num_points / _POINTS_PER_TASK), "profile"
        )
        .sortWithinPartitions("profile")
        .select(features.alias("features"), "count")
    )
    kmeans = KMeans(
        k=min(num_segments, num_points),
        weightCol="count",
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
    )
    for seed in range(_MAX_INITIALISATIONS):
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model


def _with_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each user's exact distance to their centroid from their non-zero shares alone."""
    members = shares.join(assignments, "user_uuid")
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("size"))
    share_sums = members.groupBy("segment", "event_name").agg(
        F.sum("share").alias("sum")
    )
    centroid = col("centre")
    centroids = share_sums.join(segment_sizes, "segment").select(
        "segment", "event_name", (col("sum") / col("size")).alias("centre")
    )
    # Safe to broadcast: one row per segment, regardless of the number of event names.
    squared_norms = broadcast(
        centroids.groupBy("segment").agg(F.sum(centroid**2).alias("norm"))
    )
    # Event names the user lacks contribute the squared centroid share, which is already in the norm.
    squared_distance = F.max("norm") + F.sum(
        (col("share") - centroid) ** 2 - centroid**2
    )
    return (
        lookup_join(
            members, centroids.join(squared_norms, "segment"), ["segment", "event_name"]
        )
        .groupBy("user_uuid", "events", "segment")
        .agg(
            sqrt(greatest(F.round(squared_distance, _ROUNDING_DIGITS), lit(0.0))).alias(
                "distance"
            )
        )
    )
