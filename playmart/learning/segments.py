"""Segment listeners by the time of day at which they listen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from playmart.functions.calendar import utc_hour
from playmart.functions.columns import present, truncating_div
from playmart.functions.events import is_listener, is_play
from playmart.session import materialize

HOURS_PER_DAY = 24


def build_hourly_profiles(events: DataFrame) -> DataFrame:
    """Return each listener's distinct ``plays``, ``peak_hour``, and share of plays per UTC hour."""
    plays = events.filter(is_listener() & is_play() & present("ts")).select(
        "userid", "ts"
    )
    counts = array(*(count_if(col("hour") == hour) for hour in range(HOURS_PER_DAY)))
    return (
        plays.distinct()
        .withColumn("hour", utc_hour("ts"))
        .groupBy(col("userid").alias("user_id"))
        .agg(F.count("*").alias("plays"), counts.alias("counts"))
        .select(
            "user_id",
            "plays",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("plays")).alias("profile"),
        )
    )


def cluster_listeners(
    events: DataFrame, num_segments: int = 4, tol: float = 1e-4
) -> DataFrame:
    """Cluster listeners' hourly profiles with k-means; add ``segment`` and squared ``distance``.

    Profiles come from :func:`build_hourly_profiles`. Clusters are initialized by binning peak hours
    into equal parts of the day, which Spark's ``KMeans`` does not support. This makes the result
    deterministic, never worse than the binning alone, and numbered from night to evening. Iteration
    stops when the relative decrease in the sum of squared distances is at most ``tol``.
    """
    profiles = materialize(build_hourly_profiles(events))
    segment = truncating_div(col("peak_hour") * num_segments, HOURS_PER_DAY).cast("int")
    centroids, cost = _compute_centroids_and_cost(profiles, segment)
    while centroids:
        candidates = [
            struct(_squared_distance(centroid), lit(n))
            for n, centroid in centroids.items()
        ]
        segment = array_min(array(*candidates))["col2"]
        previous_cost = cost
        centroids, cost = _compute_centroids_and_cost(profiles, segment)
        if previous_cost - cost <= tol * previous_cost:
            break
    distances = [
        when(col("segment") == n, _squared_distance(centroid))
        for n, centroid in centroids.items()
    ]
    return (
        profiles.withColumn("segment", segment)
        .withColumn("distance", coalesce(*distances, lit(0.0)))
        .drop("profile")
    )


def _compute_centroids_and_cost(
    profiles: DataFrame, segment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each segment and the total within-cluster sum of squares."""
    mean = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    sum_of_squares = F.sum(_squared_distance([0.0] * HOURS_PER_DAY))
    by_segment = profiles.withColumn("segment", segment).groupBy("segment")
    stats = by_segment.agg(mean, sum_of_squares, F.count("*")).collect()
    cost = sum(
        total - size * np.dot(centroid, centroid) for _, centroid, total, size in stats
    )
    return {segment_id: centroid for segment_id, centroid, *_ in stats}, max(cost, 0.0)


def _squared_distance(centroid: list[float]) -> Column:
    squared_diffs = zip_with(
        "profile", lit(np.array(centroid)), lambda a, b: (a - b) * (a - b)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
