"""Approximate aggregates from bounded-size sketches, for metrics too costly to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    to_json,
    trunc,
    xxhash64,
)

from playmart.analytics.sessions import get_session_bounds
from playmart.functions.calendar import utc_date, utc_month
from playmart.functions.columns import present
from playmart.functions.events import is_play
from playmart.schemas import Table

ARTIST_AUDIENCE = Table(
    "artist_daily_audience",
    {"artist_id": "string", "day": "date", "plays": "bigint", "audience": "binary"},
)

# 2^13 HyperLogLog registers: at most 8 kB per sketch, and a standard error of about 1.2%.
_AUDIENCE_PRECISION = 13
_QUANTILE_ACCURACY = 2000
_MERGE_GROUPS = 1024


def build_daily_audience_sketches(songplay: DataFrame) -> DataFrame:
    """Build :data:`ARTIST_AUDIENCE` rows. Sketches from later batches can simply be appended."""
    # Hash the ids because the sketch ignores empty strings and the empty user id must be counted.
    audience = hll_sketch_agg(xxhash64("user_id"), _AUDIENCE_PRECISION)
    return songplay.groupBy("artist_id", utc_date("start_time").alias("day")).agg(
        count("*").alias("plays"), audience.alias("audience")
    )


def estimate_artist_audience(daily_sketches: DataFrame) -> DataFrame:
    """Return plays and estimated users per artist and month. All-time totals have a null month."""
    monthly_sketches = daily_sketches.groupBy(
        "artist_id", trunc("day", "month").alias("month")
    ).agg(F.sum("plays").alias("plays"), hll_union_agg("audience").alias("audience"))
    return monthly_sketches.groupingSets(
        [["artist_id", "month"], ["artist_id"]], "artist_id", "month"
    ).agg(
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("users"),
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles by start month, with a rank error of at most 0.05%."""
    duration = col("end_time") - col("start_time")
    quantiles = percentile_approx(
        duration, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    exploded_quantiles = explode(map_from_arrays(lit(list(percentiles)), "durations"))
    return (
        get_session_bounds(events)
        .groupBy(utc_month("start_time").alias("month"))
        .agg(count("*").alias("sessions"), quantiles.alias("durations"))
        .select("month", "sessions", exploded_quantiles.alias("percent", "duration_ms"))
        .select("month", "percent", "sessions", "duration_ms")
    )


def find_frequent_tracks(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find tracks with at least ``min_share`` of all plays and estimate their play counts.

    Each task keeps a frequent-items sketch of ``10 / min_share`` tracks. Regardless of row order,
    estimates never undercount, and overcount by less than ``min_share / 2`` of all plays. Sketches
    are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = math.ceil(10 / min_share)
    k = math.ceil(2 / min_share)
    partial_sketches = (
        events.filter(is_play() & present("artist", "song"))
        .select(to_json(array("artist", "song")).alias("track"))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(track, {max_items_tracked})").alias(
                "summary"
            ),
            count("*").alias("plays"),
        )
    )
    top_tracks = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {k})"
    )
    track = from_json("item", "array<string>")
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_tracks.alias("leaders"), F.sum("plays").alias("total_plays"))
        .select(inline("leaders"), "total_plays")
        .filter(col("count") >= min_share * col("total_plays"))
        .select(
            track[0].alias("artist"),
            track[1].alias("song"),
            col("count").alias("plays"),
            "total_plays",
        )
    )
