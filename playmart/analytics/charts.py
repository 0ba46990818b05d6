"""Rankings and aggregates over the songplay fact table by song, artist, location and time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from playmart.functions.calendar import (
    calendar_parts,
    epoch_week_to_date,
    epoch_week,
    utc_month,
)
from playmart.functions.columns import truncating_div
from playmart.operators.aggregates import value_counts, with_group_total
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by, top_k_per_group
from playmart.operators.sequences import RunningSum, global_window
from playmart.session import materialize, materialize_with_metrics


def weekly_song_chart(songplay: DataFrame, size: int = 100) -> DataFrame:
    """Rank the top songs per week (from Monday), with last week's position and weeks on chart."""
    weekly_counts = songplay.groupBy(
        epoch_week("start_time").alias("week"), "song_id"
    ).agg(count("*").alias("plays"), count_distinct("user_id").alias("users"))
    song_window = Window.partitionBy("song_id").orderBy("week")
    charted_last_week = lag("week").over(song_window) == col("week") - 1
    return top_k_per_group(
        weekly_counts, ["week"], [desc("plays"), "song_id"], size
    ).select(
        epoch_week_to_date("week").alias("week_start"),
        "position",
        "song_id",
        "plays",
        "users",
        when(charted_last_week, lag("position").over(song_window)).alias(
            "previous_position"
        ),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_artists_by_location(songplay: DataFrame, k: int = 5) -> DataFrame:
    """Rank top artists per listener location, with local ``share`` and ``lift`` vs. global share."""
    counts, metrics = materialize_with_metrics(
        count_by(songplay, ["location", "artist_id"], "plays"), plays=F.sum("plays")
    )
    top_artists = top_k_per_group(counts, ["location"], [desc("plays"), "artist_id"], k)
    for key in ("location", "artist_id"):
        totals = counts.groupBy(key).agg(F.sum("plays").alias(f"{key}_plays"))
        top_artists = lookup(top_artists, totals, [key], nulls_match=True)
    share = col("plays") / col("location_plays")
    lift = share / (col("artist_id_plays") / lit(metrics["plays"]))
    return top_artists.select(
        "location",
        "position",
        "artist_id",
        "plays",
        share.alias("share"),
        lift.alias("lift"),
    )


def plays_by_weekday_hour(songplay: DataFrame) -> DataFrame:
    """Count plays, paid plays and users for all 168 hours of the week. Sunday is weekday 0."""
    parts = calendar_parts("start_time")
    counts = songplay.groupBy(
        parts["weekday"].alias("weekday"), parts["hour"].alias("hour")
    ).agg(
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
        count_distinct("user_id").alias("users"),
    )
    hour_spine = songplay.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        truncating_div("id", 24).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour"),
    )
    return hour_spine.join(counts, ["weekday", "hour"], "left").fillna(0)


def plays_cube(songplay: DataFrame) -> DataFrame:
    """Build a cube of plays and exact distinct users and artists by month, level and location.

    ``totaled`` is a bitmask of the rolled-up dimensions: month = 4, level = 2, location = 1. The
    eight grouping sets expand counts pre-aggregated per user and per artist, not the raw plays.
    """
    dimensions = ["month", "level", "location"]
    id_cols = ["user_id", "artist_id"]
    counts = value_counts(
        songplay.withColumn("month", utc_month("start_time")), dimensions, id_cols
    )
    grouping_sets = [
        [*subset, *id_cols]
        for n in range(len(dimensions) + 1)
        for subset in combinations(dimensions, n)
    ]
    plays = F.sum(when(col("counted") == "user_id", col("n")))
    return (
        counts.groupingSets(grouping_sets, *id_cols, *dimensions)
        .agg(grouping_id().cast("int").alias("totaled"), plays.alias("plays"))
        .groupBy("totaled", *dimensions)
        .agg(
            F.sum("plays").alias("plays"),
            count("user_id").alias("users"),
            count("artist_id").alias("artists"),
        )
    )


def artist_monthly_share(songplay: DataFrame) -> DataFrame:
    """Compute each artist's monthly payout share under two models, using deduplicated plays.

    ``pooled_share`` weights every play equally. ``per_user_share`` weights every user equally, so
    an account that streams nonstop cannot allocate more than its own share of the payout.
    """
    plays = songplay.select("start_time", "user_id", "artist_id").distinct()
    month = utc_month("start_time").alias("month")
    counts = materialize(count_by(plays, [month, "user_id", "artist_id"], "plays"))
    monthly_totals = counts.groupBy("month").agg(
        F.sum("plays").alias("month_plays"),
        count_distinct("user_id").alias("month_users"),
    )
    user_share_sum = F.sum(col("plays") / col("user_plays"))
    artist_totals = (
        with_group_total(counts, ["month", "user_id"], "plays", "user_plays")
        .groupBy("month", "artist_id")
        .agg(F.sum("plays").alias("plays"), user_share_sum.alias("units"))
    )
    return lookup(artist_totals, monthly_totals, ["month"], nulls_match=True).select(
        "month",
        "artist_id",
        "plays",
        (col("plays") / col("month_plays")).alias("pooled_share"),
        (col("units") / col("month_users")).alias("per_user_share"),
    )


def song_play_concentration(songplay: DataFrame) -> DataFrame:
    """Rank all played songs by play count, with cumulative plays and cumulative share."""
    counts, metrics = materialize_with_metrics(
        count_by(songplay, ["song_id"], "plays"), plays=F.sum("plays")
    )
    ranked = global_window(
        counts,
        [],
        [-col("plays"), "song_id"],
        position=RunningSum(1),
        running_plays=RunningSum("plays"),
    )
    return ranked.withColumn(
        "running_share", col("running_plays") / lit(metrics["plays"])
    )
