"""Standard reports on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
)

from playmart.functions.calendar import calendar_parts
from playmart.functions.events import is_play
from playmart.operators.joins import lookup, union_labelled
from playmart.operators.ranking import count_by, most_frequent, top_k

REPORT_SIZE = 5


def top_by_play_count(
    songplay_df: DataFrame, by: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` values of a fact column by play count; ties go to the smaller value."""
    top_df = top_k(
        count_by(songplay_df, [by], "cnt"), [desc("cnt"), asc_nulls_last(by)], k
    )
    return top_df.select("position", by, "cnt")


def top_users(
    songplay_df: DataFrame, users_df: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` users by play count, with their names.

    User IDs are ranked before the join, so users with the same name are counted separately and
    only ``k`` rows are broadcast. A top user missing from ``users_df`` is dropped, not replaced.
    """
    return (
        users_df.join(
            broadcast(top_by_play_count(songplay_df, "user_id", k)), "user_id"
        )
        .select("position", "first_name", "last_name", "cnt")
        .orderBy("position")
    )


def top_locations(songplay_df: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``k`` listener locations (not artist locations) by play count."""
    return top_by_play_count(songplay_df, "location", k)


def songplay_wide(songplay_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrich each play with its artist's most frequent name and location, and calendar attributes.

    Returns exactly one row per play; joining the artist dimension would fan out to one per artist
    version. The time dimension is as large as the fact table, so its columns are computed instead
    of joined.
    """
    cols = ["artist_name", "artist_location"]
    return (
        lookup(
            songplay_df,
            most_frequent(catalogue, ["artist_id"], cols),
            ["artist_id"],
            "left",
        )
        .select("start_time", "user_id", "level", "song_id", "artist_id", *cols)
        .withColumns(calendar_parts("start_time"))
    )


def rows_per_title(events_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count staged rows per title to show the distribution of the staging bucket key."""
    titles_df = union_labelled(
        "source",
        {
            "events": events_df.select(
                col("song").alias("title"), is_play().alias("played")
            ),
            "songs": catalogue.select("title", lit(False).alias("played")),
        },
    )
    return titles_df.groupBy("title").agg(
        count_if(col("source") == "events").alias("event_rows"),
        count_if("played").alias("play_rows"),
        count_if(col("source") == "songs").alias("catalog_rows"),
    )


def activity_per_user(
    songplay_df: DataFrame, users_df: DataFrame, songs_df: DataFrame
) -> DataFrame:
    """Count each user's plays, distinct locations and distinct songs found in ``songs_df``."""
    play_counts_df = count_by(songplay_df, ["user_id", "location", "song_id"], "plays")
    song_ids_df = songs_df.select(
        "song_id", col("song_id").alias("listed_song")
    ).distinct()
    totals_df = (
        lookup(play_counts_df, song_ids_df, ["song_id"], "left")
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("location").alias("locations"),
            count_distinct("listed_song").alias("songs"),
        )
    )
    return users_df.select("user_id").join(totals_df, "user_id", "left").fillna(0)
