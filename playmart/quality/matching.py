"""Audits of dropped rows and fan-out in the play-to-catalogue join, and a fuzzy match fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    struct,
    when,
)

from playmart.functions.calendar import utc_date
from playmart.functions.columns import present, sum_where
from playmart.functions.text import normalize_text, null_if_empty
from playmart.operators.fuzzy import match_within_one_edit
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by, first_per_group
from playmart.operators.sequences import Next, Previous, sliced_window
from playmart.plans.star import MATCH_KEY, extract_plays, matchable_songs
from playmart.session import materialize

DURATION_TOLERANCE_SECONDS = 2.0


def play_reconciliation(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count plays per UTC day that are unmatched, rejected, or produce one or more fact rows."""
    has_required_fields = present("start_time", "user_id").alias("storable")
    group_keys = [*MATCH_KEY, utc_date("start_time").alias("day"), has_required_fields]
    play_counts = count_by(extract_plays(events), group_keys, "n")
    catalogue_counts = count_by(matchable_songs(catalogue), MATCH_KEY, "matches")
    match_count = coalesce("matches", lit(0))
    is_valid = col("storable")
    return (
        play_counts.join(catalogue_counts, list(MATCH_KEY), "left")
        .groupBy("day")
        .agg(
            F.sum("n").alias("plays"),
            sum_where(match_count == 0, "n").alias("unmatched"),
            sum_where((match_count > 0) & ~is_valid, "n").alias("rejected"),
            sum_where((match_count == 1) & is_valid, "n").alias("matched_once"),
            sum_where((match_count > 1) & is_valid, "n").alias("matched_many"),
            sum_where(is_valid, col("n") * match_count).alias("fact_rows"),
        )
        .withColumn("match_rate", (col("plays") - col("unmatched")) / col("plays"))
    )


def unmatched_tracks(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """List played tracks with no catalogue match, with the reason and play and listener counts."""
    songs = matchable_songs(catalogue)
    unmatched = (
        _find_unmatched_plays(extract_plays(events), songs)
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("plays"),
            count_distinct(null_if_empty("user_id")).alias("listeners"),
        )
    )
    for flag_col, join_keys in {
        "title_listed": ["artist", "song"],
        "artist_listed": ["artist"],
    }.items():
        catalogue_keys = songs.select(*join_keys, lit(True).alias(flag_col)).distinct()
        unmatched = lookup(unmatched, catalogue_keys, join_keys, "left")
    reason = (
        when(~present(*MATCH_KEY), "incomplete")
        .when(col("title_listed"), "other_duration")
        .when(col("artist_listed"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return unmatched.select(*MATCH_KEY, reason.alias("reason"), "plays", "listeners")


def ambiguous_catalog_keys(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find duplicate join keys in the catalogue and count the extra fact rows they cause."""
    songs = matchable_songs(catalogue).filter(present(*MATCH_KEY))
    duplicate_keys = (
        count_by(songs, [*MATCH_KEY, "song_id"], "copies")
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum("copies").alias("catalog_rows"),
            count("*").alias("song_ids"),
            F.min("song_id").alias("first_song_id"),
        )
        .filter(col("catalog_rows") > 1)
    )
    valid_plays = extract_plays(events).filter(present("start_time", "user_id"))
    return (
        duplicate_keys.join(
            count_by(valid_plays, MATCH_KEY, "plays"), list(MATCH_KEY), "left"
        )
        .fillna(0, ["plays"])
        .select(
            col("song").alias("title"),
            col("artist").alias("artist_name"),
            col("length").alias("duration"),
            "catalog_rows",
            "song_ids",
            "first_song_id",
            "plays",
            (col("plays") * (col("catalog_rows") - 1)).alias("surplus_rows"),
        )
    )


def relaxed_song_match(
    events: DataFrame,
    catalogue: DataFrame,
    tolerance: float = DURATION_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return the best fuzzy match for each played track that has no exact match.

    Candidates have the same artist and a title within edit distance 1, ignoring case and
    surrounding spaces, and a duration within ``tolerance`` seconds. They are ranked by edit
    distance, then duration difference, then song ID, all ascending.
    """
    songs = matchable_songs(catalogue).filter(present(*MATCH_KEY))
    play_counts = count_by(
        extract_plays(events).filter(present(*MATCH_KEY)), MATCH_KEY, "plays"
    )
    tracks = _find_unmatched_plays(play_counts, songs).withColumns(
        {"act": normalize_text("artist"), "heard": normalize_text("song")}
    )
    tracks = materialize(tracks)
    normalized_songs = songs.withColumns(
        {"act": normalize_text("artist"), "title": normalize_text("song")}
    )
    title_matches = match_within_one_edit(
        tracks, "heard", normalized_songs, "title", ["act"]
    )
    candidates = _with_nearest_recording(
        lookup(tracks, title_matches, ["act", "heard"]), normalized_songs
    )
    within_tolerance = candidates.filter(col("difference") <= tolerance)
    best_matches = first_per_group(
        within_tolerance, MATCH_KEY, ["edits", "difference", "song_id"]
    )
    return best_matches.select(
        *MATCH_KEY, "song_id", col("edits").alias("title_edits"), "plays"
    )


def _find_unmatched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    return lookup(plays, songs.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti")


def _with_nearest_recording(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``difference`` for the closest duration with the same artist and title.

    Tracks and recordings are unioned and sorted by duration. This avoids a many-to-many join on
    titles with many of both, such as an unknown artist's first track.
    """
    partition_keys = ["act", "title"]
    recordings = songs.groupBy(*partition_keys, "length").agg(
        struct("length", F.min("song_id").alias("song_id")).alias("recording")
    )
    neighbours = sliced_window(
        materialize(tracks.unionByName(recordings, allowMissingColumns=True)),
        partition_keys,
        ["length", present("recording")],
        floor("length"),
        shorter=Previous("recording"),
        longer=Next("recording"),
    )

    def build_candidate(col_name: str) -> Column:
        difference = F.abs(col("length").cast("double") - col(f"{col_name}.length"))
        return when(
            present(col_name),
            struct(difference.alias("difference"), f"{col_name}.song_id"),
        )

    return (
        neighbours.filter(~present("recording"))
        .withColumn(
            "nearest", least(build_candidate("shorter"), build_candidate("longer"))
        )
        .select(*tracks.columns, "nearest.*")
    )
