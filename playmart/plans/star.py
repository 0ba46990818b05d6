"""Pure transformations that build the star schema from the two staging tables.

Each table builder returns the table's valid rows and the rows rejected by its constraints.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, bool_and, col, isnull, struct, when

from playmart.functions.calendar import calendar_parts
from playmart.functions.columns import with_pushdown_barrier, present
from playmart.functions.events import is_play
from playmart.functions.text import parse_year
from playmart.operators.coding import Codebook, hash_columns
from playmart.operators.constraints import (
    ValidationResult,
    validate,
    required_rules,
    year_rule,
)
from playmart.operators.joins import (
    hint_hash_join_if_large,
    exceeds_broadcast_threshold,
    lookup,
)
from playmart.operators.ranking import first_per_group
from playmart.schemas import ARTISTS, SONGPLAY, SONGS, TIME, USERS

# Join key to the catalogue: events identify a song only by these three columns.
MATCH_KEY = ("artist", "song", "length")
USER_DETAILS = ("first_name", "last_name", "gender", "level")


def matchable_songs(catalogue: DataFrame) -> DataFrame:
    """Return catalogue rows that have both IDs, with the join key renamed to match the events."""
    return catalogue.select(
        col("artist_name").alias("artist"),
        col("title").alias("song"),
        col("duration").alias("length"),
        "song_id",
        "artist_id",
    ).filter(present("song_id", "artist_id"))


def extract_plays(events: DataFrame) -> DataFrame:
    """Filter to play events and select the join key and the columns needed by the fact table."""
    return events.filter(is_play()).select(
        *MATCH_KEY,
        col("ts").alias("start_time"),
        col("userid").alias("user_id"),
        "level",
        col("sessionid").alias("session_id"),
        "location",
        col("useragent").alias("user_agent"),
    )


def match_plays(
    plays: DataFrame, catalogue: DataFrame, codebook: Codebook | None = None
) -> DataFrame:
    """Left join the output of :func:`extract_plays` to the catalogue to add song and artist IDs.

    Lengths are compared as 32-bit floats. Nothing is deduplicated: a song that appears twice in
    the catalogue produces two rows per play.

    Passing a ``codebook`` reduces shuffle size: its strings are dictionary-encoded, and artist and
    title are replaced by a single 128-bit hash. The result then omits those two columns.
    """

    def hash_track_key(df: DataFrame) -> DataFrame:
        cols = ("artist", "song")
        return df.withColumn("_track", with_pushdown_barrier(hash_columns(*cols))).drop(
            *cols
        )

    songs_df = matchable_songs(catalogue)
    if codebook is None:
        return lookup(plays, hint_hash_join_if_large(songs_df), MATCH_KEY, "left")
    encoded_df = codebook.encode(hash_track_key(plays))
    joined_df = lookup(
        encoded_df,
        hint_hash_join_if_large(hash_track_key(songs_df)),
        ["_track", "length"],
        "left",
    )
    return codebook.decode(joined_df).drop("_track")


def fact_rows(joined_df: DataFrame) -> ValidationResult:
    """Validate the matched rows from :func:`match_plays`. The surrogate key is added on write."""
    columns = [name for name in SONGPLAY.columns if name != SONGPLAY.key]
    return validate(
        joined_df.filter(present("song_id")).select(*columns), required_rules(SONGPLAY)
    )


def build_play_codebook(events: DataFrame) -> Codebook:
    """Eagerly build a dictionary encoding of the top locations and user agents by play count."""
    return Codebook.of(extract_plays(events), ("location", "user_agent"))


def songplay(
    events: DataFrame,
    catalogue: DataFrame,
    *,
    to_store: bool = False,
    codebook: Codebook | None = None,
) -> ValidationResult:
    """Build the songplay fact table, with one row per play and exactly matching catalogue row.

    Plays are split before the join, so the join for rejected rows processes only the few plays
    with a null timestamp or user ID.

    Set ``to_store`` when all columns will be read. If the catalogue is too large to broadcast,
    frequent locations and user agents are then counted eagerly and dictionary-encoded for the
    shuffle. Passing a ``codebook`` skips that count; its contents do not affect the result.
    """
    plays = extract_plays(events)
    is_complete = present("start_time", "user_id")
    join_catalogue = partial(match_plays, catalogue=catalogue)
    if to_store and exceeds_broadcast_threshold(catalogue):
        join_catalogue = partial(
            join_catalogue, codebook=codebook or build_play_codebook(events)
        )
    return ValidationResult(
        fact_rows(join_catalogue(plays.filter(is_complete))).rows,
        fact_rows(join_catalogue(plays.filter(~is_complete))).rejects,
    )


def user_state_sort_key() -> Column:
    """Return a latest-first sort key. Null timestamps sort first; user attributes break ties."""
    tiebreakers = ("level", "first_name", "last_name", "gender")
    nulls_last = (expr for name in tiebreakers for expr in (isnull(name), col(name)))
    return struct(bitwise_not("last_ts"), *nulls_last)


def user_states(events: DataFrame) -> DataFrame:
    """Return each user's distinct attribute combinations, with when last seen as ``last_ts``."""
    return events.groupBy(
        col("userid").alias("user_id"),
        col("firstname").alias("first_name"),
        col("lastname").alias("last_name"),
        "gender",
        "level",
    ).agg(when(bool_and(present("ts")), F.max("ts")).alias("last_ts"))


def latest_user_states(events: DataFrame) -> DataFrame:
    """Return the latest state per user ID, including null.

    Events are aggregated first, so only the much smaller set of states is sorted.
    """
    return first_per_group(user_states(events), ["user_id"], [user_state_sort_key()])


def users(events: DataFrame, newest: DataFrame | None = None) -> ValidationResult:
    """Build the user dimension from each user's latest event on any page.

    The empty ID of anonymous visitors also counts as a user. Valid and rejected rows each scan the
    events, unless a materialized :func:`latest_user_states` result is passed as ``newest``.
    """
    states_df = latest_user_states(events) if newest is None else newest
    return validate(states_df.drop("last_ts"), required_rules(USERS))


def songs(catalogue: DataFrame) -> ValidationResult:
    """Build the song dimension: all distinct song versions, played or not, with an integer year."""
    songs_df = catalogue.select(*SONGS.columns)
    valid_df, rejected_df = validate(songs_df, [*required_rules(SONGS), year_rule()])
    return ValidationResult(
        SONGS.conform(valid_df.withColumn("year", parse_year("year"))).distinct(),
        rejected_df,
    )


def extract_artists(catalogue: DataFrame) -> DataFrame:
    """Project each catalogue row onto the artist dimension schema."""
    cols = ("name", "location", "latitude", "longitude")
    return ARTISTS.conform(
        catalogue.withColumnsRenamed({f"artist_{c}": c for c in cols})
    )


def artists(catalogue: DataFrame) -> ValidationResult:
    """Build the artist dimension from all distinct versions, so an ID can have several rows."""
    valid_df, rejected_df = validate(
        extract_artists(catalogue), required_rules(ARTISTS)
    )
    return ValidationResult(valid_df.distinct(), rejected_df)


def distinct_play_times(events: DataFrame) -> DataFrame:
    """Return the distinct ``start_time`` values of all plays, matched or not, including null."""
    return extract_plays(events).select("start_time").distinct()


def time(events: DataFrame) -> ValidationResult:
    """Build the time dimension, with calendar attributes for each distinct play timestamp.

    All plays with a null timestamp produce the same rejected row, so only one is validated.
    """
    null_times_df = (
        extract_plays(events).select("start_time").filter(~present("start_time"))
    )
    valid_df = validate(distinct_play_times(events), required_rules(TIME)).rows
    rejected_df = validate(null_times_df.limit(1), required_rules(TIME)).rejects
    return ValidationResult(
        valid_df.withColumns(calendar_parts("start_time")), rejected_df
    )
