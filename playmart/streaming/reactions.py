"""Attribute likes, dislikes and playlist additions, which lack a song, to the preceding play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from playmart.functions.calendar import MINUTE_MS, epoch_day, epoch_hour
from playmart.functions.columns import present
from playmart.functions.events import is_listener, is_play
from playmart.operators.joins import lookup, union_all
from playmart.operators.sequences import Previous, sliced_window
from playmart.schemas import Table
from playmart.session import materialize, run_concurrently
from playmart.sources.store import DailyTable, Store, collect_distinct_days

REACTION_PAGES = ("Like", "Dislike", "AddToPlaylist")
REACTION_WINDOW_MS = 15 * MINUTE_MS

_SESSION_KEY = ("user_id", "session_id")
_SESSION_EVENT_COLUMNS = {"user_id": "string", "session_id": "bigint", "ts": "bigint"}
_TRACK_COLUMNS = {"artist": "string", "song": "string"}

SESSION_PLAYS = Table(
    "session_plays", {**_SESSION_EVENT_COLUMNS, **_TRACK_COLUMNS, "epoch_day": "bigint"}
)
PLAY_REACTIONS = Table(
    "play_reactions",
    {
        **_SESSION_EVENT_COLUMNS,
        "page": "string",
        "play_time": "bigint",
        **_TRACK_COLUMNS,
        "epoch_day": "bigint",
    },
)


def link_reactions(store: Store, load_no: int, events: DataFrame) -> None:
    """Link a batch's reactions to plays, and relink stored ones if a more recent play arrives.

    Each stored link already holds its best match so far, so play history is looked up only for
    sessions with a new reaction.
    """
    links = DailyTable(store, PLAY_REACTIONS)
    history = DailyTable(store, SESSION_PLAYS)
    session_events = (
        events.filter(is_listener() & present("ts", "sessionid"))
        .withColumnsRenamed({"userid": "user_id", "sessionid": "session_id"})
        .withColumn("epoch_day", epoch_day("ts"))
    )
    plays = session_events.filter(is_play() & present(*_TRACK_COLUMNS))
    reactions = session_events.filter(col("page").isin(*REACTION_PAGES))
    affected_days = array("epoch_day", epoch_day(col("ts") + REACTION_WINDOW_MS))
    days = collect_distinct_days(
        session_events.select(explode(affected_days).alias("epoch_day"))
    )

    stored_links = links.read(days)
    linked_plays = stored_links.filter(present("play_time")).withColumn(
        "ts", col("play_time")
    )
    earlier_plays = lookup(
        history.read(days | {day - 1 for day in days}),
        reactions.select(*_SESSION_KEY).distinct(),
        _SESSION_KEY,
        "left_semi",
    )
    updated_links = asof_join_plays(
        union_all(
            df.select(*_SESSION_EVENT_COLUMNS, "page")
            for df in (reactions, stored_links)
        ),
        union_all(
            df.select(*_SESSION_EVENT_COLUMNS, *_TRACK_COLUMNS)
            for df in (plays, linked_plays, earlier_plays)
        ),
    ).withColumn("epoch_day", epoch_day("ts"))
    run_concurrently(
        store.spark,
        [
            lambda: links.replace(load_no, days, updated_links),
            lambda: history.append(load_no, days, plays),
        ],
    )


def asof_join_plays(reactions: DataFrame, plays: DataFrame) -> DataFrame:
    """As-of join each distinct reaction to its session's latest play within the reaction window.

    Both inputs are unioned into one timeline. Plays have a null ``page``, so they sort before
    reactions with the same timestamp. Each reaction matches at most one play.
    """
    play = struct(col("ts").alias("play_time"), *_TRACK_COLUMNS)
    timeline = materialize(
        reactions.unionByName(plays, allowMissingColumns=True)
        .groupBy(*_SESSION_EVENT_COLUMNS, "page")
        .agg(F.min(when(~present("page"), play)).alias("play"))
    )
    within_window = col("ts") - col("play.play_time") <= REACTION_WINDOW_MS
    return (
        sliced_window(
            timeline,
            _SESSION_KEY,
            ["ts", "page"],
            epoch_hour("ts"),
            play=Previous("play"),
        )
        .filter(present("page"))
        .withColumn("play", when(within_window, col("play")))
        .select(*_SESSION_EVENT_COLUMNS, "page", "play.*")
    )
