"""Artist reports based on co-occurrence and transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, lit, try_divide

from playmart.functions.calendar import epoch_hour
from playmart.functions.columns import present
from playmart.functions.events import is_play
from playmart.operators.baskets import find_frequent_itemsets
from playmart.operators.graphs import symmetrize_edges, page_rank
from playmart.operators.joins import lookup, union_all
from playmart.operators.ranking import count_by, top_k_per_group
from playmart.operators.sequences import with_lead_values
from playmart.session import materialize

SESSION = ("user_id", "session_id")


def get_session_artists(songplay: DataFrame) -> DataFrame:
    """Return the distinct (user, session, artist) rows for signed-in listeners."""
    session_plays = songplay.filter((col("user_id") != "") & present("session_id"))
    return materialize(session_plays.select(*SESSION, "artist_id").distinct())


def related_artists(songplay: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """Return each artist's top ``k`` related artists by Jaccard similarity of their sessions."""
    session_artists = get_session_artists(songplay)
    artists, pairs = find_frequent_itemsets(
        session_artists, SESSION, "artist_id", min_shared, max_size=2
    )
    pairs = pairs.toDF("source", "target", "shared_sessions")
    for endpoint in ("source", "target"):
        pairs = lookup(
            pairs, artists.toDF(endpoint, f"{endpoint}_sessions"), [endpoint]
        )
    intersection_size = col("shared_sessions")
    union_size = col("source_sessions") + col("target_sessions") - intersection_size
    edges = symmetrize_edges(
        pairs.withColumn("similarity", intersection_size / union_size)
    )
    return top_k_per_group(edges, ["source"], [desc("similarity"), "target"], k).select(
        col("source").alias("artist_id"),
        "position",
        col("target").alias("related_id"),
        "shared_sessions",
        "similarity",
    )


def frequent_artist_sets(
    songplay: DataFrame,
    max_size: int = 4,
    min_sessions: int = 5,
    support_divisor: int = 2000,
) -> DataFrame:
    """Find sets of artists that frequently co-occur in a session.

    A set must occur in at least ``min_sessions`` and ``1 / support_divisor`` of all sessions.
    """
    session_artists = get_session_artists(songplay)
    session_count = session_artists.select(*SESSION).distinct().count()
    min_support = max(min_sessions, -(-session_count // support_divisor))
    itemsets_by_size = find_frequent_itemsets(
        session_artists, SESSION, "artist_id", min_support, max_size
    )
    return union_all(
        itemsets.select(
            concat_ws(",", *itemsets.drop("support").columns).alias("artist_ids"),
            lit(size).alias("set_size"),
            col("support").alias("sessions"),
            try_divide("support", lit(session_count)).alias("support"),
        )
        for size, itemsets in enumerate(itemsets_by_size[1:], 2)
    )


def artist_flow_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over artist names, weighting edges by the number of consecutive plays."""
    play_cols = ["userid", "sessionid", "ts", "artist"]
    plays = events.filter(is_play() & present(*play_cols)).select(*play_cols).distinct()
    plays_with_next = with_lead_values(
        plays,
        ["userid", "sessionid"],
        ["ts", "artist"],
        epoch_hour("ts"),
        "artist",
        ["target"],
    )
    transitions = materialize(
        count_by(plays_with_next, [col("artist").alias("source"), "target"], "weight")
    )
    artists = transitions.select(col("source").alias("node")).distinct()
    edges = transitions.filter(col("source") != col("target"))
    return page_rank(artists, edges, iterations).withColumnRenamed("node", "artist")
