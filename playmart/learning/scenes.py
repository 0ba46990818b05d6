"""Detect communities of artists that are played together, as a proxy for missing genre labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from playmart.learning.neighbours import heard_close_together, stored_plays
from playmart.operators.communities import louvain
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by
from playmart.session import materialize


def detect_artist_communities(songplay: DataFrame) -> DataFrame:
    """Assign each played artist to a Louvain community based on co-occurrence within sessions.

    Returns ``artist_id``, its ``plays``, ``community_id`` (the ID of the community's most played
    artist) and ``community_size``. An artist with no co-occurrences forms a singleton community.
    """
    songplay = stored_plays(songplay, "artist_id")
    communities = louvain(heard_close_together(songplay, "artist_id"))
    members = materialize(
        count_by(songplay, ["artist_id"], "plays")
        .join(communities.withColumnRenamed("node", "artist_id"), "artist_id", "left")
        .withColumn("community", coalesce("community", "artist_id"))
    )
    community_stats = members.groupBy("community").agg(
        min_by("artist_id", struct(-col("plays"), "artist_id")).alias("community_id"),
        count("*").alias("community_size"),
    )
    return lookup(members, community_stats, ["community"]).select(
        "artist_id", "community_id", "community_size", "plays"
    )
