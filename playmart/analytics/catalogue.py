"""Catalogue reports: play coverage, artist geography and artist entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, floor

from playmart.functions.columns import floor_to, present
from playmart.functions.text import normalize_text, known_year
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by, most_frequent
from playmart.plans.star import extract_artists
from playmart.session import materialize


def compute_coverage_by_decade(songplay: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count songs, unplayed songs and plays by the decade of each song's earliest known year."""
    songs = (
        catalogue.filter(present("song_id"))
        .groupBy("song_id")
        .agg(floor_to(F.min(known_year("year")), 10).alias("decade"))
    )
    return (
        songs.join(count_by(songplay, ["song_id"], "plays"), "song_id", "left")
        .fillna(0, ["plays"])
        .groupBy("decade")
        .agg(
            count("*").alias("songs"),
            count_if(col("plays") == 0).alias("unplayed_songs"),
            F.sum("plays").alias("plays"),
        )
    )


def plays_by_artist_region(
    songplay: DataFrame, catalogue: DataFrame, degrees: int = 5
) -> DataFrame:
    """Count plays, artists and users by grid cell of each artist's most frequent valid coordinates.

    Cells are keyed by their south-west corner. Artists without coordinates share the null cell.
    """
    coord_cols = ["latitude", "longitude"]
    has_valid_coords = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    artist_coords = most_frequent(
        extract_artists(catalogue).filter(has_valid_coords), ["artist_id"], coord_cols
    )
    cell_cols = {
        f"cell_{coord}": floor_to(floor(coord), degrees).cast("int")
        for coord in coord_cols
    }
    play_counts = count_by(songplay, ["artist_id", "user_id"], "plays")
    return (
        lookup(play_counts, artist_coords.withColumns(cell_cols), ["artist_id"], "left")
        .groupBy(*cell_cols)
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("artist_id").alias("artists"),
            count_distinct("user_id").alias("users"),
        )
    )


def artist_identity_groups(catalogue: DataFrame) -> DataFrame:
    """Group artist ids into connected components by shared names, ignoring case.

    Each id is linked only to the smallest id for each of its names, so the number of edges grows
    linearly rather than quadratically with the number of ids that share a name.
    """
    artist_names = materialize(
        catalogue.filter(col("artist_id") != "")
        .select("artist_id", normalize_text("artist_name").alias("name"))
        .distinct()
    )
    named_artists = artist_names.filter(col("name") != "").withColumnRenamed(
        "artist_id", "source"
    )
    edges = lookup(
        named_artists,
        named_artists.groupBy("name").agg(F.min("source").alias("target")),
        ["name"],
    )
    components = connected_components(edges).toDF("artist_id", "group_id")
    components_with_size = lookup(
        components, count_by(components, ["group_id"], "group_size"), ["group_id"]
    )
    return (
        artist_names.select("artist_id")
        .distinct()
        .join(components_with_size, "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
        .fillna(1, ["group_size"])
    )
