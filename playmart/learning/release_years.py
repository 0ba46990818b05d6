"""Estimate song release years from other releases by the same artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, percentile_approx

from playmart.functions.columns import present
from playmart.functions.text import normalize_text, known_year, null_if_empty
from playmart.operators.joins import lookup

# Join keys for matching against songs with a known year, in priority order.
_ARTIST_KEYS = ("same_artist", "same_name")


def estimate_release_years(catalogue: DataFrame, songs: DataFrame) -> DataFrame:
    """Return an ``estimated_year`` for each song ID in ``songs``, using only ``catalogue`` years.

    The estimate is the trimean year for the artist ID, falling back to the artist name and then
    the whole catalogue. ``known_year`` is the song's actual year, if available, for evaluation.
    """
    dated_songs = _with_artist_keys(catalogue).filter(present("year"))
    target_songs = _with_artist_keys(songs).filter(present("song_id"))
    for join_key in _ARTIST_KEYS:
        artist_years = dated_songs.groupBy(join_key).agg(
            _trimean_year().alias(f"{join_key}_year")
        )
        target_songs = lookup(target_songs, artist_years, [join_key], "left")
    artist_estimate = coalesce(*(avg(f"{join_key}_year") for join_key in _ARTIST_KEYS))
    global_estimate = dated_songs.agg(_trimean_year()).scalar()
    return (
        target_songs.groupBy("song_id")
        .agg(artist_estimate.alias("estimated_year"), F.min("year").alias("known_year"))
        .withColumn("estimated_year", coalesce("estimated_year", global_estimate))
    )


def _with_artist_keys(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        "song_id",
        known_year("year").alias("year"),
        null_if_empty("artist_id").alias("same_artist"),
        null_if_empty(normalize_text("artist_name")).alias("same_name"),
    )


def _trimean_year() -> Column:
    """Return Tukey's trimean: about as precise as the mean, but robust to outliers (reissues)."""
    quartiles = percentile_approx(col("year").cast("double"), [0.25, 0.5, 0.75], 1000)
    return (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4
