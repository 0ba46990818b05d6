"""Recommend songs that a listener has not played yet.

A song's ``score`` is P(artist | listener) * P(song | artist). The artist probability comes from
the listener's play history, smoothed with global popularity. The song probability is
proportional to the song's popularity among that artist's songs.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
)

from playmart.operators.joins import lookup
from playmart.operators.ranking import top_k_per_group
from playmart.operators.sequences import RunningSum, global_window
from playmart.session import materialize, materialize_with_metrics, spread

# Candidate weights for the global popularity prior, as pseudo-counts of plays.
POPULARITY_WEIGHTS = (1, 3, 10, 30, 100, 300)
# Candidate absolute discounts: plays moved from each artist to the prior, as one may be noise.
DISCOUNTS = (0.0, 0.2, 0.4, 0.6, 0.8)
_RANKS_PER_ROW = 1024
# Sentinel above any real score, so the max aggregation identifies played songs without a join.
_ALREADY_HEARD = float("inf")


def recommend_songs(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unplayed songs for each logged-in user in the fact table ``history``.

    The result is the model's exact top ``k`` even though only a few candidates are scored. Within
    an artist, and across the artists a listener has never played, scores increase with popularity,
    so only the top of each ranking needs scoring.
    """
    heard = materialize(
        history.filter(col("user_id") != "")
        .groupBy("user_id", "song_id")
        .agg(
            F.min("artist_id").alias("artist_id"),
            count_distinct("start_time").alias("plays"),
        )
    )
    songs = _rank_songs_by_popularity(heard)
    heard = materialize(lookup(heard.drop("artist_id"), songs, ["song_id"]))
    user_artist_plays = _aggregate_user_artist_plays(heard)
    users = user_artist_plays.groupBy("user_id", "user_plays", "artists").agg(
        F.sum("songs").alias("songs")
    )

    # This many ranks always include k unplayed songs, unless the ranking is exhausted first.
    max_rank = col("songs") + k
    max_artist_rank = least(max_rank, "artist_songs")
    artist_candidates = _explode_ranks(
        user_artist_plays.drop("artist_share"), max_artist_rank, "artist_rank"
    )
    global_candidates = _explode_ranks(
        users.withColumn("plays", lit(0)), max_rank, "rank"
    )
    artist_candidates = artist_candidates.drop("artist_songs")
    candidates = lookup(
        artist_candidates, songs, ["artist_id", "artist_rank"]
    ).unionByName(lookup(global_candidates, songs, ["rank"]))
    score = (
        _artist_probability(*_best_blend(user_artist_plays))
        * col("share")
        / col("artist_share")
    )
    # A song in both candidate sets keeps the higher, personalized score.
    scored = (
        candidates.select("user_id", "song_id", score.alias("score"))
        .union(heard.select("user_id", "song_id", lit(_ALREADY_HEARD)))
        .groupBy("user_id", "song_id")
        .agg(F.max("score").alias("score"))
        .filter(col("score") != _ALREADY_HEARD)
    )
    top_songs = top_k_per_group(scored, ["user_id"], [desc("score"), "song_id"], k)
    return top_songs.select("user_id", "position", "song_id", "score")


def _rank_songs_by_popularity(heard: DataFrame) -> DataFrame:
    """Compute song and artist listener shares, and rank songs globally and within each artist."""
    listener_counts = heard.groupBy("song_id").agg(
        F.min("artist_id").alias("artist_id"), count("*").alias("n")
    )
    songs, totals = materialize_with_metrics(listener_counts, n=F.sum("n"))
    order_by = [-col("n"), "song_id"]
    row_number = RunningSum(1)
    ranks_within_artist = global_window(
        songs, ["artist_id"], order_by, artist_rank=row_number
    )
    global_ranks = global_window(songs, [], order_by, rank=row_number).select(
        "song_id", "rank"
    )
    artists = songs.groupBy("artist_id").agg(
        F.sum("n").alias("artist_n"), count("*").alias("artist_songs")
    )
    return materialize(
        lookup(ranks_within_artist, artists, ["artist_id"], nulls_match=True)
        .join(global_ranks, "song_id")
        .withColumn("share", col("n") / lit(totals["n"]))
        .withColumn("artist_share", col("artist_n") / lit(totals["n"]))
        .drop("n", "artist_n")
    )


def _aggregate_user_artist_plays(heard: DataFrame) -> DataFrame:
    """Count plays and songs per user and artist, with ``user_plays`` and ``artists`` totals."""
    per_artist = heard.groupBy("user_id", "artist_id").agg(
        F.sum("plays").alias("plays"),
        count("*").alias("songs"),
        F.max("artist_share").alias("artist_share"),
        F.max("artist_songs").alias("artist_songs"),
    )
    per_user = per_artist.groupBy("user_id").agg(
        F.sum("plays").alias("user_plays"), count("*").alias("artists")
    )
    return materialize(lookup(per_artist, per_user, ["user_id"]))


def _artist_probability(popularity_weight: int, discount: float) -> Column:
    """Return the smoothed probability that the user plays the artist next."""
    discounted_plays = greatest(col("plays") - discount, lit(0.0))
    pseudo_count = (popularity_weight + discount * col("artists")) * col("artist_share")
    return (discounted_plays + pseudo_count) / (col("user_plays") + popularity_weight)


def _explode_ranks(df: DataFrame, max_rank: Column, rank: str) -> DataFrame:
    """Repeat each row for every ``rank`` from 1 to ``max_rank``."""
    chunk_start = col("_first")
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
    return (
        spread(chunks, *chunks.columns).withColumn(rank, explode(ranks)).drop("_first")
    )


def _best_blend(user_artist_plays: DataFrame) -> tuple[int, float]:
    """Return the popularity weight and discount that maximize leave-one-out log-likelihood."""
    param_grid = list(product(POPULARITY_WEIGHTS, DISCOUNTS))
    leave_one_out = user_artist_plays.withColumns(
        {
            "cases": col("plays"),
            "plays": col("plays") - 1,
            "user_plays": col("user_plays") - 1,
            "artists": col("artists") - (col("plays") == 1).cast("int"),
        }
    )
    log_likelihoods = leave_one_out.agg(
        *(
            F.sum(col("cases") * log(_artist_probability(*params)))
            for params in param_grid
        )
    ).first()
    return max(zip(param_grid, log_likelihoods), key=lambda trial: trial[1] or 0.0)[0]
