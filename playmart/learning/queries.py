"""Queries that run each model on a :class:`~playmart.sources.datasets.Dataset` folder.

Models that predict future activity run as backtests: they train on events before a cutoff, and
later events are held out for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.calendar import midnight_ms
from playmart.learning import (
    forecast,
    propensity,
    recommendations,
    release_years,
    scenes,
    segments,
)
from playmart.operators.joins import lookup
from playmart.plans.inputs import play_fact
from playmart.sources.datasets import Dataset

PROPENSITY_CUTOFF = date(2021, 1, 4)
RECOMMENDATION_CUTOFF = date(2021, 1, 18)
FORECAST_CUTOFF = date(2021, 1, 25)


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = PROPENSITY_CUTOFF
) -> DataFrame:
    """Return each listener's four-week churn probability and observed outcome."""
    return propensity.predict_churn(Dataset(spark, data_dir).events, cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = PROPENSITY_CUTOFF
) -> DataFrame:
    """Return each free-tier listener's four-week upgrade probability and observed outcome."""
    return propensity.predict_upgrade(Dataset(spark, data_dir).events, cutoff)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten songs per listener that they had not played before the cutoff."""
    history = play_fact(spark, data_dir).filter(col("start_time") < midnight_ms(cutoff))
    return recommendations.recommend_songs(history)


def forecast_location_plays(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return a week of forecast and actual daily plays for each listener location."""
    return forecast.forecast_location_plays(Dataset(spark, data_dir).events, cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.cluster_listeners(Dataset(spark, data_dir).events)


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release year of each new song in the next catalogue delivery."""
    dataset = Dataset(spark, data_dir)
    existing_ids = dataset.catalogue.select("song_id").distinct()
    new_songs = lookup(dataset.new_catalogue, existing_ids, ["song_id"], "left_anti")
    return release_years.estimate_release_years(dataset.catalogue, new_songs)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that are frequently played together."""
    return scenes.detect_artist_communities(play_fact(spark, data_dir))
