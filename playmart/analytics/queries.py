"""Entry points that run each report on a :class:`~playmart.sources.datasets.Dataset` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    artists,
    catalogue,
    charts,
    listeners,
    sessions,
    sketches,
    traffic,
)
from playmart.plans.inputs import play_fact
from playmart.sources.datasets import Dataset
from playmart.sources.warehouse import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs per week, with their position in the previous week."""
    return charts.weekly_song_chart(play_fact(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per listener location, with local share and lift."""
    return charts.top_artists_by_location(play_fact(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and users for every hour of the week."""
    return charts.plays_by_weekday_hour(play_fact(spark, data_dir))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, users and artists by month, level and location, with all subtotals."""
    return charts.plays_cube(play_fact(spark, data_dir))


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pooled and per-user share of monthly plays."""
    return charts.artist_monthly_share(play_fact(spark, data_dir))


def song_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all played songs by play count, with the cumulative share of plays."""
    return charts.song_play_concentration(play_fact(spark, data_dir))


def catalog_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue songs, unplayed songs and plays by decade."""
    catalogue_df = Dataset(spark, data_dir).catalogue
    return catalogue.compute_coverage_by_decade(
        play_fact(spark, data_dir), catalogue_df
    )


def plays_by_artist_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    catalogue_df = Dataset(spark, data_dir).catalogue
    return catalogue.plays_by_artist_region(play_fact(spark, data_dir), catalogue_df)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same artist, matching transitively on shared names."""
    return catalogue.artist_identity_groups(Dataset(spark, data_dir).catalogue)


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by session co-occurrence."""
    return artists.related_artists(play_fact(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that frequently co-occur in a session."""
    return artists.frequent_artist_sets(play_fact(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist play transitions."""
    return artists.artist_flow_rank(Dataset(spark, data_dir).events)


def user_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's play count, distinct counts, top artist and artist diversity."""
    return listeners.build_taste_profiles(play_fact(spark, data_dir))


def recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's ten most recently played tracks."""
    return listeners.recent_plays(Dataset(spark, data_dir).events)


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listeners and exact rolling 1-, 7- and 28-day active listeners for each day."""
    return listeners.count_active_listeners(Dataset(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by sign-up week, counting listeners who play a song as active."""
    return listeners.cohort_retention(Dataset(spark, data_dir).events)


def subscriber_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily paying subscribers, with new subscribers, upgrades, downgrades and closures."""
    return listeners.compute_subscriber_balance(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from first free play through advert to subscription."""
    return listeners.upgrade_funnel(Dataset(spark, data_dir).events)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that share at least half of their tracks."""
    return listeners.find_similar_listeners(Dataset(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, activity, and entry and exit pages."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).events)


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each track is skipped before its midpoint."""
    return sessions.track_skip_rates(Dataset(spark, data_dir).events)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return sessions.compute_page_transitions(Dataset(spark, data_dir).events)


def upgrade_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a free listener on each page subscribes in the same session."""
    return sessions.compute_upgrade_probability_by_page(Dataset(spark, data_dir).events)


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent sessions, which may indicate account sharing."""
    return sessions.overlapping_sessions(Dataset(spark, data_dir).events)


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous events to the session's next user, falling back to the previous one."""
    return sessions.attribute_anonymous_events(Dataset(spark, data_dir).events)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return traffic.compute_peak_concurrent_plays(Dataset(spark, data_dir).events)


def error_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error rate of each client platform."""
    return traffic.error_rate_by_platform(Dataset(spark, data_dir).events)


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per hour and flag outliers against the hour-of-week baseline."""
    return traffic.detect_hourly_anomalies(Dataset(spark, data_dir).events)


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct users from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(
        sketches.ARTIST_AUDIENCE,
        sketches.build_daily_audience_sketches(play_fact(spark, data_dir)),
    )
    return sketches.estimate_artist_audience(warehouse.read(sketches.ARTIST_AUDIENCE))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session duration per month."""
    return sketches.estimate_session_quantiles(Dataset(spark, data_dir).events)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that account for at least 0.1% of all plays, using bounded memory."""
    return sketches.find_frequent_tracks(Dataset(spark, data_dir).events)
