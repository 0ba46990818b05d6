"""Queries that run each audit on a :class:`~playmart.sources.datasets.Dataset` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.joins import union_labelled
from playmart.plans.build import StarBuild
from playmart.plans.inputs import play_fact, raw_folders
from playmart.plans.staging import load_staging
from playmart.quality import audits, log_gaps, matching, raw_records, stored_tables
from playmart.schemas import (
    EVENT_KEYS,
    EVENT_PATHS,
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.datasets import Dataset
from playmart.sources.warehouse import Warehouse


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each length, NOT NULL and integer-year constraint."""
    dataset = Dataset(spark, data_dir)
    return audits.constraint_audit(dataset.events, dataset.catalogue)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in each dimension."""
    dataset = Dataset(spark, data_dir)
    return audits.primary_key_audit(dataset.events, dataset.catalogue)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: null, distinct and empty counts, max length and range."""
    dataset = Dataset(spark, data_dir)
    profiles = {
        STAGING_EVENTS.name: audits.profile_columns(dataset.events),
        STAGING_SONGS.name: audits.profile_columns(dataset.catalogue),
    }
    return union_labelled("table_name", profiles)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and failure reason of each raw record that cannot be loaded."""
    dataset = Dataset(spark, data_dir)
    errors = {
        "events": raw_records.find_load_errors(
            dataset.log_lines, STAGING_EVENTS, EVENT_PATHS
        ),
        "songs": raw_records.find_load_errors(dataset.song_files, STAGING_SONGS),
    }
    return union_labelled("source", errors)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw JSON key with its value types and whether it is in the expected schema."""
    dataset = Dataset(spark, data_dir)
    drift_reports = {
        "events": raw_records.detect_schema_drift(dataset.log_lines, EVENT_KEYS),
        "songs": raw_records.detect_schema_drift(
            dataset.song_files, STAGING_SONGS.columns
        ),
    }
    return union_labelled("source", drift_reports)


def play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged plays with the fact rows they produce, per day."""
    dataset = Dataset(spark, data_dir)
    return matching.play_reconciliation(dataset.events, dataset.catalogue)


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played tracks with no catalogue match, with the reason and play and listener counts."""
    dataset = Dataset(spark, data_dir)
    return matching.unmatched_tracks(dataset.events, dataset.catalogue)


def relaxed_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match plays that differ from the catalogue by case, spaces, a typo or duration."""
    dataset = Dataset(spark, data_dir)
    return matching.relaxed_song_match(dataset.events, dataset.catalogue)


def ambiguous_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys in the catalogue and count the extra fact rows they cause."""
    dataset = Dataset(spark, data_dir)
    return matching.ambiguous_catalog_keys(dataset.events, dataset.catalogue)


def session_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose item numbers indicate missing or duplicate records."""
    return log_gaps.session_log_gaps(Dataset(spark, data_dir).events)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by log file date and arrival delay in days."""
    return raw_records.arrival_delays(Dataset(spark, data_dir).log_lines)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and count the fact rows each dimension join would drop or duplicate."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    StarBuild(warehouse, dataset.events, dataset.catalogue).run()
    return stored_tables.foreign_key_audit(warehouse)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from raw files and count quarantined records by table and reason."""
    warehouse = Warehouse.scratch(spark)
    with raw_folders(spark, data_dir) as (log_dir, song_dir):
        load_staging(warehouse, log_dir, song_dir)
    StarBuild.from_staging(warehouse).run()
    return stored_tables.quarantine_summary(warehouse)


def placement_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent values of each large table's bucketing column."""
    dataset = Dataset(spark, data_dir)
    tables = [
        (STAGING_EVENTS, dataset.events),
        (STAGING_SONGS, dataset.catalogue),
        (SONGPLAY, play_fact(spark, data_dir)),
    ]
    hot_keys = {
        t.name: stored_tables.find_hot_keys(df, t.placed_by) for t, df in tables
    }
    return union_labelled("table_name", hot_keys)
