"""Core jobs, each run against a :class:`~playmart.sources.datasets.Dataset` directory.

Jobs that write tables use a new scratch warehouse and read their result back from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.constraints import ValidationResult
from playmart.operators.joins import union_all, union_labelled
from playmart.plans import build, etl, inspection, reports, staging, star
from playmart.plans.build import StarBuild
from playmart.plans.inputs import (
    bucketed_scratch_warehouse,
    play_fact,
    raw_folders,
    whole_raw_folders,
)
from playmart.schemas import (
    ARTISTS,
    EVENT_PATHS,
    SONGPLAY,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
    quarantine_of,
)
from playmart.session import materialize, run_concurrently
from playmart.sources.archives import ArchivedFolder, restore_files
from playmart.sources.datasets import Dataset
from playmart.sources.files import temporary_folder
from playmart.sources.raw_files import RawFiles, read_lines, read_whole_files
from playmart.sources.warehouse import Warehouse

# Logs: one file, a partial file name, all files. Songs: a directory, a case mismatch, all files.
LOG_PREFIXES = ("logs/2021/02/2021-02-08-c0000.json", "logs/2021/02/2021-02-1", "")
SONG_PREFIXES = ("catalog/A/", "Catalog", "")


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw files and return row counts, top users and top locations."""
    with raw_folders(spark, data_dir) as (logs, songs):
        return etl.run_etl(Warehouse.scratch(spark), logs, songs)


def etl_keep_going(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline in strict mode on top of a staged batch and return each step's status."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging.stage_typed_batch(warehouse, data.new_events, data.new_catalogue)
    with raw_folders(spark, data_dir) as (logs, songs):
        return etl.run_etl_strict(warehouse, logs, songs)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse containing staged rows and list the columns of its empty tables."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    build.reset_warehouse(warehouse)
    return inspection.describe(warehouse)


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the event staging table from JSON Lines files, quarantining invalid lines."""
    warehouse = Warehouse.scratch(spark)
    with temporary_folder(spark) as logs_dir:
        restore_files(Dataset(spark, data_dir).log_lines, logs_dir)
        staging.load_event_logs(warehouse, logs_dir)
    return warehouse.read(STAGING_EVENTS)


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the song staging table from a JSON file tree, quarantining invalid files."""
    warehouse = Warehouse.scratch(spark)
    staging.load_song_files(
        warehouse, ArchivedFolder(Dataset(spark, data_dir).song_files)
    )
    return warehouse.read(STAGING_SONGS)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both staging tables and return row counts for them and their quarantine tables."""
    warehouse = Warehouse.scratch(spark)
    with raw_folders(spark, data_dir) as (logs, songs):
        staging.load_staging(warehouse, logs, songs)
    return inspection.row_counts(
        warehouse, [*STAGING_TABLES, *map(quarantine_of, STAGING_TABLES)]
    )


def load_staging_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load per log file and song directory, and return each load's status."""
    with raw_folders(spark, data_dir) as (logs, songs):
        return staging.load_staging_all_or_nothing(
            Warehouse.scratch(spark), logs, songs
        )


def load_by_prefix(
    spark: SparkSession,
    data_dir: str,
    log_prefixes: Sequence[str] = LOG_PREFIXES,
    song_prefixes: Sequence[str] = SONG_PREFIXES,
) -> DataFrame:
    """Load the files under each prefix in turn and count stored and quarantined rows per file."""
    warehouse = Warehouse.scratch(spark)
    counts_by_load = {}

    def load(
        first_load_no: int, source: str, table: Table, reader, root, prefixes, paths
    ) -> None:
        for load_no, prefix in enumerate(prefixes, first_load_no):
            raw_df = reader(spark, RawFiles(root, prefix))
            counts_df = staging.load_records_with_counts(
                warehouse, table, raw_df, paths
            )
            counts_by_load[load_no] = counts_df.select(lit(source).alias("source"), "*")

    with whole_raw_folders(spark, data_dir) as (logs, songs):
        log_args = (
            "events",
            STAGING_EVENTS,
            read_lines,
            logs,
            log_prefixes,
            EVENT_PATHS,
        )
        song_args = (
            "songs",
            STAGING_SONGS,
            read_whole_files,
            songs,
            song_prefixes,
            None,
        )
        song_load_no = len(log_prefixes) + 1
        run_concurrently(
            spark,
            [partial(load, 1, *log_args), partial(load, song_load_no, *song_args)],
        )
    return union_labelled("load_no", counts_by_load)


def enforce_table_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two batches with column widths enforced and return a width report for each load."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for table in STAGING_TABLES:
        warehouse.create(table, enforce_widths=True)
    batches = [(data.events, data.catalogue), (data.new_events, data.new_catalogue)]
    reports_by_load = {}
    for load_no, batch in enumerate(batches, 1):
        staging.stage_typed_batch(warehouse, *batch)
        table_reports = map(
            partial(inspection.width_report, warehouse), STAGING_TABLES, batch
        )
        reports_by_load[load_no] = materialize(union_all(table_reports))
    return union_labelled("load_no", reports_by_load)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five star schema tables and return their row and distinct key counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    StarBuild(warehouse, data.events, data.catalogue).run()
    return inspection.key_counts(warehouse, STAR_TABLES)


def build_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the new batch, failing any table with an invalid input row."""
    data = Dataset(spark, data_dir)
    return StarBuild(
        Warehouse.scratch(spark), data.new_events, data.new_catalogue
    ).run_strictly()


def rerun_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and build two batches without a reset, and count rows and keys after each run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batches = [(data.events, data.catalogue), (data.new_events, data.new_catalogue)]
    counts_by_run, builder = {}, None
    for run_no, batch in enumerate(batches, 1):
        staging.stage_typed_batch(warehouse, *batch)
        builder = StarBuild.from_staging(warehouse, earlier=builder)
        builder.run()
        counts_by_run[run_no] = materialize(inspection.key_counts(warehouse))
    return union_labelled("run_no", counts_by_run)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing songs and updating the build log, then resume the build."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    interrupted_builder = StarBuild(warehouse, data.events, data.catalogue)
    interrupted_builder.resume([SONGPLAY, USERS])
    interrupted_builder.run([SONGS])

    StarBuild(
        Warehouse(spark, warehouse.database), data.events, data.catalogue
    ).resume()
    counts_df = inspection.key_counts(warehouse, STAR_TABLES)
    return warehouse.read(build.BUILD_LOG).join(counts_df, "table_name")


def sample_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten random rows from each of the seven warehouse tables."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    StarBuild.from_staging(warehouse).run()
    return inspection.sample_tables(warehouse)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both top-five reports against the warehouse tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    StarBuild(warehouse, data.events, data.catalogue).run([SONGPLAY, USERS])
    return etl.run_reports(warehouse)


def fact_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: plays joined to songs on title, artist and duration."""
    data = Dataset(spark, data_dir)
    return _write_and_read_back(
        spark, SONGPLAY, star.songplay(data.events, data.catalogue)
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension, with each user as of their latest event."""
    return _write_and_read_back(
        spark, USERS, star.users(Dataset(spark, data_dir).events)
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension, with the release year as an integer."""
    return _write_and_read_back(
        spark, SONGS, star.songs(Dataset(spark, data_dir).catalogue)
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension, with every distinct version of each artist."""
    return _write_and_read_back(
        spark, ARTISTS, star.artists(Dataset(spark, data_dir).catalogue)
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension, with calendar attributes for each play timestamp."""
    return _write_and_read_back(spark, TIME, star.time(Dataset(spark, data_dir).events))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by play count, with their names."""
    users_df = star.users(Dataset(spark, data_dir).events).rows
    return reports.top_users(play_fact(spark, data_dir), users_df)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listener locations by play count."""
    return reports.top_locations(play_fact(spark, data_dir))


def songplay_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every play enriched with artist and calendar attributes."""
    return reports.songplay_wide(
        play_fact(spark, data_dir), Dataset(spark, data_dir).catalogue
    )


def write_staging_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both staging tables bucketed by title and return the row counts per title."""
    data = Dataset(spark, data_dir)
    warehouse = bucketed_scratch_warehouse(spark)
    staging.stage_typed_batch(warehouse, data.events, data.catalogue)
    return reports.rows_per_title(
        warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    )


def write_star_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays, users and songs bucketed by their keys and query them for per-user activity."""
    data = Dataset(spark, data_dir)
    warehouse = bucketed_scratch_warehouse(spark)
    StarBuild(warehouse, data.events, data.catalogue).run([SONGPLAY, USERS, SONGS])
    return reports.activity_per_user(
        warehouse.read(SONGPLAY), warehouse.read_by_bucket(USERS), warehouse.read(SONGS)
    )


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging.stage_typed_batch(warehouse, data.events, data.catalogue)
    return warehouse


def _write_and_read_back(
    spark: SparkSession, table: Table, result: ValidationResult
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    build.insert(warehouse, table, result)
    return warehouse.read(table)
