"""Load raw JSON into the staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, regexp_extract, when

from playmart.operators.constraints import ValidationResult
from playmart.operators.joins import lookup, union_labelled
from playmart.plans.build import insert
from playmart.schemas import (
    EVENT_PATHS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    quarantine_of,
)
from playmart.session import materialize, run_concurrently
from playmart.sources.files import temporary_table
from playmart.sources.json_records import (
    bad_records,
    is_invalid_record,
    is_valid_record,
    parse_records,
)
from playmart.sources.raw_files import (
    Location,
    WholeFileSource,
    read_lines,
    read_whole_files,
)
from playmart.sources.warehouse import Warehouse


def load_records(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    paths: Sequence[str] | None = None,
) -> None:
    """Parse raw records once, append valid records to ``table`` and quarantine invalid ones."""
    with temporary_table(parse_records(raw_df, table, paths)) as df:
        insert(
            warehouse,
            table,
            ValidationResult(df.filter(is_valid_record()), bad_records(df)),
        )


def load_records_with_counts(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`load_records`; return ``rows_stored`` and ``quarantined`` per non-blank file."""
    with temporary_table(parse_records(raw_df, table, paths)) as df:
        insert(
            warehouse,
            table,
            ValidationResult(df.filter(is_valid_record()), bad_records(df)),
        )
        by_file = df.filter(is_valid_record() | is_invalid_record()).groupBy(
            "file_path"
        )
        valid_count = count_if(is_valid_record())
        invalid_count = count_if(is_invalid_record())
        return materialize(
            by_file.agg(
                valid_count.alias("rows_stored"), invalid_count.alias("quarantined")
            )
        )


def load_event_logs(
    warehouse: Warehouse,
    logs: Location,
    paths: Sequence[str] = EVENT_PATHS,
    table: Table = STAGING_EVENTS,
) -> None:
    """Load JSON Lines from a directory, glob or prefix, mapping key paths to columns in order."""
    load_records(warehouse, table, read_lines(warehouse.spark, logs), paths)


def load_song_files(
    warehouse: Warehouse, songs: WholeFileSource, table: Table = STAGING_SONGS
) -> None:
    """Load single-record JSON files from a directory, glob or prefix, matching keys to columns."""
    load_records(warehouse, table, read_whole_files(warehouse.spark, songs))


def load_staging(
    warehouse: Warehouse,
    logs: Location,
    songs: WholeFileSource,
    paths: Sequence[str] = EVENT_PATHS,
) -> None:
    """Load both staging tables, quarantining invalid records."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: load_event_logs(warehouse, logs, paths),
            lambda: load_song_files(warehouse, songs),
        ],
    )


def stage_typed_batch(
    warehouse: Warehouse, events_df: DataFrame, catalogue: DataFrame
) -> None:
    """Append a batch that already matches the staging schemas, without transforming it."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.append(STAGING_EVENTS, events_df),
            lambda: warehouse.append(STAGING_SONGS, catalogue),
        ],
    )


def load_all_or_nothing(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    prefix: Column,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Group records into one load per ``prefix`` and write only loads with no invalid records.

    All loads are validated in a single pass, and those that succeed are appended in a single
    write. Invalid records are quarantined. Returns one row per load: ``prefix``, ``records``,
    ``bad_records``, ``status`` and ``rows_stored``.
    """
    with temporary_table(
        parse_records(raw_df.withColumn("prefix", prefix), table, paths)
    ) as df:
        stats_df = materialize(
            df.groupBy("prefix").agg(
                count_if(is_valid_record() | is_invalid_record()).alias("records"),
                count_if(is_invalid_record()).alias("bad_records"),
            )
        )
        failed = col("bad_records") > 0
        valid_df = lookup(
            df.filter(is_valid_record()),
            stats_df.filter(failed),
            ["prefix"],
            "left_anti",
        )
        warehouse.append(quarantine_of(table), bad_records(df))
        warehouse.append(table, valid_df)
    return stats_df.withColumns(
        {
            "status": when(failed, "failed").otherwise("loaded"),
            "rows_stored": when(failed, 0).otherwise(col("records")),
        }
    )


def load_staging_all_or_nothing(
    warehouse: Warehouse,
    logs: Location,
    songs: WholeFileSource,
    paths: Sequence[str] = EVENT_PATHS,
) -> DataFrame:
    """Stage logs, then songs, in all-or-nothing loads and return each load's status by ``source``.

    Each log file and each directory of song files is a separate load.
    """
    spark = warehouse.spark
    file_path = col("file_path")
    parent_dir = regexp_extract("file_path", r"(?s)^(.*)/", 1)
    stats_by_source = {
        "events": load_all_or_nothing(
            warehouse, STAGING_EVENTS, read_lines(spark, logs), file_path, paths
        ),
        "songs": load_all_or_nothing(
            warehouse, STAGING_SONGS, read_whole_files(spark, songs), parent_dir
        ),
    }
    return union_labelled("source", stats_by_source)
