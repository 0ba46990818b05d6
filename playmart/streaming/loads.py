"""Streaming ingestion into the staging table, the play fact table or the full star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.maintenance.deliveries import LiveWarehouse
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.staged import StagingTable
from playmart.schemas import EVENT_PATHS, Table
from playmart.session import create_local_df
from playmart.sources.json_records import JsonColumn
from playmart.sources.raw_files import (
    LINES_SCHEMA,
    RawFiles,
    is_hidden,
    read_listed_lines,
    stream_lines,
    with_line_numbers,
)
from playmart.sources.store import AppendTable, Store
from playmart.streaming import runner

HIDDEN_LOG_FILES = Table("hidden_log_files", {"stored_path": "string"})


def stage_log_lines(
    store: Store,
    load_no: int,
    lines: DataFrame,
    paths: Sequence[str] = EVENT_PATHS,
    added: Sequence[JsonColumn] = (),
) -> None:
    """Stage a batch's valid lines and quarantine invalid ones, each with its source location."""
    staging = StagingTable.events(store, paths)
    staging.store_parsed(load_no, with_line_numbers(staging.parse(lines, added)), added)


def build_from_log_lines(store: Store, load_no: int, lines: DataFrame) -> None:
    """Stage a batch of files and load its rows into the star schema."""
    stage_log_lines(store, load_no, lines)
    LiveWarehouse(store).build()


def ingest_inbox(
    store: Store,
    inbox: str,
    job: runner.Job,
    files_per_batch: int,
    interval: str | None = None,
) -> None:
    """Pass the lines of each file arriving in ``inbox`` to ``job`` once, including hidden files.

    Without an ``interval``, stop once all available files have been processed.
    """

    def process_batch(store: Store, load_no: int, lines: DataFrame) -> None:
        job(store, load_no, _with_hidden_files(store, load_no, lines, inbox))

    stream = stream_lines(store.spark, inbox, files_per_batch)
    runner.start(
        "logs", stream, store, process_batch, interval=interval
    ).awaitTermination()
    if not _new_hidden_files(store, inbox).isEmpty():
        load_no = store.load_number(
            f"hidden-logs-{StagingTable.events(store).rows.last_load()}"
        )
        process_batch(store, load_no, create_local_df(store.spark, [], LINES_SCHEMA))


def append_plays(
    store: Store, load_no: int, events: DataFrame, catalogue: DataFrame
) -> None:
    """Match a batch to the catalogue and append it to the play fact with new surrogate keys."""
    PlayFact(store).append(load_no, events, catalogue)


def _with_hidden_files(
    store: Store, load_no: int, lines: DataFrame, inbox: str
) -> DataFrame:
    """Union ``lines`` with those of the hidden files in ``inbox`` that Spark's file source skips.

    Each hidden file is assigned to the first batch that discovers it. The assignment is recorded
    before the file is read, so a retry reads the same files.
    """
    staging = StagingTable.events(store)
    file_log = AppendTable(store, HIDDEN_LOG_FILES)
    has_commits = any(
        table.is_finished(load_no) for table in (staging.rows, staging.quarantine)
    )
    if not has_commits and not (new_files := _new_hidden_files(store, inbox)).isEmpty():
        file_log.append(load_no, new_files)
    if not file_log.is_finished(load_no):
        return lines
    return lines.union(read_listed_lines(file_log.read_load(load_no), RawFiles(inbox)))


def _new_hidden_files(store: Store, inbox: str) -> DataFrame:
    staging = StagingTable.events(store).rows
    file_log = AppendTable(store, HIDDEN_LOG_FILES).read()
    load_numbers = (
        load_no for (load_no,) in file_log.select("load_no").distinct().collect()
    )
    loaded_files = file_log.filter(
        file_log.load_no.isin(*filter(staging.is_finished, load_numbers))
    )
    hidden_files = RawFiles(inbox).listed(store.spark).filter(is_hidden())
    return hidden_files.join(loaded_files, "stored_path", "left_anti")
