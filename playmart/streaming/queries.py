"""Entry points that run the streaming jobs on a :class:`~playmart.sources.datasets.Dataset`.

Each replays the log in several micro-batches into a scratch store and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.maintenance.deliveries import LiveWarehouse
from playmart.maintenance.dimensions import read_stored_users
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.privacy import purge_store
from playmart.maintenance.staged import SOURCE_LOCATION_COLUMNS, StagingTable
from playmart.operators.joins import union_labelled
from playmart.plans.etl import summary
from playmart.schemas import STAGING_EVENTS
from playmart.session import materialize
from playmart.sources.datasets import Dataset
from playmart.sources.store import DailyTable, Store
from playmart.streaming import counts, jobs, loads, reactions, runner, visits

SMALL_LOADS = 12


def stream_load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event staging table incrementally as JSON log files arrive."""
    store = Store.scratch(spark)
    _replay_logs(store, data_dir, loads.stage_log_lines)
    return (
        StagingTable.events(store)
        .rows.read()
        .select(*SOURCE_LOCATION_COLUMNS, *STAGING_EVENTS.columns)
    )


def stream_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the play fact table by matching streamed events to the stored catalogue."""
    store = _replay(
        spark, data_dir, "songplay", catalogue=Dataset(spark, data_dir).catalogue
    )
    return PlayFact(store).rows.read().drop("load_no")


def compact_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play fact in many small loads, compact it and return it with its file counts."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    with runner.trickle_events(dataset.events, SMALL_LOADS) as events:
        jobs.start(
            "songplay", events, store, catalogue=dataset.catalogue
        ).awaitTermination()
    fact = PlayFact(store).rows
    files_before = len(fact.read().inputFiles())
    fact.compact()
    store.remove_replaced(fact.table.name)
    plays = fact.read().drop("load_no")
    file_counts = {"files_before": files_before, "files_after": len(plays.inputFiles())}
    return plays.withColumns(
        {name: lit(n).cast("bigint") for name, n in file_counts.items()}
    )


def run_live_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table sizes and reports after each phase: build, merge, log streaming and purge."""
    dataset = Dataset(spark, data_dir)
    warehouse = LiveWarehouse(Store.scratch(spark))
    warehouse.stage("history", dataset.events, dataset.catalogue)
    phases = [
        warehouse.build,
        lambda: warehouse.merge_events("next-batch", dataset.new_events),
        lambda: _replay_logs(warehouse.store, data_dir, loads.build_from_log_lines),
        lambda: purge_store(warehouse.store),
    ]
    summaries = {}
    for phase_no, phase in enumerate(phases, 1):
        phase()
        summaries[phase_no] = materialize(summary(warehouse))
    return union_labelled("phase_no", summaries)


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user dimension from a stream of out-of-order events."""
    return read_stored_users(_replay(spark, data_dir, "users")).drop(
        "outcome", "load_no"
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays and errors per hour and level, deduplicating redelivered records."""
    store = _replay(spark, data_dir, "traffic")
    return DailyTable(store, counts.HOURLY_TRAFFIC).read().drop("epoch_day", "load_no")


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks per 24-hour window, sliding every six hours."""
    store = _replay(spark, data_dir, "trending")
    return DailyTable(store, counts.TRENDING_TRACKS).read().drop("epoch_day", "load_no")


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's events into visits, split by over 30 minutes of inactivity."""
    store = _replay(spark, data_dir, "visits")
    return DailyTable(store, visits.VISITS).read().drop("epoch_day", "load_no")


def stream_play_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every like, dislike and playlist addition with the play it is attributed to."""
    store = _replay(spark, data_dir, "reactions")
    return (
        DailyTable(store, reactions.PLAY_REACTIONS).read().drop("epoch_day", "load_no")
    )


def _replay(spark: SparkSession, data_dir: str, job_name: str, **job_kwargs) -> Store:
    store = Store.scratch(spark)
    with runner.replay_events(Dataset(spark, data_dir).events) as events:
        jobs.start(job_name, events, store, **job_kwargs).awaitTermination()
    return store


def _replay_logs(store: Store, data_dir: str, job: runner.Job) -> None:
    with runner.replay_log_files(Dataset(store.spark, data_dir).log_lines) as lines:
        runner.start("logs", lines, store, job).awaitTermination()
