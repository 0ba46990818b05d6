"""Maintenance jobs, each run on a :class:`~playmart.sources.datasets.Dataset` directory.

Incremental jobs start from an empty scratch store, apply the historical data as load 1 and the
next delivery as load 2, and return the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from playmart.functions.text import null_if_empty
from playmart.maintenance import dimensions, exports, history, privacy, totals
from playmart.maintenance.copies import deduplicate_plays
from playmart.maintenance.deliveries import LiveWarehouse, apply_delivery
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.staged import SOURCE_LOCATION_COLUMNS, StagingTable
from playmart.operators.joins import hint_hash_join_if_large, union_labelled
from playmart.operators.keys import next_surrogate_key, with_surrogate_key
from playmart.plans.build import StarBuild
from playmart.plans.inputs import play_fact
from playmart.plans.reports import top_users
from playmart.schemas import SONGPLAY, STAGING_EVENTS, USERS
from playmart.session import run_concurrently, scratch_folder
from playmart.sources.datasets import Dataset
from playmart.sources.json_records import JsonColumn
from playmart.sources.store import DailyTable, Store
from playmart.sources.warehouse import Warehouse

NEW_EVENT_COLUMNS = (
    JsonColumn("trial_group", "string", "$.trial.group"),
    JsonColumn("first_tag", "string", "$.tags[0]"),
    JsonColumn("offline", "boolean", "$.offline"),
)


def append_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next batch, skipping previously delivered events, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    fact = PlayFact(Store.scratch(spark))
    fact.append_new(1, dataset.events, dataset.catalogue)
    fact.append_new(2, dataset.new_events, dataset.catalogue)
    return fact.rows.read()


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows backfilled for late-arriving songs in the next catalogue delivery."""
    dataset = Dataset(spark, data_dir)
    fact = PlayFact(Store.scratch(spark))
    fact.append(1, dataset.events, dataset.catalogue)
    fact.backfill(2, dataset.new_catalogue)
    return fact.rows.read_load(2).drop("load_no")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after merging the next batch of events."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    dimensions.merge_users(store, 1, dataset.events)
    return dimensions.merge_users(store, 2, dataset.new_events).drop("load_no")


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song dimension after merging the next catalogue delivery."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    dimensions.merge_songs(store, 1, dataset.catalogue)
    return dimensions.merge_songs(store, 2, dataset.new_catalogue).drop("load_no")


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist after merging the next catalogue delivery."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    dimensions.merge_artists(store, 1, dataset.catalogue)
    return dimensions.merge_artists(store, 2, dataset.new_catalogue).drop("load_no")


def extend_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after adding the timestamps from the next batch."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    dimensions.extend_time(store, 1, dataset.events)
    return dimensions.extend_time(store, 2, dataset.new_events)


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals after the next batch; ``refreshed`` flags the recomputed days."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    totals.refresh_daily_totals(store, 1, dataset.events)
    totals.refresh_daily_totals(store, 2, dataset.new_events)
    totals_df = DailyTable(store, totals.DAILY_TOTALS).read()
    return totals_df.withColumn("refreshed", col("load_no") == 2).drop(
        "epoch_day", "load_no"
    )


def incremental_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users from a star schema built incrementally from both deliveries."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    apply_delivery(store, 0, dataset.events, dataset.catalogue)
    apply_delivery(store, 1, dataset.new_events, dataset.new_catalogue)
    return top_users(PlayFact(store).rows.read(), dimensions.read_stored_users(store))


def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate two append runs, returning each play with its run number and duplicate count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    first_run = StarBuild(warehouse, dataset.events, dataset.catalogue)
    first_run.run([SONGPLAY])
    next_id = next_surrogate_key(warehouse.read(SONGPLAY), SONGPLAY.key)
    inputs = dataset.events.union(dataset.new_events), dataset.catalogue.union(
        dataset.new_catalogue
    )
    StarBuild(warehouse, *inputs, earlier=first_run).run([SONGPLAY], first_id=next_id)

    removed_df = deduplicate_plays(warehouse)
    run_no = when(col(SONGPLAY.key) < next_id, 1).otherwise(2)
    plays = warehouse.read(SONGPLAY).withColumn("run_no", run_no)
    return plays.join(hint_hash_join_if_large(removed_df), SONGPLAY.key, "left").fillna(
        0, ["removed"]
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records, replay the submitted repairs, and return each record's outcome."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)

    def replay(
        source: str, staging: StagingTable, records: DataFrame, *columns: str
    ) -> DataFrame:
        staging.load(1, records)
        staging.replay(2, dataset.repairs.filter(col("source") == source))
        outcome = "if(repair_id IS NULL, 'loaded', 'repaired')"
        loaded_df = staging.rows.read().selectExpr(
            *SOURCE_LOCATION_COLUMNS, outcome, "repair_id", *columns
        )
        loaded_df = loaded_df.toDF(
            *SOURCE_LOCATION_COLUMNS,
            "outcome",
            "repair_id",
            "artist",
            "title",
            "seconds",
            "ts",
        )
        quarantined_df = staging.quarantine.read().select(
            *SOURCE_LOCATION_COLUMNS, lit("quarantined").alias("outcome")
        )
        return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)

    event_args = (
        StagingTable.events(store),
        dataset.log_lines,
        "artist",
        "song",
        "length",
        "ts",
    )
    song_args = (
        StagingTable.songs(store),
        dataset.song_files,
        "artist_name",
        "title",
        "duration",
        "NULL",
    )
    events, songs = run_concurrently(
        spark,
        [partial(replay, "events", *event_args), partial(replay, "songs", *song_args)],
    )
    return union_labelled("source", {"events": events, "songs": songs})


def evolve_event_schema(
    spark: SparkSession, data_dir: str, added: Sequence[JsonColumn] = NEW_EVENT_COLUMNS
) -> DataFrame:
    """Load a batch with ``added`` columns, then count events by load, page and those columns."""
    dataset = Dataset(spark, data_dir)
    staging = StagingTable.events(Store.scratch(spark))
    staging.append_typed(1, dataset.events)
    staging.load(2, dataset.log_lines, added)
    groups = staging.rows.read().groupBy(
        "load_no", "page", *(column.name for column in added)
    )
    return groups.agg(
        count("*").alias("events"),
        count_distinct(null_if_empty("userid")).alias("listeners"),
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return each listener's subscription level history."""
    return history.rebuild_level_history(
        Warehouse.scratch(spark), Dataset(spark, data_dir).events
    )


def purge_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events, plays and users, purge closed accounts, and return the purge report."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: warehouse.append(STAGING_EVENTS, dataset.events),
            lambda: StarBuild(warehouse, dataset.events, dataset.catalogue).run(
                [SONGPLAY, USERS]
            ),
        ],
    )
    return privacy.purge_closed_accounts(warehouse)


def block_purged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge closed accounts, redeliver all events, and count stored events and plays per user."""
    dataset = Dataset(spark, data_dir)
    warehouse = LiveWarehouse(Store.scratch(spark))
    warehouse.stage("history", dataset.events, dataset.catalogue)
    privacy.purge_store(warehouse.store)
    warehouse.merge_events("resent", dataset.events.union(dataset.new_events))
    events = warehouse.read(STAGING_EVENTS).selectExpr(
        "userid AS user_id", "false AS is_play"
    )
    combined_df = events.union(warehouse.read(SONGPLAY).selectExpr("user_id", "true"))
    return combined_df.groupBy("user_id").agg(
        count_if(~col("is_play")).alias("events"), count_if("is_play").alias("plays")
    )


def export_plays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the play fact table partitioned by month and return the manifest."""
    songplay = with_surrogate_key(play_fact(spark, data_dir), SONGPLAY.key)
    return exports.export_plays_by_month(songplay, scratch_folder(spark))


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a random 10% sample of listeners and count exported events and sessions per user."""
    sampled_df = exports.export_listener_sample(
        Dataset(spark, data_dir).events, scratch_folder(spark)
    )
    return sampled_df.groupBy(col("userid").alias("user_id")).agg(
        count("*").alias("events"), count_distinct("sessionid").alias("sessions")
    )
