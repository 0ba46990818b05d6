"""The command line: ``python -m playmart COMMAND``, or the same arguments under spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.maintenance.copies import deduplicate_plays
from playmart.maintenance.deliveries import LiveWarehouse, apply_delivery
from playmart.maintenance.exports import export_plays_by_month
from playmart.maintenance.privacy import purge_closed_accounts, purge_store
from playmart.plans import etl, inspection, staging
from playmart.plans.build import StarBuild, reset_warehouse
from playmart.registry import all_queries
from playmart.schemas import (
    EVENT_PATHS,
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    quarantine_of,
)
from playmart.session import build_session, create_local_df
from playmart.sources import files, raw_files
from playmart.sources.store import Store
from playmart.sources.warehouse import Warehouse
from playmart.streaming import jobs, loads, runner

log = logging.getLogger(__name__)

Args = argparse.Namespace

LOG_JOBS = {"logs": loads.stage_log_lines, "star": loads.build_from_log_lines}


def reset(spark: SparkSession, args: Args) -> DataFrame:
    """Drop the seven warehouse tables and create them again, empty."""
    warehouse = _create_warehouse(spark, args)
    reset_warehouse(warehouse)
    return inspection.row_counts(warehouse)


def run(spark: SparkSession, args: Args) -> DataFrame:
    """Run the whole job: load the JSON files, build the star, show samples and reports."""
    given = _create_warehouse(spark, args), args.logs, args.songs
    options = {"paths": _read_json_paths(spark, args), "show": log.info}
    if args.strict:
        return etl.run_etl_strict(*given, **options)
    return etl.run_etl(*given, **options, append=args.append)


def load(spark: SparkSession, args: Args) -> DataFrame:
    """Append the JSON files to the staging tables. A store takes the same two locations once."""
    warehouse = _create_warehouse(spark, args)
    paths = _read_json_paths(spark, args)
    for location in (args.logs, args.songs):
        raw_files.require_exists(spark, location)
    if args.strict:
        report = staging.load_staging_all_or_nothing(
            warehouse, args.logs, args.songs, paths
        )
        return report.orderBy("status", "source", "prefix")
    if args.store:
        step = uuid.uuid5(uuid.NAMESPACE_URL, f"{args.logs} {args.songs}")
        load_no = warehouse.store.load_number(f"load-{step}")
        songs = raw_files.read_whole_files(spark, args.songs).withColumn(
            "line_no", lit(1)
        )
        warehouse.songs.load(load_no, songs)
        lines = raw_files.read_lines(spark, args.logs)
        loads.stage_log_lines(warehouse.store, load_no, lines, paths)
    else:
        staging.load_staging(warehouse, args.logs, args.songs, paths)
    return inspection.stored_and_quarantined_counts(warehouse, STAGING_TABLES)


def build(spark: SparkSession, args: Args) -> DataFrame:
    """Fill the star tables from the staging tables; in a store, from the newly staged rows."""
    warehouse = _create_warehouse(spark, args)
    if args.strict:
        return StarBuild.from_staging(warehouse).run_strictly()
    if args.store:
        warehouse.build()
    elif args.resume:
        StarBuild.from_staging(warehouse).resume()
    else:
        StarBuild.from_staging(warehouse).run()
    return inspection.stored_and_quarantined_counts(warehouse, STAR_TABLES)


def sample(spark: SparkSession, args: Args) -> DataFrame:
    """Show ten random rows of each table."""
    return inspection.sample_tables(_create_warehouse(spark, args))


def report(spark: SparkSession, args: Args) -> DataFrame:
    """Show the table sizes, the top users and the top locations."""
    return etl.summary(_create_warehouse(spark, args))


def sql(spark: SparkSession, args: Args) -> DataFrame:
    """Run a SQL statement on the warehouse tables. Those of a store can only be read."""
    spark = spark.newSession()
    warehouse = _create_warehouse(spark, args)
    for table in (*WAREHOUSE_TABLES, *map(quarantine_of, WAREHOUSE_TABLES)):
        if args.store:
            warehouse.read(table).createTempView(f"`{table.name}`")
        else:
            warehouse.create(table)
    if not args.store:
        spark.catalog.setCurrentDatabase(warehouse.database)
    return spark.sql(args.statement)


def purge(spark: SparkSession, args: Args) -> DataFrame:
    """Delete the rows of closed accounts from every table that names users."""
    if args.store:
        return purge_store(Store(spark, args.store))
    return purge_closed_accounts(_create_warehouse(spark, args))


def dedupe(spark: SparkSession, args: Args) -> DataFrame:
    """Delete the copies of plays from the fact, keeping each play's oldest id."""
    return deduplicate_plays(_create_warehouse(spark, args))


def export(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the play fact as one folder per month, with a manifest."""
    return export_plays_by_month(
        _create_warehouse(spark, args).read(SONGPLAY), args.folder
    )


def replay(spark: SparkSession, args: Args) -> DataFrame:
    """Load repaired versions of a store's quarantined records, each once."""
    warehouse = _create_warehouse(spark, args)
    repairs = spark.read.parquet(args.repairs).withColumnRenamed("raw_text", "record")
    load_no = warehouse.store.load_number(f"replay-{uuid.uuid4()}")
    for source, staged in (("events", warehouse.events), ("songs", warehouse.songs)):
        staged.replay(load_no, repairs.filter(col("source") == source))
    return inspection.stored_and_quarantined_counts(warehouse, STAGING_TABLES)


def compact(spark: SparkSession, args: Args) -> DataFrame:
    """Merge the small files of a store's tables, and list the folders that are no longer read."""
    obsolete = []
    for table in Store(spark, args.store).tables():
        table.compact()
        obsolete += [(table.table.name, folder) for folder in table.obsolete_folders()]
    return create_local_df(spark, obsolete, "table_name string, obsolete_folder string")


def merge(spark: SparkSession, args: Args) -> None:
    """Apply a typed delivery to the incrementally kept star schema of a store."""
    events = spark.read.schema(STAGING_EVENTS.ddl).parquet(args.events)
    songs = spark.read.schema(STAGING_SONGS.ddl).parquet(args.songs)
    apply_delivery(Store(spark, args.store), args.delivery, events, songs)


def stream(spark: SparkSession, args: Args) -> None:
    """Keep a table of a store current from the files that arrive in a folder."""
    store = Store(spark, args.store)
    if args.job in jobs.EVENT_JOBS:
        events = runner.stream_events(spark, args.inbox, args.files_per_batch)
        reader = spark.read.schema(STAGING_SONGS.ddl)
        more = (
            {"catalogue": reader.parquet(args.catalogue)}
            if args.job == "songplay"
            else {}
        )
        jobs.start(
            args.job, events, store, interval=args.every, **more
        ).awaitTermination()
    else:
        job = LOG_JOBS[args.job]
        loads.ingest_inbox(store, args.inbox, job, args.files_per_batch, args.every)


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a ready-made query on a dataset folder."""
    return all_queries()[args.name](spark, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a strict run, load or build left anything out."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:28}{function.__doc__}")
        return 0
    if args.command == "stream" and args.job == "songplay" and not args.catalogue:
        parser.error("the songplay stream needs --catalogue")
    if args.strict and args.store:
        parser.error(
            "--strict does not apply to a store, which quarantines what it cannot take"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return int(args.strict and not result.filter("status = 'failed'").isEmpty())


def _create_warehouse(spark: SparkSession, args: Args) -> Warehouse | LiveWarehouse:
    if args.store:
        return LiveWarehouse(Store(spark, args.store))
    return Warehouse(spark, args.database, args.warehouse, args.buckets)


def _read_json_paths(spark: SparkSession, args: Args) -> Sequence[str]:
    if args.key_paths is None:
        return EVENT_PATHS
    return json.loads(files.read_text(spark, args.key_paths))["jsonpaths"]


def _build_parser() -> argparse.ArgumentParser:
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    shown.add_argument(
        "--output", metavar="FOLDER", help="write the whole result as Parquet"
    )

    stored = argparse.ArgumentParser(add_help=False, parents=[shown])
    stored.add_argument(
        "--database", default="playmart", help="the warehouse's database"
    )
    stored.add_argument(
        "--warehouse", metavar="FOLDER", help="where that database lies"
    )
    stored.add_argument(
        "--buckets", type=int, help="give a new warehouse the bucketed layout"
    )

    either = argparse.ArgumentParser(add_help=False, parents=[stored])
    either.add_argument(
        "--store", metavar="FOLDER", help="use the tables of this store instead"
    )

    live = argparse.ArgumentParser(add_help=False, parents=[shown])
    live.add_argument("--store", required=True, metavar="FOLDER")

    raw = argparse.ArgumentParser(add_help=False)
    where = "a folder, a file, a pattern with * and ?, or a prefix"
    raw.add_argument(
        "--logs", required=True, metavar="PATH", help=f"JSON-lines logs: {where}"
    )
    raw.add_argument(
        "--songs", required=True, metavar="PATH", help="one-record JSON files, alike"
    )
    raw.add_argument(
        "--key-paths", metavar="FILE", help='{"jsonpaths": [...]}, one per log column'
    )

    parser = argparse.ArgumentParser(
        prog="playmart", description="A music-streaming warehouse."
    )
    parser.set_defaults(strict=False, store=None)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        command.set_defaults(action=action)
        return command

    add(reset, stored)
    running = add(run, stored, raw).add_mutually_exclusive_group()
    running.add_argument("--append", action="store_true", help="do not reset first")
    running.add_argument(
        "--strict",
        action="store_true",
        help="do not reset; fail a step on any bad row and go on",
    )
    add(load, either, raw).add_argument(
        "--strict",
        action="store_true",
        help="refuse a log file or song folder with any bad record",
    )
    mode = add(build, either).add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="refuse a table with any bad input"
    )
    mode.add_argument(
        "--resume", action="store_true", help="log finished tables and skip them"
    )
    for action in (sample, report, purge):
        add(action, either)
    add(sql, either).add_argument("statement")
    add(export, either).add_argument("folder")
    add(dedupe, stored)
    add(compact, live)
    add(replay, live).add_argument("--repairs", required=True, metavar="PARQUET")

    merging = add(merge, live)
    merging.add_argument(
        "--delivery", required=True, type=int, help="its number, ascending"
    )
    merging.add_argument("--events", required=True, metavar="PARQUET")
    merging.add_argument("--songs", required=True, metavar="PARQUET")

    streaming = add(stream, live)
    streaming.add_argument("job", choices=[*LOG_JOBS, *jobs.EVENT_JOBS])
    streaming.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="JSON for logs and star, else Parquet",
    )
    streaming.add_argument(
        "--catalogue", metavar="PARQUET", help="the songs for songplay"
    )
    streaming.add_argument("--files-per-batch", type=int, default=1000)
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )

    querying = add(query, shown)
    querying.add_argument("name", choices=all_queries(), metavar="NAME")
    querying.add_argument("--data", required=True, metavar="FOLDER")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser
