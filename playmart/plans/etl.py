"""The whole job: raw JSON files to staging tables, star schema, samples and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from playmart.operators.joins import union_labelled
from playmart.operators.ranking import count_by
from playmart.plans import inspection, reports, staging
from playmart.plans.build import StarBuild, reset_warehouse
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
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import run_concurrently, create_local_df
from playmart.sources import raw_files
from playmart.sources.raw_files import Location, WholeFileSource
from playmart.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

ShowCallback = Callable[[str], object]

_SECTION_COLUMNS = ("position", "name", "last_name", "cnt")
_SAMPLED_TABLES = (*STAGING_TABLES, USERS, SONGS, ARTISTS, TIME, SONGPLAY)
_STEP_SCHEMA = "step_no int, action string, target string, status string"


def run_etl(
    warehouse: Warehouse,
    logs: Location,
    songs: WholeFileSource,
    *,
    paths: Sequence[str] = EVENT_PATHS,
    append: bool = False,
    show: ShowCallback = print,
) -> DataFrame:
    """Load the JSON files, build the star, ``show`` samples of it and return its :func:`summary`.

    ``logs`` and ``songs`` are each a folder, a file, a pattern with ``*`` and ``?``, or a prefix.

    The warehouse is reset first, so running the job twice gives the same tables. With ``append``
    it is not: the delivery joins the staged rows, and the star rows of all of them are added to
    the stored ones. To add only what is new, see :mod:`playmart.maintenance`.
    """
    for location in (logs, songs):
        raw_files.require_exists(warehouse.spark, location)
    if not append:
        reset_warehouse(warehouse)
    staging.load_staging(warehouse, logs, songs, paths)
    StarBuild.from_staging(warehouse).run()
    _show_samples(warehouse, WAREHOUSE_TABLES, show)
    return summary(warehouse)


def run_etl_strict(
    warehouse: Warehouse,
    logs: Location,
    songs: WholeFileSource,
    *,
    paths: Sequence[str] = EVENT_PATHS,
    show: ShowCallback = print,
) -> DataFrame:
    """Run the job without a reset or any error tolerance, and go on after each failed step.

    A load or insert with any bad row leaves its table as it was. So does a step that breaks down,
    whose ``bad_rows`` are then null. Each cause is logged. Returns ``step_no``, ``action``,
    ``target``, ``status``, ``bad_rows`` and ``row_count``: the size of the table that a step
    writes, or the number of rows that it shows.
    """
    spark = warehouse.spark

    def load(table: Table, read: Callable, location: Location, *key_paths) -> int:
        raw_files.require_exists(spark, location)
        records = read(spark, location)
        loads = staging.load_all_or_nothing(
            warehouse, table, records, lit(""), *key_paths
        )
        return sum(load.bad_records for load in loads.collect())

    def insert(table: Table) -> int:
        return StarBuild.from_staging(warehouse).insert_if_clean(table)

    def writing(action: Callable[..., int], table: Table, *arguments) -> tuple:
        name = f"{action.__name__} {table.name}"
        bad_rows = _try_step(name, partial(action, table, *arguments))
        if bad_rows:
            log.warning("%s failed: %d input rows are at fault", name, bad_rows)
        size = _try_step(f"count {table.name}", lambda: warehouse.read(table).count())
        return (
            action.__name__,
            table.name,
            "done" if bad_rows == 0 else "failed",
            bad_rows,
            size,
        )

    def showing(action: str, target: str, step: Callable[[], int]) -> tuple:
        shown = _try_step(f"{action} {target}", step)
        return (
            action,
            target,
            *(("failed", None) if shown is None else ("done", 0)),
            shown,
        )

    def sample(table: Table) -> tuple:
        return showing(
            "sample", table.name, partial(_show_samples, warehouse, [table], show)
        )

    def report(section: str) -> tuple:
        return showing(
            "report", section, partial(_show_report, warehouse, section, show)
        )

    phases = [
        [
            partial(writing, load, STAGING_EVENTS, raw_files.read_lines, logs, paths),
            partial(writing, load, STAGING_SONGS, raw_files.read_whole_files, songs),
        ],
        [partial(writing, insert, table) for table in STAR_TABLES],
    ]
    steps = [step for phase in phases for step in run_concurrently(spark, phase)]
    steps += [
        *map(sample, _SAMPLED_TABLES),
        report("top_users"),
        report("top_locations"),
    ]
    numbered = [(step_no, *step) for step_no, step in enumerate(steps, 1)]
    return create_local_df(
        spark, numbered, f"{_STEP_SCHEMA}, bad_rows bigint, row_count bigint"
    )


def run_reports(warehouse: Tables, k: int = reports.REPORT_SIZE) -> DataFrame:
    """The top users and top locations of the stored tables, as two sections of one result."""
    songplay = warehouse.read(SONGPLAY)
    locations = reports.top_locations(songplay, k)
    sections = {
        "top_users": reports.top_users(songplay, warehouse.read(USERS), k),
        "top_locations": locations.select("position", "location", lit(None), "cnt"),
    }
    return union_labelled(
        "section", {n: s.toDF(*_SECTION_COLUMNS) for n, s in sections.items()}
    )


def summary(warehouse: Tables) -> DataFrame:
    """A section ``rows`` with the size of each table, followed by :func:`run_reports`.

    The size of the fact is the sum of the plays per location, which its report counts anyway.
    """
    per_location = count_by(warehouse.read(SONGPLAY), ["location"], "cnt")
    plays = per_location.agg(lit(SONGPLAY.name), coalesce(F.sum("cnt"), lit(0)))
    others = inspection.row_counts(
        warehouse, [t for t in WAREHOUSE_TABLES if t != SONGPLAY]
    )
    names = lit([table.name for table in WAREHOUSE_TABLES])
    position = array_position(names, col("table_name")).cast("int")
    sizes = others.union(plays).select(
        lit("rows"), position, "table_name", lit(None), "row_count"
    )
    return sizes.toDF("section", *_SECTION_COLUMNS).unionByName(run_reports(warehouse))


def _try_step(name: str, step: Callable[[], int]) -> int | None:
    try:
        return step()
    except (PySparkException, Py4JJavaError, OSError, RuntimeError):
        log.exception("%s failed", name)
        return None


def _show_samples(
    warehouse: Tables, tables: Sequence[Table], show: ShowCallback
) -> int:
    samples = inspection.sample_tables(warehouse, tables).collect()
    for sample in samples:
        show(f"{sample.table_name} sample {sample.sample_no}: {sample.row_json}")
    return len(samples)


def _show_report(warehouse: Tables, section: str, show: ShowCallback) -> int:
    lines = run_reports(warehouse).filter(col("section") == section).collect()
    for line in sorted(lines, key=lambda line: line.position):
        name = " ".join(filter(None, (line.name, line.last_name)))
        show(f"{section} {line.position}: {name}, {line.cnt} plays")
    return len(lines)
