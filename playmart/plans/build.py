"""Load the star schema in permissive, strict or resumable mode."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from playmart.functions.columns import present
from playmart.operators.coding import Codebook
from playmart.operators.constraints import ValidationResult
from playmart.operators.joins import exceeds_broadcast_threshold, lookup
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
    quarantine_of,
)
from playmart.session import run_concurrently, create_local_df
from playmart.sources.files import temporary_table
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_RUNS = Table("star_build_runs", {"run_no": "int"})
BUILD_LOG = Table("star_build_log", {"table_name": "string", "finished_in_run": "int"})


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the build history and recreate the seven tables empty. Unrelated tables are kept."""
    warehouse.drop(BUILD_LOG)
    warehouse.drop(BUILD_RUNS)
    warehouse.reset(WAREHOUSE_TABLES)


def insert(
    warehouse: Warehouse, table: Table, validated: ValidationResult, **options
) -> None:
    """Append valid rows to ``table`` using ``options``, and rejects to its quarantine table."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.append(table, validated.rows, **options),
            lambda: warehouse.append(quarantine_of(table), validated.rejects),
        ],
    )


@dataclass(frozen=True)
class StarBuild:
    """Loads the five star schema tables of a warehouse from staged events and songs.

    Each table depends only on staging, so the tables can be written concurrently. Loads are
    append-only and not idempotent: building twice duplicates every row, with new fact ids.

    ``earlier`` is a previous build over most of these events. Its :attr:`codebook` is reused.
    """

    warehouse: Warehouse
    events: DataFrame
    catalogue: DataFrame
    earlier: StarBuild | None = None

    @classmethod
    def from_staging(
        cls, warehouse: Warehouse, earlier: StarBuild | None = None
    ) -> StarBuild:
        """Create a builder over all rows in the warehouse's staging tables."""
        events = warehouse.read(STAGING_EVENTS)
        catalogue = warehouse.read(STAGING_SONGS)
        return cls(warehouse, events, catalogue, earlier)

    @cached_property
    def codebook(self) -> Codebook | None:
        """The dictionary encoding for strings in plays; None if the catalogue can be broadcast."""
        if not exceeds_broadcast_threshold(self.catalogue):
            return None
        previous = self.earlier.codebook if self.earlier else None
        return (
            previous
            if previous and previous.texts
            else star.build_play_codebook(self.events)
        )

    def run(
        self, tables: Sequence[Table] = STAR_TABLES, *, first_id: int | None = None
    ) -> None:
        """Append to ``tables``, quarantining rows that violate a constraint.

        ``first_id`` is the fact table's next surrogate key, if known; see :meth:`Warehouse.append`.
        """
        inserts = [partial(self._insert, table, first_id=first_id) for table in tables]
        run_concurrently(self.warehouse.spark, inserts)

    def run_strictly(self) -> DataFrame:
        """Append to each table only if no input row violates its constraints.

        A failure leaves its table unchanged and does not stop the others. Returns ``step_no``,
        ``table_name``, ``status``, ``bad_rows`` and the stored ``row_count``.
        """
        spark = self.warehouse.spark
        results = run_concurrently(
            spark, [partial(self._insert_strictly, t) for t in STAR_TABLES]
        )
        return create_local_df(
            spark,
            [(step_no, *result) for step_no, result in enumerate(results, 1)],
            "step_no int, table_name string, status string, bad_rows bigint, row_count bigint",
        )

    def insert_if_clean(self, table: Table) -> int:
        """Append to ``table`` only if all input rows are valid. Return the invalid row count."""
        invalid_count = self._inputs_at_fault(table).count()
        if not invalid_count:
            self.warehouse.append(table, self.derive(table).rows)
        return invalid_count

    def resume(self, tables: Sequence[Table] = STAR_TABLES) -> None:
        """Build, in order, the ``tables`` that the build log does not list as completed.

        Incomplete tables are reset first. Completed tables are skipped until the warehouse is
        reset.
        """
        completed = {row.table_name for row in self.warehouse.read(BUILD_LOG).collect()}
        pending = [table for table in tables if table.name not in completed]
        if not pending:
            return
        run_no = self.warehouse.read(BUILD_RUNS).count() + 1
        self._record(BUILD_RUNS, run_no)
        for table in pending:
            self.warehouse.reset([table])
            self._insert(table)
            self._record(BUILD_LOG, table.name, run_no)

    def derive(self, table: Table) -> ValidationResult:
        """Return the valid and rejected rows for one star schema table."""
        transforms = {
            SONGPLAY.name: lambda: star.songplay(
                self.events, self.catalogue, to_store=True, codebook=self.codebook
            ),
            USERS.name: partial(star.users, self.events),
            SONGS.name: partial(star.songs, self.catalogue),
            ARTISTS.name: partial(star.artists, self.catalogue),
            TIME.name: partial(star.time, self.events),
        }
        return transforms[table.name]()

    def _insert(self, table: Table, **options) -> None:
        if table == USERS:
            # Materialize one row per user so valid rows and rejects do not each scan the events.
            with temporary_table(star.latest_user_states(self.events)) as latest_states:
                insert(self.warehouse, table, star.users(self.events, latest_states))
        else:
            insert(self.warehouse, table, self.derive(table), **options)

    def _record(self, table: Table, *values: object) -> None:
        self.warehouse.append(
            table, create_local_df(self.warehouse.spark, [values], table.ddl)
        )

    def _insert_strictly(self, table: Table) -> tuple[str, str, int | None, int]:
        status, invalid_count = "failed", None
        try:
            if invalid_count := self.insert_if_clean(table):
                log.warning(
                    "%s was not filled: %d input rows are at fault",
                    table.name,
                    invalid_count,
                )
            else:
                status = "done"
        except (PySparkException, Py4JJavaError):
            log.exception("%s was not filled", table.name)
        return table.name, status, invalid_count, self.warehouse.read(table).count()

    def _inputs_at_fault(self, table: Table) -> DataFrame:
        """Return the staged rows that cause rejects, before any join fan-out or aggregation."""
        if table in (SONGS, ARTISTS):
            return self.derive(table).rejects
        if table == USERS:
            return self.events.filter(~present("userid"))
        plays = star.extract_plays(self.events)
        if table == TIME:
            return plays.filter(~present("start_time"))
        incomplete_plays = plays.filter(~present("start_time", "user_id"))
        catalogue_keys = (
            star.matchable_songs(self.catalogue).select(*star.MATCH_KEY).distinct()
        )
        return lookup(incomplete_plays, catalogue_keys, star.MATCH_KEY, "left_semi")
