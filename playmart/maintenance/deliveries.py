"""Shared warehouse tables, updated incrementally by batch builds, delivery merges and streams."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from playmart.maintenance import dimensions
from playmart.maintenance.blocklist import Blocklist
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.ledger import to_ledger_entries
from playmart.maintenance.staged import StagingTable
from playmart.maintenance.totals import refresh_daily_totals
from playmart.operators.joins import lookup
from playmart.plans import star
from playmart.schemas import USERS, Table
from playmart.session import run_concurrently
from playmart.sources.files import temporary_table
from playmart.sources.journal import Journal
from playmart.sources.store import (
    KeyedTable,
    LoadedTable,
    SnapshotTable,
    Store,
    collect_distinct_days,
)

_RECORDING_COLUMNS = ("song_id", "title", "artist_name", "duration")


class LiveWarehouse:
    """The seven warehouse tables in a store, with each change applied atomically and exactly once.

    Rows land in the staging tables, and :meth:`build` loads the new ones into the star schema.
    Existing plays keep their ids. Steps are named by the caller: rerun an interrupted step before
    starting any other. Reports, samples and exports read it like any other warehouse.
    """

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self.events = StagingTable.events(store)
        self.songs = StagingTable.songs(store)
        self.fact = PlayFact(store)

    def read(self, table: Table) -> DataFrame:
        """Read one of the seven tables or its quarantine table, selecting the declared columns."""
        table_cls = KeyedTable if table == USERS else LoadedTable
        return table_cls(self.store, table).read().select(*table.columns)

    def stage(self, step: str, events: DataFrame, songs: DataFrame) -> None:
        """Append typed rows to the staging tables, unchanged."""
        load_no = self.store.load_number(step)
        run_concurrently(
            self.spark,
            [
                partial(self.events.append_typed, load_no, events),
                partial(self.songs.append_typed, load_no, songs),
            ],
        )

    def build(self) -> None:
        """Incrementally update the star schema and daily totals from newly staged rows.

        New songs are joined to unmatched plays, and new plays to all songs.
        """
        sources = [
            (self.songs, self._build_from_songs),
            (self.events, self._build_from_events),
        ]
        # Finish any interrupted build with its original input before processing newer loads.
        for staging, build_fn in sources:
            self._catch_up(
                staging, self._journal(staging, "begun").last().number, build_fn
            )
        for staging, build_fn in sources:
            self._catch_up(staging, staging.rows.last_load(), build_fn)

    def merge_events(self, step: str, events: DataFrame) -> None:
        """Stage and build the ``events`` not already staged. Duplicates within the batch are kept."""
        with self._not_yet_staged(Blocklist(self.store).admitted(events)) as new_events:
            self.events.append_typed(self.store.load_number(step), new_events)
        self.build()

    def merge_songs(self, step: str, songs: DataFrame) -> None:
        """Upsert new and corrected songs into the catalogue, and backfill unmatched plays.

        A redelivered recording replaces its earlier rows, so later plays do not fan out in the
        join. A corrected recording can still be matched by its previous spelling.
        """
        self.build()
        load_no = self.store.load_number(step)
        done_journal = self._journal(self.songs, "done")
        if done_journal.last().number < load_no:
            done_journal.write(load_no)
        catalogue = SnapshotTable(self.store, self.songs.rows.table)
        valid_songs = songs.dropna(subset=["song_id", "artist_id"])
        incoming_keys = valid_songs.select(*_RECORDING_COLUMNS).distinct()
        retained = lookup(
            catalogue.read(), incoming_keys, _RECORDING_COLUMNS, "left_anti"
        )
        merged = retained.unionByName(valid_songs, allowMissingColumns=True)
        run_concurrently(
            self.spark,
            [
                partial(catalogue.replace, load_no, merged),
                partial(self.fact.backfill, load_no, songs),
                partial(dimensions.merge_songs, self.store, load_no, songs),
                partial(dimensions.merge_artists, self.store, load_no, songs),
            ],
        )

    def _catch_up(
        self,
        staging: StagingTable,
        last_load: int,
        build_fn: Callable[[int, DataFrame], None],
    ) -> None:
        """Run ``build_fn`` on the unprocessed staged loads up to and including ``last_load``."""
        begun_journal = self._journal(staging, "begun")
        done_journal = self._journal(staging, "done")
        if (first_load := done_journal.last().number + 1) > last_load:
            return
        if not begun_journal.has(last_load):
            begun_journal.write(last_load)
        load_no = self.store.load_number(f"build-{staging.table.name}-{last_load}")
        build_fn(
            load_no,
            staging.table.conform(staging.rows.read_load(first_load, last_load)),
        )
        done_journal.write(last_load)

    def _build_from_songs(self, load_no: int, songs: DataFrame) -> None:
        jobs = [partial(dimensions.add_versions, self.store, load_no, songs)]
        if self.fact.rows.loads():
            jobs.append(partial(self.fact.backfill, load_no, songs))
        run_concurrently(self.spark, jobs)

    def _build_from_events(self, load_no: int, events: DataFrame) -> None:
        update_fns = (
            _merge_users_and_quarantine,
            dimensions.extend_time,
            refresh_daily_totals,
        )
        jobs = [
            partial(update_fn, self.store, load_no, events) for update_fn in update_fns
        ]
        processed_songs = self.songs.rows.read_load(
            0, self._journal(self.songs, "done").last().number
        )
        jobs.append(partial(self.fact.append, load_no, events, processed_songs))
        run_concurrently(self.spark, jobs)

    @contextmanager
    def _not_yet_staged(self, events: DataFrame) -> Iterator[DataFrame]:
        """Yield the ``events`` that are not already in the staging table.

        A resent event keeps its original timestamp, so only the batch's days are compared. A first
        anti-join on fingerprints alone finds the days with new events, so full rows are shuffled
        only for those days. The staged events are read and hashed once for both anti-joins.
        """

        def filter_new_entries(entries: DataFrame, days: Collection[int]) -> DataFrame:
            day_filter = col("epoch_day").isin(*days)
            existing = fingerprints.filter(day_filter).select("fingerprint")
            return lookup(
                entries.filter(day_filter), existing, ["fingerprint"], "left_anti"
            )

        ts = col("ts")
        entries = to_ledger_entries(events)
        min_ts, max_ts, days = entries.agg(
            F.min(ts), F.max(ts), collect_set("epoch_day")
        ).first()
        staged = to_ledger_entries(
            self.events.rows.read().filter(ts.isNull() | ts.between(min_ts, max_ts))
        )
        candidates = staged.filter(col("epoch_day").isin(*days))
        with temporary_table(
            candidates.select("fingerprint", "epoch_day")
        ) as fingerprints:
            new_days = collect_distinct_days(
                filter_new_entries(entries.select("fingerprint", "epoch_day"), days)
            )
            yield filter_new_entries(entries, new_days)

    def _journal(self, staging: StagingTable, state: str) -> Journal:
        return Journal(
            self.spark, f"{self.store.folder}/_builds/{staging.table.name}/{state}"
        )


def apply_delivery(
    store: Store, delivery_no: int, events: DataFrame, songs: DataFrame
) -> None:
    """Merge a delivery's songs and then its events. If interrupted, rerun the same delivery."""
    warehouse = LiveWarehouse(store)
    warehouse.merge_songs(f"delivery-{delivery_no}-songs", songs)
    warehouse.merge_events(f"delivery-{delivery_no}-events", events)


def _merge_users_and_quarantine(store: Store, load_no: int, events: DataFrame) -> None:
    """Merge users and quarantine rejected rows, aggregating the events by user only once."""
    with temporary_table(star.latest_user_states(events)) as latest_states:
        jobs = (dimensions.merge_users, dimensions.quarantine_keyless)
        run_concurrently(
            store.spark,
            [partial(job, store, load_no, events, latest_states) for job in jobs],
        )
