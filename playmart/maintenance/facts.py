"""Incremental loads of the play fact table. Existing rows and their ids never change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.columns import present
from playmart.functions.events import is_play
from playmart.maintenance.ledger import EventLedger, to_ledger_entries
from playmart.operators.keys import next_surrogate_key, with_surrogate_key
from playmart.plans import star
from playmart.schemas import SONGPLAY, Table, quarantine_of
from playmart.session import run_concurrently
from playmart.sources.files import temporary_table
from playmart.sources.store import (
    AppendTable,
    SnapshotTable,
    Store,
    collect_distinct_days,
)

UNMATCHED_PLAYS = Table(
    "unmatched_plays",
    {
        "artist": "string",
        "song": "string",
        "length": "float",
        "start_time": "bigint",
        "user_id": "string",
        "level": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
)
UNMATCHED_AFTER_BACKFILL = Table("plays_left_by_backfill", UNMATCHED_PLAYS.columns)


class PlayFact:
    """A store's play fact table, along with the plays not yet matched to a song."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.rows = AppendTable(store, SONGPLAY)
        self.quarantine = AppendTable(store, quarantine_of(SONGPLAY))
        self._delivered = EventLedger(store, "delivered_plays")
        self._unmatched = AppendTable(store, UNMATCHED_PLAYS)
        self._left_by_backfill = SnapshotTable(store, UNMATCHED_AFTER_BACKFILL)

    def append(self, load_no: int, events: DataFrame, catalogue: DataFrame) -> None:
        """Join the plays in ``events`` to the catalogue and append the matches."""
        with temporary_table(
            star.match_plays(star.extract_plays(events), catalogue)
        ) as matches:
            valid_df, rejected_df = star.fact_rows(matches)
            run_concurrently(
                self.spark,
                [
                    lambda: self._append_with_ids(load_no, valid_df),
                    lambda: self.quarantine.append(load_no, rejected_df),
                    lambda: self._unmatched.append(
                        load_no, _get_pending_plays(matches)
                    ),
                ],
            )

    def append_new(self, load_no: int, events: DataFrame, catalogue: DataFrame) -> None:
        """Like :meth:`append`, but skip events that this method processed in earlier loads."""
        with temporary_table(to_ledger_entries(events.filter(is_play()))) as entries:
            days = collect_distinct_days(entries)
            new_events = self._delivered.unseen_before(load_no, days, entries)
            run_concurrently(
                self.spark,
                [
                    lambda: self.append(load_no, new_events, catalogue),
                    lambda: self._delivered.admit(load_no, days, entries),
                ],
            )

    def backfill(self, load_no: int, new_catalogue: DataFrame) -> None:
        """Append pending plays that match ``new_catalogue``, without rescanning old events."""
        if self._left_by_backfill.is_finished(load_no):
            return
        with temporary_table(
            star.match_plays(self.waiting(), new_catalogue)
        ) as matches:
            self._append_with_ids(load_no, star.fact_rows(matches).rows)
            self._left_by_backfill.replace(load_no, _get_pending_plays(matches))

    def waiting(self) -> DataFrame:
        """Return the plays left unmatched by the last backfill or by any later load."""
        last_backfill = self._left_by_backfill.last_load()
        unmatched_df = self._unmatched.read_load(
            last_backfill + 1, self._unmatched.last_load()
        )
        return self._left_by_backfill.read().unionByName(unmatched_df).drop("load_no")

    def _append_with_ids(self, load_no: int, df: DataFrame) -> None:
        # Surrogate keys increase across loads, so the latest non-empty load has the maximum.
        load_dfs = (
            self.rows.read_folders([load]) for load in reversed(self.rows.loads())
        )
        next_ids = (next_surrogate_key(load_df, SONGPLAY.key) for load_df in load_dfs)
        first_id = next(filter(None, next_ids), 0)
        self.rows.append(load_no, with_surrogate_key(df, SONGPLAY.key, first_id))


def _get_pending_plays(matches: DataFrame) -> DataFrame:
    """Return the unmatched plays that are eligible for backfill from a later catalogue."""
    return matches.filter(
        ~present("song_id") & present("start_time", "user_id", *star.MATCH_KEY)
    )
