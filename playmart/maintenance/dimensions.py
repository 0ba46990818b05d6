"""Incrementally merge a delivery into the dimension tables without rereading earlier deliveries.

Each function applies one numbered load, and merges return the updated table. The ``outcome`` column
records how the latest load affected each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, lit, min_by, struct, when

from playmart.functions.columns import present
from playmart.functions.text import null_if_empty
from playmart.operators.aggregates import value_counts
from playmart.operators.constraints import ValidationResult
from playmart.operators.joins import lookup, union_labelled
from playmart.plans import star
from playmart.schemas import ARTISTS, SONGS, TIME, USERS, Table, quarantine_of
from playmart.session import run_concurrently
from playmart.sources.store import AppendTable, KeyedTable, SnapshotTable, Store

MERGED_USERS = USERS.with_columns(last_ts="bigint", outcome="string")
MERGED_SONGS = SONGS.with_columns(outcome="string")
MERGED_ARTISTS = ARTISTS.with_columns(outcome="string")


def merge_users(
    store: Store, load_no: int, events: DataFrame, newest: DataFrame | None = None
) -> DataFrame:
    """Upsert each user's latest state with its timestamp, so late-arriving rows cannot revert it.

    Only the users in ``events`` are compared, and only those with a newer state are written.
    ``events`` is not read if precomputed ``newest`` states are passed, as in :func:`star.users`.
    """
    table = KeyedTable(store, MERGED_USERS)
    incoming = (star.user_states(events) if newest is None else newest).filter(
        present("user_id")
    )
    existing = table.read(incoming).select(*incoming.columns)
    states = union_labelled("origin", {"stored": existing, "delivered": incoming})
    state = struct(struct(*star.USER_DETAILS).alias("details"), "last_ts")
    merged = states.groupBy("user_id").agg(
        min_by(state, star.user_state_sort_key()).alias("newest"),
        F.max(when(col("origin") == "stored", state)).alias("before"),
    )
    outcome = _merge_outcome(col("before.details"), col("newest.details"))
    changed = merged.filter(~equal_null("newest", "before"))
    table.upsert(
        load_no,
        changed.select("user_id", "newest.details.*", "newest.last_ts", outcome),
    )
    return read_stored_users(store)


def read_stored_users(store: Store) -> DataFrame:
    """Read the user dimension written by :func:`merge_users`."""
    table = KeyedTable(store, MERGED_USERS)
    outcome = when(col("load_no") == table.last_load(), col("outcome"))
    return table.read().withColumn("outcome", outcome.otherwise("unchanged"))


def add_versions(store: Store, load_no: int, catalogue: DataFrame) -> None:
    """Append new song and artist versions without replacing any existing rows."""

    def append_new_versions(
        table: Table, columns: Sequence[str], validated: ValidationResult
    ) -> None:
        target = AppendTable(store, table)
        new_rows = lookup(
            validated.rows, target.read(), columns, "left_anti", nulls_match=True
        )
        target.append(load_no, new_rows.withColumn("outcome", lit("inserted")))
        AppendTable(store, quarantine_of(table)).append(load_no, validated.rejects)

    run_concurrently(
        store.spark,
        [
            lambda: append_new_versions(
                MERGED_SONGS, list(SONGS.columns), star.songs(catalogue)
            ),
            lambda: append_new_versions(
                MERGED_ARTISTS, list(ARTISTS.columns), star.artists(catalogue)
            ),
        ],
    )


def quarantine_keyless(
    store: Store, load_no: int, events: DataFrame, newest: DataFrame | None = None
) -> None:
    """Quarantine the rows that the user and time dimensions reject for having a null key.

    See :func:`merge_users` for ``newest``.
    """
    for table, validated in (
        (USERS, star.users(events, newest)),
        (TIME, star.time(events)),
    ):
        AppendTable(store, quarantine_of(table)).append(load_no, validated.rejects)


def merge_songs(store: Store, load_no: int, catalogue: DataFrame) -> DataFrame:
    """Upsert songs, replacing all existing versions of each. Rejected rows replace nothing."""
    table = SnapshotTable(store, MERGED_SONGS)
    existing = table.read().select(*SONGS.columns)
    incoming, rejects = star.songs(catalogue)
    retained = lookup(
        existing, incoming.select("song_id").distinct(), ["song_id"], "left_anti"
    )
    existing_ids = existing.select(
        "song_id", lit("replaced").alias("outcome")
    ).distinct()
    merged = retained.withColumn("outcome", lit("kept")).unionByName(
        lookup(incoming, existing_ids, ["song_id"], "left").fillna(
            {"outcome": "inserted"}
        )
    )
    run_concurrently(
        store.spark,
        [
            lambda: table.replace(load_no, merged),
            lambda: AppendTable(store, quarantine_of(SONGS)).append(load_no, rejects),
        ],
    )
    return table.read()


def merge_artists(store: Store, load_no: int, catalogue: DataFrame) -> DataFrame:
    """Upsert one row per artist. Incoming attributes overwrite existing ones unless missing."""
    table = SnapshotTable(store, MERGED_ARTISTS)
    attributes = [name for name in ARTISTS.columns if name != ARTISTS.key]
    existing = (
        table.read()
        .groupBy("artist_id")
        .agg(F.max(struct(*attributes)).alias("before"))
    )
    merged = existing.join(
        get_most_common_artist_details(catalogue), "artist_id", "full"
    ).withColumns({name: coalesce(name, f"before.{name}") for name in attributes})
    table.replace(
        load_no, merged.select("*", _merge_outcome(col("before"), struct(*attributes)))
    )
    return table.read()


def get_most_common_artist_details(catalogue: DataFrame) -> DataFrame:
    """Return each artist's most common non-empty name, location and coordinates, independently."""
    attributes = {
        "name": null_if_empty("name"),
        "location": null_if_empty("location"),
        "position": when(
            present("latitude", "longitude"), struct("latitude", "longitude")
        ),
    }
    artists = star.extract_artists(catalogue).filter(present("artist_id"))
    counts = value_counts(
        artists.withColumns(attributes), ["artist_id"], list(attributes)
    )
    mode_exprs = [
        min_by(c, when(present(c), struct(-col("n"), c))).alias(c) for c in attributes
    ]
    modes = counts.groupBy("artist_id").agg(*mode_exprs)
    return modes.select("artist_id", "name", "location", "position.*")


def extend_time(store: Store, load_no: int, events: DataFrame) -> DataFrame:
    """Append new play timestamps to the time dimension.

    Only existing rows in the batch's time range are compared; Parquet statistics prune the rest.
    """
    table = AppendTable(store, TIME)
    time_rows = star.time(events).rows
    if table.loads():
        min_ts, max_ts = events.agg(F.min("ts"), F.max("ts")).first()
        existing = table.read().filter(col("start_time").between(min_ts, max_ts))
        time_rows = time_rows.join(existing, "start_time", "left_anti")
    table.append(load_no, time_rows.sortWithinPartitions("start_time"))
    return table.read()


def _merge_outcome(before: Column, after: Column) -> Column:
    outcome = when(before.isNull(), "inserted").when(before == after, "unchanged")
    return outcome.otherwise("updated").alias("outcome")
