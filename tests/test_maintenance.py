"""Idempotency and failure recovery tests for incremental jobs. SQL parity is tested elsewhere."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest

from playmart.functions.calendar import DAY_MS
from playmart.maintenance import dimensions, exports
from playmart.maintenance.copies import deduplicate_plays
from playmart.maintenance.deliveries import apply_delivery
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.history import LEVEL_HISTORY, rebuild_level_history
from playmart.maintenance.privacy import purge_closed_accounts
from playmart.maintenance.totals import DAILY_TOTALS, refresh_daily_totals
from playmart.plans import staging
from playmart.plans.build import StarBuild
from playmart.schemas import SONGPLAY, STAGING_EVENTS, USERS, quarantine_of
from playmart.sources import files
from playmart.sources.store import DailyTable, SnapshotTable
from playmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import (
    make_catalogue_df,
    make_event,
    make_events_df,
    make_songplay_df,
    song,
)
from tests.stops import Stop, match_commit_marker_write, stopping_at


def collect_plays(fact: PlayFact) -> list[tuple]:
    rows = fact.rows.read().collect()
    assert len({row.songplay_id for row in rows}) == len(rows)
    return sorted((row.start_time, row.load_no) for row in rows)


@pytest.mark.parametrize("stop_in", ["songplay", "delivered_plays"])
def test_new_plays_are_appended_exactly_once(spark, store, stop_in):
    fact = PlayFact(store)
    catalogue_df = make_catalogue_df(spark, song())
    fact.append_new(1, make_events_df(spark, make_event(ts=1)), catalogue_df)
    initial_plays = set(fact.rows.read().collect())
    duplicate = make_event(ts=1)
    near_duplicate = make_event(ts=1, method="PUT")
    batch_df = make_events_df(
        spark,
        duplicate,
        near_duplicate,
        make_event(ts=2),
        make_event(ts=2),
        make_event(ts=None),
    )

    with stopping_at(
        files, "write_text", match_commit_marker_write(stop_in, 2)
    ), pytest.raises(Stop):
        fact.append_new(2, batch_df, catalogue_df)
    for load_no in (2, 3):
        fact.append_new(load_no, batch_df, catalogue_df)
    fact.append_new(4, make_events_df(spark, make_event(ts=3)), catalogue_df)

    assert collect_plays(fact) == [(1, 1), (1, 2), (2, 2), (2, 2), (3, 4)]
    assert initial_plays <= set(fact.rows.read().collect())
    assert fact.quarantine.read().select("column_name", "load_no").collect() == [
        ("start_time", 2)
    ]


def test_unmatched_play_is_backfilled_exactly_once(spark, store):
    fact = PlayFact(store)
    updated_catalogue_df = make_catalogue_df(
        spark, song(), song(song_id="SO2", title="Beta")
    )
    events_df = make_events_df(
        spark,
        make_event(ts=1),
        make_event(ts=2, song="Beta"),
        make_event(ts=3, song="Gamma"),
    )
    fact.append(1, events_df, make_catalogue_df(spark, song()))
    is_mid_backfill_commit = match_commit_marker_write("plays_left_by_backfill", 2)
    with stopping_at(files, "write_text", is_mid_backfill_commit), pytest.raises(Stop):
        fact.backfill(2, updated_catalogue_df)
    for load_no in (2, 2, 3):
        fact.backfill(load_no, updated_catalogue_df)
    fact.append(
        4, make_events_df(spark, make_event(ts=4, song="Gamma")), updated_catalogue_df
    )
    fact.backfill(5, make_catalogue_df(spark, song(song_id="SO3", title="Gamma")))
    assert collect_plays(fact) == [(1, 1), (2, 2), (3, 5), (4, 5)]
    assert fact.waiting().isEmpty()


def test_late_event_does_not_overwrite_newer_state(spark, store):
    dimensions.merge_users(
        store,
        1,
        make_events_df(spark, make_event(ts=5, level="paid"), make_event(userid="2")),
    )
    batch_df = make_events_df(
        spark,
        make_event(ts=4),
        make_event(userid="2", ts=None, level=None),
        make_event(userid="3"),
    )
    with stopping_at(files, "write_text"), pytest.raises(Stop):
        dimensions.merge_users(store, 2, batch_df)
    assert dimensions.read_stored_users(store).count() == 2

    expected_states = [("1", "paid", 5), ("2", None, None), ("3", "free", 1000)]
    initial_outcomes = ["unchanged", "updated", "inserted"]
    redelivery_outcomes = ["unchanged"] * 3
    for load_no, outcomes in [
        (2, initial_outcomes),
        (2, initial_outcomes),
        (3, redelivery_outcomes),
    ]:
        merged_rows = (
            dimensions.merge_users(store, load_no, batch_df)
            .orderBy("user_id")
            .collect()
        )
        assert [
            (row.user_id, row.level, row.last_ts) for row in merged_rows
        ] == expected_states
        assert [row.outcome for row in merged_rows] == outcomes


def test_incoming_song_replaces_all_versions_unless_rejected(spark, store):
    initial_df = make_catalogue_df(
        spark, song(year="1"), song(year="2"), song(song_id="SO2", year="3")
    )
    dimensions.merge_songs(store, 1, initial_df)
    updates_df = make_catalogue_df(
        spark, song(year="4"), song(song_id="SO2", year="soon")
    )
    for load_no in (2, 3):
        merged_df = dimensions.merge_songs(store, load_no, updates_df)
        versions = merged_df.select("song_id", "year", "outcome").collect()
        assert sorted(versions) == [("SO1", 4, "replaced"), ("SO2", 3, "kept")]


def test_missing_artist_attributes_do_not_overwrite_existing_values(spark, store):
    existing_record = song(
        artist_location="Oslo", artist_latitude=1.5, artist_longitude=2.5
    )
    dimensions.merge_artists(store, 1, make_catalogue_df(spark, existing_record))
    partial_update = song(artist_name="Anne", artist_location="", artist_latitude=9.0)
    merged_df = dimensions.merge_artists(
        store, 2, make_catalogue_df(spark, partial_update)
    )
    assert merged_df.collect() == [("AR1", "Anne", "Oslo", 1.5, 2.5, "updated", 2)]


def test_time_dimension_has_no_duplicate_keys(spark, store):
    for load_no, timestamps in enumerate([[5, 9], [1, 5, 7, None], [1, 7], []], 1):
        batch_df = make_events_df(spark, *(make_event(ts=ts) for ts in timestamps))
        time_df = dimensions.extend_time(store, load_no, batch_df).select(
            "start_time", "load_no"
        )
    assert sorted(time_df.collect()) == [(1, 2), (5, 1), (7, 2), (9, 1)]


def test_daily_totals_overwrite_only_affected_days(spark, store):
    duplicate = make_event(ts=DAY_MS, length=10.0)
    refresh_daily_totals(
        store, 1, make_events_df(spark, make_event(ts=0, length=5.0), duplicate)
    )
    batch_df = make_events_df(
        spark,
        duplicate,
        make_event(ts=DAY_MS + 1, length=-1.0),
        make_event(ts=0, page="Home"),
    )
    with stopping_at(
        files, "write_text", match_commit_marker_write("daily_totals", 2)
    ), pytest.raises(Stop):
        refresh_daily_totals(store, 2, batch_df)
    for load_no in (2, 3):
        refresh_daily_totals(store, load_no, batch_df)
        assert sorted(
            DailyTable(store, DAILY_TOTALS).read().drop("epoch_day").collect()
        ) == [
            (date(1970, 1, 1), "free", 1, 1, 5.0, 1),
            (date(1970, 1, 2), "free", 2, 1, 10.0, load_no),
        ]


def test_delivery_updates_star_schema_exactly_once(spark, store):
    unmatched_event = make_event(ts=2, song="Beta")
    apply_delivery(
        store,
        0,
        make_events_df(spark, make_event(ts=1), unmatched_event),
        make_catalogue_df(spark, song()),
    )
    events_df = make_events_df(spark, unmatched_event, make_event(ts=3, level="paid"))
    songs_df = make_catalogue_df(
        spark, song(year="2002"), song(song_id="SO2", title="Beta")
    )
    with stopping_at(
        files, "write_text", match_commit_marker_write("songplay", 3)
    ), pytest.raises(Stop):
        apply_delivery(store, 1, events_df, songs_df)
    apply_delivery(store, 1, events_df, songs_df)
    assert collect_plays(PlayFact(store)) == [(1, 2), (2, 3), (3, 5)]
    assert dimensions.read_stored_users(store).first().level == "paid"
    assert SnapshotTable(store, dimensions.MERGED_SONGS).read().count() == 2


def test_purge_recovers_from_interruption_and_preserves_other_users(spark, warehouse):
    plays = [
        make_event(userid=user, ts=ts)
        for user in ("1", "2", "", None)
        for ts in (1, 9, None)
    ]
    account_closures = [
        make_event(userid=user, ts=5, page="CloseAccount")
        for user in ("1", "3", "", None)
    ]
    staging.stage_typed_batch(
        warehouse,
        make_events_df(spark, *plays, *account_closures),
        make_catalogue_df(spark, song()),
    )
    StarBuild.from_staging(warehouse).run([SONGPLAY, USERS])
    rebuild_level_history(warehouse, warehouse.read(STAGING_EVENTS))
    retained_plays = warehouse.read(SONGPLAY).filter("user_id != '1'").collect()

    with stopping_at(
        Warehouse, "rewrite", lambda _, table, df: table == USERS
    ), pytest.raises(Stop):
        purge_closed_accounts(warehouse)
    assert purge_closed_accounts(warehouse).collect() == [
        ("staging_events", 16, 11, 2),
        ("songplay", 4, 4, 0),
        ("users", 4, 2, 2),
    ]
    assert_same_rows(warehouse.read(SONGPLAY).collect(), retained_plays)
    assert {row.userid for row in warehouse.read(STAGING_EVENTS).collect()} == {
        "2",
        "",
        None,
    }
    assert {row.user_id for row in warehouse.read(LEVEL_HISTORY).collect()} == {"2"}
    quarantined_rows = warehouse.read(quarantine_of(SONGPLAY)).collect()
    counts_by_user = Counter(
        json.loads(row.record)["user_id"] for row in quarantined_rows
    )
    assert counts_by_user == {"": 1, "2": 1, None: 3}
    rerun_report = purge_closed_accounts(warehouse).collect()
    assert all(row.rows_before == row.rows_after for row in rerun_report)


def test_purge_removes_rows_quarantined_for_exceeding_column_width(spark, warehouse):
    warehouse.create(STAGING_EVENTS, enforce_widths=True)
    oversized_events = [make_event(userid=user, auth="w" * 2000) for user in ("1", "2")]
    warehouse.append(
        STAGING_EVENTS,
        make_events_df(spark, *oversized_events, make_event(page="CloseAccount")),
    )
    purge_closed_accounts(warehouse)
    quarantined_rows = warehouse.read(quarantine_of(STAGING_EVENTS)).collect()
    assert [json.loads(row.record)["userid"] for row in quarantined_rows] == ["2"]


def test_deduplication_is_idempotent_and_keeps_oldest_id(spark, warehouse):
    events_df = make_events_df(
        spark,
        make_event(ts=1),
        make_event(ts=1, method="PUT"),
        make_event(ts=2, location=None),
    )
    builder = StarBuild(warehouse, events_df, make_catalogue_df(spark, song()))
    builder.run([SONGPLAY])
    initial_plays = sorted(warehouse.read(SONGPLAY).collect(), reverse=True)
    oldest_by_ts = {row.start_time: row for row in initial_plays}
    builder.run([SONGPLAY])
    with stopping_at(files, "write_text"), pytest.raises(Stop):
        deduplicate_plays(warehouse)
    assert warehouse.read(SONGPLAY).count() == 6

    removed_counts = dict(deduplicate_plays(warehouse).collect())
    assert removed_counts == {
        oldest_by_ts[1].songplay_id: 3,
        oldest_by_ts[2].songplay_id: 1,
    }
    assert deduplicate_plays(warehouse).isEmpty()
    assert_same_rows(warehouse.read(SONGPLAY).collect(), oldest_by_ts.values())


def test_monthly_export_overwrites_only_affected_partition(spark, tmp_path):
    january = {"start_time": 0, "user_id": "1"}
    february = {"start_time": 31 * DAY_MS, "user_id": ""}
    exports.export_plays_by_month(
        make_songplay_df(spark, [january, february]), str(tmp_path)
    )
    january_files = sorted(tmp_path.glob("*/year=1970/month=1/*.parquet"))
    manifest_df = exports.export_plays_by_month(
        make_songplay_df(spark, [february] * 3), str(tmp_path)
    )
    manifest_rows = manifest_df.select("month", "row_count", "users").collect()
    assert sorted(manifest_rows) == [(1, 1, 1), (2, 3, 1)]
    assert sorted(tmp_path.glob("*/year=1970/month=1/*.parquet")) == january_files != []
    assert spark.read.parquet(str(tmp_path / "plays")).count() == 4


def test_listener_sample_includes_all_events_for_sampled_users(spark, tmp_path):
    users = [*map(str, range(400)), "", None]
    events_df = make_events_df(
        spark,
        *(make_event(userid=user, ts=ts) for user in users for ts in (1, 1, None)),
    )
    sampled_rows = exports.export_listener_sample(
        events_df, str(tmp_path / "copy")
    ).collect()
    sampled_users = {row.userid for row in sampled_rows}
    assert all(sampled_users) and abs(len(sampled_users) - 40) <= 25
    assert_same_rows(
        sampled_rows,
        [row for row in events_df.collect() if row.userid in sampled_users],
    )
