"""Tests for how often a live warehouse scans its large tables. All rows are synthetic."""

from __future__ import annotations

import json

import pytest

from playmart.maintenance.deliveries import LiveWarehouse
from playmart.maintenance.privacy import purge_store
from playmart.plans import star
from playmart.plans.etl import summary
from playmart.schemas import SONGPLAY, STAGING_EVENTS, USERS, quarantine_of
from playmart.session import materialize
from playmart.sources.store import LoadedTable
from tests.compare import assert_same_rows
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.test_plans import plan_of
from tests.volume.spies import spy_on


def spy_on_loads(monkeypatch) -> list[tuple[str, bool]]:
    """Record each load's target table and whether the load scans the staged events."""

    def describe_load(manifest_table, load_no, df, *args, **kwargs):
        return manifest_table.table.name, any(
            "/staging_events/" in path for path in df.inputFiles()
        )

    return spy_on(monkeypatch, LoadedTable, "_commit", describe_load)


def test_users_and_rejects_share_one_scan_per_batch(spark, store, monkeypatch):
    live = LiveWarehouse(store)
    loads = spy_on_loads(monkeypatch)
    null_key_events = [
        make_event(userid=None, ts=1),
        make_event(userid=None, ts=2, level="paid"),
    ] * 2
    first = [
        make_event(ts=5),
        make_event(userid="", ts=None),
        make_event(userid="2", firstname=None),
        *null_key_events,
    ]
    second = [
        make_event(ts=4, level="paid"),
        make_event(userid="", level="paid"),
        *[make_event(userid="2")] * 2,
    ]
    for batch_id, batch in enumerate([first, second, []]):
        live.stage(
            str(batch_id), make_events_df(spark, *batch), make_catalogue_df(spark)
        )
        live.build()

    users = live.read(USERS).select("user_id", "first_name", "level").collect()
    assert_same_rows(users, [(user_id, "Ada", "free") for user_id in ("", "1", "2")])
    (rejected_record,) = (
        json.loads(row.record) for row in live.read(quarantine_of(USERS)).collect()
    )
    assert (rejected_record["user_id"], rejected_record["level"]) == (None, "paid")
    assert [
        scans_staging for table, scans_staging in loads if table.startswith("users")
    ] == [False] * 6


@pytest.mark.parametrize("untimed_plays", [0, 1, 5])
def test_null_timestamp_scan_stops_at_first_match(spark, untimed_plays):
    events = [
        make_event(page="Home", ts=None),
        make_event(),
        *[make_event(ts=None)] * untimed_plays,
        make_event(ts=7),
    ]
    time_df, rejected_df = star.time(
        materialize(make_events_df(spark, *events), as_table=True)
    )
    assert "LocalLimit" in plan_of(rejected_df)
    expected = (
        [(None, "required", "start_time", '{"start_time":null}')]
        if untimed_plays
        else []
    )
    assert rejected_df.collect() == expected
    assert_same_rows(time_df.select("start_time").collect(), [(7,), (1000,)])


def test_merge_does_not_rehash_staged_events(spark, store, monkeypatch):
    history = [make_event(), make_event(), make_event(ts=None), make_event(userid=None)]
    new_events = [
        make_event(ts=1001),
        make_event(ts=1001),
        make_event(ts=None, userid=None),
    ]
    live = LiveWarehouse(store)
    live.stage("history", make_events_df(spark, *history), make_catalogue_df(spark))
    monkeypatch.setattr(live, "build", lambda: None)
    loads = spy_on_loads(monkeypatch)
    for batch_id, batch in enumerate([history + new_events, history, []]):
        live.merge_events(str(batch_id), make_events_df(spark, *batch))

    expected_df = make_events_df(spark, *history, *new_events)
    assert_same_rows(live.read(STAGING_EVENTS).collect(), expected_df.collect())
    assert loads == [("staging_events", False)] * 3


def test_purge_reports_row_counts_without_rereading_tables(spark, store, monkeypatch):
    live = LiveWarehouse(store)
    plays = [make_event(userid=user_id) for user_id in ("1", "1", "2", "2", "", None)]
    closure_events = [
        make_event(userid=user_id, ts=2000, page="CloseAccount")
        for user_id in ("1", "", None)
    ]
    live.stage(
        "history", make_events_df(spark, *plays), make_catalogue_df(spark, song())
    )
    live.build()
    live.merge_events(
        "later", make_events_df(spark, *closure_events, make_event(userid="2", ts=3000))
    )
    counts_before = {
        stored_table.table.name: stored_table.read().count()
        for stored_table in store.tables()
    }

    reads = spy_on(
        monkeypatch,
        LoadedTable,
        "read_folders",
        lambda manifest_table, *_: manifest_table.table.name,
    )
    report = purge_store(store).collect()
    fact_reads = reads.count(SONGPLAY.name)
    counts_after = {
        stored_table.table.name: stored_table.read().count()
        for stored_table in store.tables()
    }
    assert all(
        row_counts == [counts_before[name], counts_after[name]]
        for name, *row_counts, _ in report
    )
    assert ("songplay", 6, 4, 1) in report
    assert fact_reads == 1


def test_summary_scans_fact_table_only_for_its_two_reports(spark, store):
    live = LiveWarehouse(store)
    assert ("rows", 3, "songplay", None, 0) in summary(live).collect()
    plays = [make_event(location=location) for location in (None, None, "", *"aabcdef")]
    live.stage(
        "history", make_events_df(spark, *plays), make_catalogue_df(spark, song())
    )
    live.build()

    summary_df = summary(live)
    assert ("rows", 3, "songplay", None, 10) in summary_df.collect()
    scans = [line for line in plan_of(summary_df).splitlines() if "FileScan" in line]
    assert sum("struct<location:string>" in scan for scan in scans) == 1
    # Count-only scans are limited to the two staging tables, songs, artists and time.
    assert sum("struct<>" in scan for scan in scans) == 5
