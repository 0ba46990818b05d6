"""Integration tests for builds, merges, streaming, repairs and purges, using synthetic data."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from playmart.maintenance import dimensions
from playmart.maintenance.deliveries import LiveWarehouse
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.privacy import purge_store
from playmart.maintenance.staged import StagingTable
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    STAGING_EVENTS,
    TIME,
    USERS,
    quarantine_of,
)
from playmart.session import create_local_df
from playmart.sources import files
from playmart.sources import store as storage
from playmart.sources.json_records import JsonColumn
from playmart.sources.store import KeyedTable
from playmart.streaming import jobs, reactions, runner, visits
from tests.compare import assert_same_rows
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.stops import Stop, match_commit_marker_write, stopping_at

RECORDS_DDL = "file_path string, line_no bigint, record string"


def make_raw_records_df(spark, *records: str):
    return create_local_df(
        spark, [("a", n, record) for n, record in enumerate(records, 1)], RECORDS_DDL
    )


def test_interrupted_build_resumes_before_processing_new_rows(spark, store):
    warehouse = LiveWarehouse(store)
    late_song = song(song_id="SO2", title="Beta", artist_location="Oslo")
    first_batch_df = make_events_df(
        spark,
        make_event(ts=1),
        make_event(ts=2, song="Beta"),
        make_event(userid=None, ts=None),
    )
    warehouse.stage("first", first_batch_df, make_catalogue_df(spark, song()))
    with stopping_at(
        files, "write_text", match_commit_marker_write("unmatched_plays", 2)
    ), pytest.raises(Stop):
        warehouse.build()
    initial_plays = warehouse.read(SONGPLAY).collect()

    for _ in range(2):
        second_batch_df = make_events_df(spark, make_event(ts=3, level="paid"))
        warehouse.stage("second", second_batch_df, make_catalogue_df(spark, late_song))
        warehouse.build()
    plays = warehouse.read(SONGPLAY).collect()
    assert sorted(play.start_time for play in plays) == [1, 2, 3] and set(
        initial_plays
    ) < set(plays)
    assert len({play.songplay_id for play in plays}) == 3
    assert warehouse.read(USERS).select("level").collect() == [("paid",)]
    assert (warehouse.read(TIME).count(), warehouse.read(ARTISTS).count()) == (3, 2)
    assert [
        warehouse.read(quarantine_of(table)).count()
        for table in (SONGPLAY, USERS, TIME)
    ] == [1] * 3


def test_purge_removes_closed_account_from_all_files(spark, tmp_path):
    store = storage.Store(spark, str(tmp_path))
    warehouse = LiveWarehouse(store)
    overrides = [{}, {"ts": None}, {"song": "Unlisted"}, {"page": "Like"}]
    rows = [
        make_event(userid=user, **override)
        for user in ("leaver", "stayer")
        for override in overrides
    ]
    events_df = make_events_df(
        spark, *rows, make_event(userid="leaver", page="CloseAccount")
    )
    warehouse.stage("history", events_df, make_catalogue_df(spark, song()))
    warehouse.events.load(
        store.load_number("raw"),
        make_raw_records_df(spark, '{"userId": "leaver", "cut'),
    )
    warehouse.build()
    warehouse.merge_songs(
        "more", make_catalogue_df(spark, song(song_id="SO2", title="Other"))
    )
    for job in (visits.track_visits, reactions.link_reactions):
        job(store, store.load_number("side tables"), events_df)
    retained_plays = warehouse.read(SONGPLAY).filter("user_id = 'stayer'").collect()

    def find_tables_with_user(user: str) -> set[str]:
        paths = tmp_path.rglob("*.parquet")
        matching_paths = (
            path
            for path in paths
            if user in str(pq.ParquetFile(path).read().to_pydict())
        )
        return {path.relative_to(tmp_path).parts[0] for path in matching_paths}

    tables_before = find_tables_with_user("stayer")
    assert len(tables_before) == 10 and find_tables_with_user(
        "leaver"
    ) == tables_before | {"staging_events_quarantine"}
    assert ("staging_events", 9, 4, 1) in purge_store(store).collect()
    assert (
        find_tables_with_user("leaver") == set()
        and find_tables_with_user("stayer") == tables_before
    )
    assert warehouse.read(SONGPLAY).collect() == retained_plays
    assert warehouse.fact.waiting().select("user_id").collect() == [("stayer",)]
    assert not any(row.accounts for row in purge_store(store).collect())


def test_purged_account_is_excluded_from_all_ingestion_paths(spark, tmp_path):
    store = storage.Store(spark, str(tmp_path))
    warehouse = LiveWarehouse(store)
    warehouse.events.append_typed(
        1, make_events_df(spark, make_event(userid="leaver", page="CloseAccount"))
    )
    warehouse.events.load(2, make_raw_records_df(spark, "broken", "broken too"))
    for _ in range(2):
        purge_store(store)

    lines = [json.dumps({"userId": user}) for user in ("leaver", "stayer")]
    warehouse.events.replay(
        3, make_raw_records_df(spark, *lines).selectExpr("*", "line_no AS repair_id")
    )
    warehouse.events.load(
        4, make_raw_records_df(spark, *lines, *(line[:-1] for line in lines))
    )
    resent_df = make_events_df(
        spark, *(make_event(userid=user) for user in ("leaver", "stayer", "", None))
    )
    warehouse.events.append_typed(5, resent_df)
    with runner.replay_events(resent_df, batches=1) as stream:
        jobs.start("users", stream, store).awaitTermination()

    staged_rows = warehouse.events.rows.read().select("load_no", "userid").collect()
    assert_same_rows(
        staged_rows, [(3, "stayer"), (4, "stayer"), (5, "stayer"), (5, ""), (5, None)]
    )
    assert warehouse.events.quarantine.read_load(4).select("line_no").collect() == [
        (4,)
    ]
    assert_same_rows(
        warehouse.read(USERS).select("user_id").collect(), [("stayer",), ("",)]
    )
    for path in tmp_path.rglob("*.parquet"):
        assert "leaver" not in str(pq.ParquetFile(path).read().to_pydict())


def test_compaction_preserves_rows_and_allows_further_loads(spark, store):
    fact = PlayFact(store)
    catalogue_df = make_catalogue_df(spark, song())
    batches = [
        make_events_df(spark, *(make_event(ts=ts) for ts in timestamps))
        for timestamps in ([1, 1], [2], [])
    ]
    for load_no, batch_df in enumerate(batches):
        fact.append(load_no, batch_df, catalogue_df)
    rows_before = fact.rows.read().collect()
    with stopping_at(files, "write_text"), pytest.raises(Stop):
        fact.rows.compact()
    for _ in range(2):
        assert_same_rows(fact.rows.read().collect(), rows_before)
        fact.rows.compact()
    store.remove_replaced(SONGPLAY.name)
    assert len(fact.rows.read().inputFiles()) == len(fact.rows.obsolete_folders()) == 1

    for load_no in (1, 3):
        fact.append(load_no, batches[1], catalogue_df)
    rows_after = fact.rows.read().collect()
    assert (
        set(rows_before) < set(rows_after)
        and len({row.songplay_id for row in rows_after}) == len(rows_after) == 4
    )


def test_user_merge_writes_only_batch_users_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UNFOLDED_LOADS", 2)
    table = KeyedTable(store, dimensions.MERGED_USERS)
    dimensions.merge_users(
        store, 1, make_events_df(spark, *(make_event(userid=user) for user in "abc"))
    )
    dimensions.merge_users(
        store, 2, make_events_df(spark, make_event(userid="a", ts=2000, level="paid"))
    )
    assert table.read_load(2).select("user_id").collect() == [("a",)]
    assert len(table.loads()) == 2

    users_df = dimensions.merge_users(
        store, 3, make_events_df(spark, make_event(userid="d"))
    )
    assert len(table.loads()) == 1
    assert sorted(users_df.select("user_id", "level", "outcome").collect()) == [
        ("a", "paid", "unchanged"),
        ("b", "free", "unchanged"),
        ("c", "free", "unchanged"),
        ("d", "free", "inserted"),
    ]


def test_repair_replay_is_idempotent_after_interruption(spark, store):
    staging_table = StagingTable.events(store)
    staging_table.load(
        1, make_raw_records_df(spark, '{"ts": 1}', "broken", "still broken", " ")
    )
    repair_records = [
        (1, '{"ts": 10}'),
        (2, '{"ts": 20}'),
        (2, '{"ts": 21}'),
        (2, "{"),
        (3, ""),
        (4, "{}"),
    ]
    repairs = [
        ("a", line_no, record, repair_id)
        for repair_id, (line_no, record) in enumerate(repair_records)
    ]
    repairs = create_local_df(spark, repairs * 2, f"{RECORDS_DDL}, repair_id bigint")
    with stopping_at(storage.LoadedTable, "rewrite"), pytest.raises(Stop):
        staging_table.replay(2, repairs)
    for load_no in (3, 3, 4):
        staging_table.replay(load_no, repairs)
        stored_df = staging_table.rows.read().select("line_no", "ts", "repair_id")
        assert sorted(stored_df.collect()) == [(1, 1, None), (2, 21, 2)]
        assert staging_table.quarantine.read().select("record").collect() == [
            ("still broken",)
        ]


def test_schema_evolution_persists_new_columns_without_rewriting_files(spark, store):
    StagingTable.events(store).append_typed(1, make_events_df(spark, make_event()))
    old_files = StagingTable.events(store).rows.read().inputFiles()
    values = [{"g": "x"}, {"g": 1}, {"G": "x"}, ["x"], '{"g": "x"}']
    raw_df = make_raw_records_df(spark, *(json.dumps({"t": value}) for value in values))
    StagingTable.events(store).load(2, raw_df, [JsonColumn("group", "string", "$.t.g")])
    StagingTable.events(store).load(3, make_raw_records_df(spark, "{}"))

    table = StagingTable.events(store).rows
    assert set(old_files) < set(table.read().inputFiles())
    actual = table.read().select("load_no", "group").collect()
    assert_same_rows(actual, [(1, None), (2, "x"), *[(2, None)] * 4, (3, None)])
    assert LiveWarehouse(store).read(STAGING_EVENTS).columns == list(
        STAGING_EVENTS.columns
    )
    with pytest.raises(ValueError, match="type"):
        table.add_columns(group="int")
