"""Check the star schema against hand-computed results for eight events and four catalogue rows."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, struct, to_json

from playmart.plans import inspection, reports, staging, star
from playmart.plans.build import BUILD_LOG, StarBuild, reset_warehouse
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
    quarantine_of,
)
from playmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.stops import Stop, stopping_at

BEN = {
    "userid": "2",
    "firstname": "Ben",
    "lastname": "Kim",
    "gender": "M",
    "location": None,
}
CY = {
    "userid": "3",
    "firstname": "Cy",
    "lastname": "Roe",
    "gender": "M",
    "level": "paid",
}
VISITOR = {"userid": "", "firstname": None, "lastname": None, "gender": None}
HOME = {"page": "Home", "song": None, "artist": None, "length": None}
GAMMA = song(
    song_id="SO3", title="Gamma", artist_id="AR2", artist_name="Bob", duration=50.25
)

CATALOGUE = [
    song(artist_location="Oslo", artist_latitude=59.5, artist_longitude=10.75),
    song(song_id="SO2", title="Beta", duration=100.5, year="0", artist_location=""),
    GAMMA,
    GAMMA,
]
EVENTS = [
    make_event(ts=1541289600000),
    make_event(ts=1541375999999, song="Gamma", artist="Bob", length=50.25),
    make_event(ts=1609459200000, level="paid", **HOME),
    make_event(ts=1546214400000, length=218.931791, **BEN),
    make_event(ts=1546214400000, song="alpha", **BEN),
    make_event(ts=1582934400000, song="Beta", length=100.75, **CY),
    make_event(ts=1582934400500, song="Beta", length=None, **CY),
    make_event(ts=1520735400000, **VISITOR, **HOME),
]
SIZES = {"songplay": 4, "users": 4, "songs": 3, "artists": 3, "time": 5}


@pytest.fixture
def staged(spark):
    return make_events_df(spark, *EVENTS), make_catalogue_df(spark, *CATALOGUE)


def star_sizes(warehouse) -> dict[str, int]:
    return dict(inspection.row_counts(warehouse, STAR_TABLES).collect())


def test_build_writes_expected_star_tables(warehouse, staged):
    StarBuild(warehouse, *staged).run()

    def read_sorted(table, *columns):
        return sorted(warehouse.read(table).select(*columns).collect())

    plays = [("1", "SO1"), ("1", "SO3"), ("1", "SO3"), ("2", "SO1")]
    levels = [("", "free"), ("1", "paid"), ("2", "free"), ("3", "paid")]
    songs = [("SO1", 2001, 218.93179321289062), ("SO2", 0, 100.5), ("SO3", 2001, 50.25)]
    assert read_sorted(SONGPLAY, "user_id", "song_id") == plays
    assert read_sorted(USERS, "user_id", "level") == levels
    assert read_sorted(SONGS, "song_id", "year", "duration") == songs
    assert read_sorted(ARTISTS, "artist_id", "location") == [
        ("AR1", ""),
        ("AR1", "Oslo"),
        ("AR2", None),
    ]
    assert read_sorted(TIME, "*")[0] == (1541289600000, 0, 4, 44, 11, 2018, 0)
    assert star_sizes(warehouse) == SIZES


def test_reports_are_ordered_and_omit_top_user_missing_from_dimension(staged):
    songplay_df = star.songplay(*staged).rows
    users_df = star.users(staged[0]).rows
    expected_top_users = [(1, "Ada", "Lee", 3), (2, "Ben", "Kim", 1)]
    assert reports.top_users(songplay_df, users_df).collect() == expected_top_users
    assert reports.top_locations(songplay_df).collect() == [(1, "X", 3), (2, None, 1)]
    assert (
        reports.top_users(songplay_df, users_df.filter("user_id != '1'"), k=1).collect()
        == []
    )


def test_rejected_rows_are_quarantined_with_failing_column(spark, warehouse):
    events_df = make_events_df(
        spark, make_event(), make_event(ts=None), make_event(userid=None)
    )
    catalogue_df = make_catalogue_df(
        spark, song(year="1999.0"), song(song_id=None, artist_id=None)
    )
    StarBuild(warehouse, events_df, catalogue_df).run()
    rejects = {
        table.name: warehouse.read(quarantine_of(table)).collect()
        for table in STAR_TABLES
    }
    assert {
        name: sorted(r.column_name for r in rows) for name, rows in rejects.items()
    } == {
        "songplay": ["start_time", "user_id"],
        "users": ["user_id"],
        "songs": ["song_id", "year"],
        "artists": ["artist_id"],
        "time": ["start_time"],
    }
    assert {json.loads(row.record)["year"] for row in rejects["songs"]} == {
        "1999.0",
        "2001",
    }


def test_second_run_appends_and_preserves_existing_ids(warehouse, staged):
    staging.stage_typed_batch(warehouse, *staged)
    StarBuild.from_staging(warehouse).run()
    first_run_rows = set(warehouse.read(SONGPLAY).collect())
    staging.stage_typed_batch(warehouse, *staged)
    StarBuild.from_staging(warehouse).run()
    all_rows = warehouse.read(SONGPLAY).collect()
    assert (
        first_run_rows <= set(all_rows)
        and len({row.songplay_id for row in all_rows}) == 20
    )
    assert star_sizes(warehouse) == {
        **{name: 2 * n for name, n in SIZES.items()},
        "songplay": 20,
    }


def test_strict_build_leaves_failed_tables_unchanged_and_continues(
    spark, warehouse, staged
):
    clean_report = StarBuild(warehouse, *staged).run_strictly().collect()
    assert [(r.table_name, r.status, r.row_count) for r in clean_report] == [
        (name, "done", row_count) for name, row_count in SIZES.items()
    ]
    events_df = make_events_df(spark, make_event(), make_event(userid=None))
    catalogue_df = make_catalogue_df(spark, song(), song(year="unknown"))
    assert StarBuild(warehouse, events_df, catalogue_df).run_strictly().collect() == [
        (1, "songplay", "failed", 1, 4),
        (2, "users", "failed", 1, 4),
        (3, "songs", "failed", 1, 3),
        (4, "artists", "done", 0, 4),
        (5, "time", "done", 0, 6),
    ]


def test_strict_build_reports_write_failure(warehouse, staged):
    events_df, catalogue_df = staged
    failing_df = events_df.repartition(2).withColumn(
        "gender", raise_error("level").cast("string")
    )
    report_df = StarBuild(warehouse, failing_df, catalogue_df).run_strictly()
    assert [
        row.table_name for row in report_df.collect() if row.status == "failed"
    ] == ["users"]
    assert star_sizes(warehouse) == {**SIZES, "users": 0}


@pytest.mark.parametrize("stop_in", ["songplay", "time"])
def test_resumed_build_does_not_lose_or_duplicate_rows(warehouse, staged, stop_in):
    def is_target_log_write(_, table, df):
        return table == BUILD_LOG and df.first().table_name == stop_in

    with stopping_at(Warehouse, "append", is_target_log_write), pytest.raises(Stop):
        StarBuild(warehouse, *staged).resume()
    completed = STAR_TABLES[: list(SIZES).index(stop_in)]
    files_before = [sorted(warehouse.read(table).inputFiles()) for table in completed]

    for _ in range(2):
        StarBuild(warehouse, *staged).resume()
        assert star_sizes(warehouse) == SIZES
    assert [
        sorted(warehouse.read(table).inputFiles()) for table in completed
    ] == files_before
    expected_log = [
        (table.name, 1 if table in completed else 2) for table in STAR_TABLES
    ]
    assert_same_rows(warehouse.read(BUILD_LOG).collect(), expected_log)


def test_reset_empties_pipeline_tables_and_preserves_unrelated_tables(
    spark, warehouse, staged
):
    unrelated_table = Table("notes", {"id": "bigint"})
    warehouse.append(unrelated_table, spark.range(2))
    staging.stage_typed_batch(warehouse, *staged)
    StarBuild.from_staging(warehouse).resume([USERS])
    for _ in range(2):
        reset_warehouse(warehouse)
    counts_df = inspection.row_counts(
        warehouse, [*WAREHOUSE_TABLES, BUILD_LOG, unrelated_table]
    )
    assert counts_df.filter("row_count > 0").collect() == [("notes", 2)]


def test_samples_are_subsets_of_source_tables(spark, warehouse):
    events_df = make_events_df(spark, *(make_event(ts=n) for n in range(30)))
    staging.stage_typed_batch(
        warehouse, events_df, make_catalogue_df(spark, song(year=""), song(year=""))
    )
    StarBuild.from_staging(warehouse).run()
    samples = inspection.sample_tables(warehouse).collect()
    for table in WAREHOUSE_TABLES:
        json_df = warehouse.read(table).select(to_json(struct("*")))
        stored = Counter(row_json for (row_json,) in json_df.collect())
        sampled = [row for row in samples if row.table_name == table.name]
        assert sorted(r.sample_no for r in sampled) == list(
            range(1, min(10, stored.total()) + 1)
        )
        assert all(row.table_rows == stored.total() for row in sampled)
        assert Counter(row.row_json for row in sampled) <= stored
