"""Check reports against hand-computed results and reconciliation totals, independently of SQL."""

from __future__ import annotations

from datetime import date

import pytest

from playmart.analytics import charts, listeners, sessions, traffic
from playmart.functions.calendar import DAY_MS
from playmart.plans import steps
from playmart.plans.inputs import play_fact
from playmart.registry import all_queries
from playmart.sources.datasets import Dataset
from tests.compare import assert_same_rows
from tests.rows import make_event, make_events_df, make_songplay_df, song, write_dataset


def test_artist_with_two_names_does_not_duplicate_plays(spark, tmp_path):
    alias_song = song(song_id="SO2", title="Beta", artist_name="Anne")
    events = [make_event(), make_event(), make_event(song="Beta", artist="Anne")]
    data_dir = write_dataset(
        tmp_path, staging_events=events, staging_songs=[song(), alias_song]
    )
    assert steps.broadcast_dimension(spark, data_dir).collect() == [("AR1", "Ann", 3)]


def test_users_are_sorted_by_play_count_descending(spark, data_root):
    rows = steps.sort_desc(spark, str(data_root / "sf0.001")).collect()
    assert len({row.cnt for row in rows}) > 5
    assert rows == sorted(rows, key=lambda row: (-row.cnt, row.user_id))


@pytest.mark.parametrize(
    "name",
    [
        "broadcast_dimension",
        "plays_by_weekday_hour",
        "song_play_concentration",
        "user_taste_profile",
        "plays_by_artist_region",
        "write_star_layout",
    ],
)
def test_report_play_counts_sum_to_fact_row_count(spark, awkward_dir, name):
    rows = all_queries()[name](spark, awkward_dir).collect()
    assert sum(row.plays for row in rows) == play_fact(spark, awkward_dir).count() > 0


def test_stored_and_quarantined_counts_sum_to_input_count(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    counts = {
        name: rest
        for name, *rest in steps.column_constraints(spark, awkward_dir).collect()
    }
    assert counts["staging_events"] == [dataset.events.count() - 2, 2]
    assert sum(counts["staging_songs"]) == dataset.catalogue.count()
    assert all(counts["staging_songs"]) and all(counts["songplay"])


def test_subscriber_balance(spark):
    def make_day_event(day: int, user: str, level: str | None, **overrides) -> dict:
        return make_event(ts=day * DAY_MS, userid=user, level=level, **overrides)

    events_df = make_events_df(
        spark,
        *(make_day_event(0, user, "paid") for user in ("stays", "leaves", "saves", "")),
        make_day_event(0, "joins", "free"),
        make_day_event(1, "joins", "paid"),
        make_day_event(1, "stays", None),
        make_day_event(1, "saves", "paid"),
        make_day_event(1, "saves", "free"),
        make_day_event(3, "leaves", "paid", page="CloseAccount"),
        make_day_event(4, "leaves", "paid"),
    )
    assert sorted(listeners.compute_subscriber_balance(events_df).collect()) == [
        (date(1970, 1, 1), 0, 3, 0, 0, 0, 3),
        (date(1970, 1, 2), 3, 0, 1, 1, 0, 3),
        (date(1970, 1, 3), 3, 0, 0, 0, 0, 3),
        (date(1970, 1, 4), 3, 0, 0, 0, 1, 2),
        (date(1970, 1, 5), 2, 0, 0, 0, 0, 2),
    ]


def test_weekly_chart(spark):
    song_ids_by_day = {4: "aab", 11: "bbac", 18: "c", 25: "a"}
    plays = [
        {"start_time": day * DAY_MS, "song_id": song_id, "user_id": str(n * (day == 4))}
        for day, song_ids in song_ids_by_day.items()
        for n, song_id in enumerate(song_ids)
    ]
    chart = charts.weekly_song_chart(make_songplay_df(spark, plays), 2).collect()
    assert [row[1:] for row in sorted(chart)] == [
        (1, "a", 2, 2, None, 1),
        (2, "b", 1, 1, None, 1),
        (1, "b", 2, 1, 2, 2),
        (2, "a", 1, 1, 1, 2),
        (1, "c", 1, 1, None, 1),
        (1, "a", 1, 1, None, 3),
    ]


def test_session_summary_drops_only_exact_duplicates(spark):
    play_fields = {"ts": 5, "length": 10.0}
    events_df = make_events_df(
        spark,
        make_event(ts=1, page="Home"),
        *[make_event(**play_fields, auth="x")] * 2,
        make_event(**play_fields, method="x"),
        make_event(ts=9, page="Logout"),
    )
    assert sessions.summarize_sessions(events_df).collect() == [
        ("1", 1, 1, 9, 4, 2, 20.0, "Home", "Logout")
    ]


def test_peak_concurrency_treats_end_time_as_exclusive(spark):
    plays = [make_event(ts=ts, length=2.0) for ts in (0, 0, 1000, 2000, 2500)]
    actual = traffic.compute_peak_concurrent_plays(
        make_events_df(spark, *plays)
    ).collect()
    assert actual == [(date(1970, 1, 1), 4, 3, 2500)]


def test_skip_rates_page_transitions_and_upgrade_probability(spark):
    plays = [make_event(ts=ts, length=10.0) for ts in (0, 4999, 9999)]
    assert sessions.track_skip_rates(make_events_df(spark, *plays)).first()[2:] == (
        3,
        2,
        1,
        0.5,
    )

    pages_by_session = {1: ["Home", "Home", "SubmitUpgrade"], 2: ["Home", "Help"]}
    page_views = [
        make_event(sessionid=session, ts=ts, page=page)
        for session, pages in pages_by_session.items()
        for ts, page in enumerate(pages)
    ]
    events_df = make_events_df(spark, *page_views)
    from_home = (
        sessions.compute_page_transitions(events_df)
        .filter("from_page = 'Home'")
        .collect()
    )
    assert [row[2:] for row in from_home] == [(1, 1 / 3, 1.0)] * 3
    assert_same_rows(
        sessions.compute_upgrade_probability_by_page(events_df).collect(),
        [("Home", 3, 0.5), ("Help", 1, 0.0), ("SubmitUpgrade", 1, 1.0)],
    )
