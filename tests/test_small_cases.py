"""Check each report against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from playmart.functions.calendar import DAY_MS, HOUR_MS
from playmart.registry import all_queries
from tests.compare import assert_same_rows
from tests.rows import make_event, song, write_dataset

FIRST_DAY = date(1970, 1, 1)
FIRST_MONDAY = date(1970, 1, 5)
WEEK_MS = 7 * DAY_MS
BOB_PLAY_FIELDS = {"artist": "Bob", "song": "Beta", "length": 60.0}
BOBS_SONG = song(
    song_id="SO2", artist_id="AR2", artist_name="Bob", title="Beta", duration=60.0
)
BOTH_IN_FIVE_OF_SIX_SESSIONS = [make_event(sessionid=n) for n in range(6)] + [
    make_event(sessionid=n, **BOB_PLAY_FIELDS) for n in range(5)
]


def make_case(
    expected: list, events=(), songs=(song(), BOBS_SONG), lines=(), where="true"
) -> tuple:
    """Return a test case as (input tables, result filter, expected rows)."""
    log_rows = [
        {"file_path": "1970-01-03.json", "line_no": n, "raw_line": line}
        for n, line in enumerate(lines, 1)
    ]
    tables = {"staging_events": events, "staging_songs": songs, "event_lines": log_rows}
    return {name: list(rows) for name, rows in tables.items()}, where, expected


CASES = {
    "active_listeners_rolling": make_case(
        [(date(1970, 1, 7), 0, 0, 2, 2), (date(1970, 1, 8), 1, 2, 2, 3)],
        [make_event(userid=user) for user in "aab"]
        + [make_event(userid=user, ts=WEEK_MS) for user in "ac"],
        where="day >= '1970-01-07'",
    ),
    "cohort_retention": make_case(
        [(FIRST_MONDAY, 0, 2, 2, 1.0), (FIRST_MONDAY, 1, 2, 1, 0.5)],
        [
            make_event(userid=user, ts=day * DAY_MS, registration=5.0 * DAY_MS)
            for user, day in [("a", 3), ("a", 4), ("b", 10), ("b", 11)]
        ],
    ),
    "upgrade_funnel": make_case(
        [
            (1, "NextSong", 2, None, None),
            (2, "Advert", 1, 0.5, 4.0),
            (3, "Upgrade", 0, 0.0, None),
            (4, "SubmitUpgrade", 0, None, None),
        ],
        [
            make_event(ts=ts, page=page)
            for ts, page in [(1, "NextSong"), (2, "Upgrade"), (5, "Advert")]
        ]
        + [make_event(userid="2")],
    ),
    "plays_cube": make_case(
        [
            (5, None, "free", None, 2, 1, 2),
            (5, None, None, None, 1, 1, 1),
            (7, None, None, None, 3, 2, 2),
        ],
        [
            make_event(),
            make_event(**BOB_PLAY_FIELDS),
            make_event(userid="2", level=None),
        ],
        where="totaled IN (5, 7)",
    ),
    "artist_monthly_share": make_case(
        [(FIRST_DAY, "AR1", 3, 0.75, 0.5), (FIRST_DAY, "AR2", 1, 0.25, 0.5)],
        [
            *(make_event(ts=ts) for ts in (1, 1, 2, 3)),
            make_event(userid="2", **BOB_PLAY_FIELDS),
        ],
    ),
    "catalog_coverage_by_decade": make_case(
        [(1990, 1, 0, 2), (None, 1, 1, 0)],
        [make_event()],
        [song(), song(year="1999"), BOBS_SONG | {"year": "0"}],
    ),
    "top_artists_by_location": make_case(
        [("X", 1, "AR1", 1, 0.5, 2.0), ("X", 2, "AR2", 1, 0.5, 2 / 3)],
        [
            make_event(),
            make_event(**BOB_PLAY_FIELDS),
            *[make_event(location=None, **BOB_PLAY_FIELDS)] * 2,
        ],
        where="location = 'X'",
    ),
    "artist_identity_groups": make_case(
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
        songs=[
            song(artist_id=artist, artist_name=name)
            for artist, name in [
                ("a", "X"),
                ("b", " x"),
                ("b", "y"),
                ("c", "Y"),
                ("d", ""),
            ]
        ],
    ),
    "related_artists": make_case(
        [("AR1", 1, "AR2", 5, 5 / 6), ("AR2", 1, "AR1", 5, 5 / 6)],
        BOTH_IN_FIVE_OF_SIX_SESSIONS,
    ),
    "frequent_artist_sets": make_case(
        [("AR1,AR2", 2, 5, 5 / 6)], BOTH_IN_FIVE_OF_SIX_SESSIONS
    ),
    "artist_flow_rank": make_case(
        [("first", 0.05)],
        [
            make_event(ts=ts, artist=artist)
            for ts, artist in enumerate(["first", "b", "c", "b"])
        ],
        where="artist = 'first'",
    ),
    "recent_plays": make_case(
        [("1", 1, "Ann", "Alpha", 3, 2), ("1", 2, "Bob", "Beta", 2, 1)],
        [
            make_event(ts=1),
            make_event(ts=3),
            make_event(ts=3),
            make_event(ts=2, **BOB_PLAY_FIELDS),
            make_event(userid=""),
        ],
    ),
    "overlapping_sessions": make_case(
        [("1", 3, 2, 2, 5)],
        [
            make_event(sessionid=session, ts=ts)
            for session, ts in [(1, 0), (1, 5), (2, 5), (3, 6)]
        ],
    ),
    "attribute_anonymous_events": make_case(
        [
            (1, 1, "a", "1", "next"),
            (1, 9, "b", "1", "previous"),
            (2, 9, "c", None, "none"),
        ],
        [
            make_event(ts=1, page="a", userid=""),
            make_event(ts=5),
            make_event(ts=9, page="b", userid=None),
            make_event(ts=9, page="c", userid="", sessionid=2),
        ],
    ),
    "error_rate_by_platform": make_case(
        [(FIRST_DAY, "Os", 4, 3, 0.75, 1)],
        [
            make_event(useragent="App (Os; 1)", status=status, userid=user)
            for status, user in [(399, "2"), (400, "1"), (500, "1"), (500, "")]
        ],
    ),
    "hourly_traffic_anomalies": make_case(
        [(2 * WEEK_MS, 7, 1.0, 0.0, True)],
        [make_event(ts=HOUR_MS - 1), make_event(ts=WEEK_MS)]
        + [make_event(ts=2 * WEEK_MS, sessionid=n) for n in range(7)],
        where="unusual",
    ),
    "play_reconciliation": make_case(
        [(FIRST_DAY, 4, 1, 1, 1, 1, 3, 0.75)],
        [
            make_event(),
            make_event(**BOB_PLAY_FIELDS),
            make_event(userid=None),
            make_event(song="Other"),
        ],
        [song(), song(), BOBS_SONG],
    ),
    "unmatched_tracks": make_case(
        [
            ("Bob", "Beta", 61.0, "other_duration", 2, 1),
            ("Bob", "beta", 60.0, "unknown_title", 1, 1),
            ("bob", "Beta", 60.0, "unknown_artist", 1, 1),
            ("Bob", None, 60.0, "incomplete", 1, 1),
        ],
        [
            make_event(**BOB_PLAY_FIELDS | overrides)
            for overrides in [{}, {"song": "beta"}, {"artist": "bob"}, {"song": None}]
            + [{"length": 61.0}] * 2
        ],
    ),
    "relaxed_song_match": make_case(
        [(" BOB", "Bet", 62.0, "SO2", 1, 1)],
        [
            make_event(artist=" BOB", song=title, length=length)
            for title, length in [("Bet", 62.0), ("Be", 60.0), ("Beta", 62.5)]
        ],
    ),
    "ambiguous_catalog_keys": make_case(
        [("Beta", "Bob", 60.0, 3, 2, "SO0", 2, 4)],
        [
            make_event(**BOB_PLAY_FIELDS),
            make_event(**BOB_PLAY_FIELDS),
            make_event(ts=None, **BOB_PLAY_FIELDS),
        ],
        [song(), BOBS_SONG, BOBS_SONG, BOBS_SONG | {"song_id": "SO0"}],
    ),
    "session_log_gaps": make_case(
        [(1, 4, 4, 2, 2, 1)],
        [
            *(make_event(iteminsession=item) for item in (0, 1, 1, 4)),
            make_event(sessionid=2),
        ],
    ),
    "constraint_audit": make_case(
        [
            ("staging_events", "auth", "width", 2, 1),
            ("staging_songs", "year", "integer", 1, 1),
            ("songplay", "start_time", "required", 2, 1),
        ],
        [make_event(auth="é" * 513), make_event(auth="é" * 512, ts=None)],
        [song(year="1999.0")],
        where="violations > 0",
    ),
    "primary_key_audit": make_case(
        [("users", None, 1), ("songs", "SO1", 2)],
        [make_event(), make_event(userid=None)],
        [song(), song(), song(year="1")],
    ),
    "foreign_key_audit": make_case(
        [("songs", 1, 1, 0, 0), ("artists", 1, 0, 1, 2)],
        [make_event()],
        [song(year="soon"), song(song_id="SO2", title="Other", artist_location="Oslo")],
        where="joined_rows != fact_rows",
    ),
    "staging_column_profile": make_case(
        [
            ("staging_events", "auth", 3, 1, 2, 1, 2, None, None),
            ("staging_events", "ts", 3, 0, 2, None, None, -1.0, 1000.0),
        ],
        [make_event(auth="é"), make_event(auth=""), make_event(ts=-1)],
        where="column_name IN ('auth', 'ts')",
    ),
    "placement_skew": make_case(
        [("staging_events", 1, None, 3, 0.75), ("staging_events", 2, "Alpha", 1, 0.25)],
        [make_event(), *[make_event(song=None)] * 3],
        where="table_name = 'staging_events'",
    ),
    "json_key_drift": make_case(
        [
            ("events", "userId", "number", 2, "1970-01-03.json", True),
            ("events", "userid", "object", 1, "1970-01-03.json", False),
        ],
        lines=['{"userId": 1}', '{"userId": 2, "userid": {"ts": 1}}', '{"cut": 1'],
    ),
    "late_arrival_profile": make_case(
        [(date(1970, 1, 3), 2, 2), (date(1970, 1, 3), 0, 1)],
        lines=['{"ts": 0}', '{"ts": 1}', f'{{"ts": {2 * DAY_MS}}}', "{}"],
    ),
    "load_error_report": make_case(
        [("events", "1970-01-03.json", 3, "type", "status")],
        lines=["{}", "", '{"status": 1.5}'],
    ),
    "quarantine_summary": make_case(
        [("staging_events", "syntax", None, 2), ("users", "required", "user_id", 1)],
        lines=["{}", "{}", "{", "[]"],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports in a thread pool, since Spark overhead dominates on inputs this small."""

    def run_query(name: str, data_dir: str, where: str) -> list:
        return all_queries()[name](spark, data_dir).filter(where).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_query,
                name,
                write_dataset(tmp_path_factory.mktemp(name), **tables),
                predicate,
            )
            for name, (tables, predicate, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][-1])
