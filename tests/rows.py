"""Test data builders. All names, songs and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.calendar import DAY_MS, MINUTE_MS
from playmart.schemas import EVENT_KEYS, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, Table
from playmart.session import create_local_df

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
}
_DATASET_COLUMNS = {
    "staging_events": STAGING_EVENTS.columns,
    "staging_songs": STAGING_SONGS.columns,
    "new_events": STAGING_EVENTS.columns,
    "new_songs": STAGING_SONGS.columns,
    "event_lines": {"file_path": "string", "line_no": "bigint", "raw_line": "string"},
    "song_files": {"file_path": "string", "raw_text": "string"},
    "repaired_records": {
        "repair_id": "bigint",
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "raw_text": "string",
    },
}


def make_event(**overrides) -> dict:
    """Build an event record, defaulting to a play of :func:`song` by user 1."""
    play = {
        "page": "NextSong",
        "artist": "Ann",
        "song": "Alpha",
        "length": 218.93179,
        "ts": 1000,
    }
    user = {
        "userid": "1",
        "firstname": "Ada",
        "lastname": "Lee",
        "gender": "F",
        "level": "free",
    }
    session = {"sessionid": 1, "iteminsession": 0, "location": "X", "status": 200}
    return {
        **dict.fromkeys(STAGING_EVENTS.columns),
        **play,
        **user,
        **session,
        **overrides,
    }


def song(**overrides) -> dict:
    track = {"song_id": "SO1", "title": "Alpha", "duration": 218.93179, "year": "2001"}
    artist = {"artist_id": "AR1", "artist_name": "Ann"}
    return {**dict.fromkeys(STAGING_SONGS.columns), **track, **artist, **overrides}


def log_line(row: dict, **options) -> str:
    return json.dumps(dict(zip(EVENT_KEYS, row.values())), **options)


def make_df(spark: SparkSession, table: Table, records: list[dict]) -> DataFrame:
    return create_local_df(
        spark, [[r.get(name) for name in table.columns] for r in records], table.ddl
    )


def make_events_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, STAGING_EVENTS, records)


def make_catalogue_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, STAGING_SONGS, records)


def make_songplay_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return make_df(spark, SONGPLAY, records)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, text in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, columns in _DATASET_COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


# The last two strings sort in opposite order by code point and by UTF-16 code unit.
_TEXTS = [None, "", "a", "A", "a ", "é", "～", "\U0001f319"]
_TRACKS = [
    (artist, title, length)
    for artist in ("Ann", "Bob", "Ünï", "")
    for title, length in (("Alpha", 218.93179), ("Bé\U0001f319", 60.0), ("", 1800.5))
]
_PAGES = [
    "Home",
    "Like",
    "Dislike",
    "AddToPlaylist",
    "Advert",
    "Upgrade",
    "SubmitUpgrade",
]
_YEARS = [
    None,
    "",
    "0",
    "1999",
    " 1999 ",
    "+02011",
    "-5",
    "1999.0",
    "7\t",
    "2147483648",
    "١٩٩٩",
]
_AGENTS = [
    None,
    "",
    "bare",
    "App (",
    "App (Os; x)",
    "App ( os ) (b)",
    ");(;",
    "A(x(y\nz",
]

MALFORMED_RECORDS = [
    "plain text",
    "null",
    "[{}]",
    '{"artist": "cut',
    "{} {}",
    "{},{}",
    "{}]",
    '{}]}, "x": {"y": [0',
    "{},",
    '{"page": "Home",}',
    "{'artist': 'single quotes'}",
    '{"length": NaN, "duration": NaN}',
    '{"status": 007, "num_songs": 007}',
    '{"status": "oops", "num_songs": "oops"}',
    '{"status": 7.5, "num_songs": 7.5}',
    '{"status": true, "num_songs": [1]}',
    '{"status": 2147483648, "num_songs": -2147483649}',
    '{"ts": 9223372036854775808, "duration": ""}',
    '{"length": "1f", "duration": "Infinity"}',
    '{"length": 1e39, "duration": 1e39}',
    json.dumps(
        {"artist": "é" * 513, "length": "x", "title": "é" * 513, "duration": "x"}
    ),
]
VALID_EDGE_CASE_RECORDS = [
    "{}",
    ' \t{ "userId" : 39 , "year" : 2001 , "status" : "200" , "duration" : "1.5e2" } ',
    '{"firstname": "wrong case", "Title": "wrong case", "extra": {"song": [1, null]}, "ok": true}',
    '{"artist": null, "ts": -9223372036854775808, "tags": []}',
    json.dumps(
        {"artist": "é" * 512, "userAgent": "u" * 2000, "title": 'q"\\\n\U0001f319'}
    ),
]
SCHEMA_DRIFT_RECORDS = [
    '{"trial": {"group": "\\u00e9", "page": "nested"}, "tags": ["a", "b"], "offline": true}',
    '{"trial": {"group": 1}, "tags": [["a"]], "offline": "true", "userId": "5"}',
    '{"trial": "{\\"group\\": \\"a\\"}", "tags": "a", "offline": false, "Offline": true}',
    '{"trial": [{"group": "a"}], "tags": {"0": "a"}, "offline": 1}',
    '{"trial": {"Group": "a"}, "tags": [null, "a"], "offline": null}',
]


def make_edge_case_events(
    rng: random.Random, count: int, days: list[int]
) -> list[dict]:
    """Generate low-cardinality events with frequent nulls, ties, duplicates and boundary values."""
    records = []
    for _ in range(count):
        artist, title, length = rng.choice(_TRACKS)
        minutes = rng.choice([0, 1, 15, 30, 45, 60, 61, 120, 1410, 1425, 1439])
        row = make_event(
            page=rng.choice(["NextSong"] * 12 + _PAGES + ["nextsong", "NextSong "]),
            artist=rng.choice([artist] * 9 + [f" {artist.upper()}", "Nobody"]),
            song=rng.choice(
                [title] * 12 + [title.lower() + " ", title[1:], "x" + title, "Other"]
            ),
            length=rng.choice(
                [length] * 14 + [length + 2, length - 2.5, 0.0, -0.0, -1.0, 0.5]
            ),
            ts=rng.choice(days) * DAY_MS
            + minutes * MINUTE_MS
            + rng.choice([0, 0, 0, 1, -1]),
            userid=rng.choice(
                ["77"] * 4 + ["", "1", "10", "9", "é", str(rng.randrange(40))]
            ),
            sessionid=rng.choice([1, 1, 2, -3, 2**40, rng.randrange(60)]),
            iteminsession=rng.choice([0, 0, 1, 2, 3, -1, 61, 62, 2**31 - 1]),
            level=rng.choice(["free", "free", "paid", "Paid", ""]),
            status=rng.choice([200, 200, 399, 400, 500]),
            registration=rng.choice([-9.5, -0.5, 0.0, 4.0, 40.0]) * DAY_MS,
            useragent=rng.choice(_AGENTS),
            **{
                name: rng.choice(_TEXTS)
                for name in ("firstname", "lastname", "location")
            },
        )
        records.append(
            {
                name: None if rng.random() < 0.03 else value
                for name, value in row.items()
            }
        )
    return records + rng.sample(records, count // 10)


def make_edge_case_songs(
    rng: random.Random, count: int, tracks: list[tuple]
) -> list[dict]:
    records = []
    for _ in range(count):
        artist, title, duration = rng.choice(tracks)
        row = song(
            song_id=rng.choice(["", *(f"SO{n}" for n in range(20))]),
            artist_id=rng.choice(["", *(f"AR{n}" for n in range(14))]),
            artist_name=rng.choice([artist] * 6 + [f"{artist.lower()} ", "w" * 1025]),
            title=title,
            duration=rng.choice([duration] * 5 + [duration + 1]),
            year=rng.choice(_YEARS),
            artist_location=rng.choice(_TEXTS),
            artist_latitude=rng.choice([None, -0.1, 90.0, 90.5, 59.91]),
            artist_longitude=rng.choice([None, -180.0, 10.75, 5.0, 181.0]),
        )
        records.append(
            {
                name: None if rng.random() < 0.05 else value
                for name, value in row.items()
            }
        )
    return records + rng.sample(records, count // 10)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build a small dataset around the Unix epoch so that some timestamps are negative."""
    rng = random.Random(seed)
    events = make_edge_case_events(rng, 700, [-2, -1, 0, 1, 4, 11, 31, 70])
    events.append(make_event(page="CloseAccount", userid="9", auth="w" * 1025))
    events.append(make_event(page="CloseAccount", userid="", useragent="w" * 65536))
    events.append(make_event(length=3e38))
    songs = make_edge_case_songs(rng, 24, _TRACKS[:9])
    edge_cases = [*MALFORMED_RECORDS, "", " \t ", *VALID_EDGE_CASE_RECORDS]
    logs = {
        "logs/a/clean.json": [log_line(row) for row in events[:80]]
        + VALID_EDGE_CASE_RECORDS,
        "logs/b c/100% é+.json": [
            log_line(row, ensure_ascii=False) for row in events[80:120]
        ],
        "logs/broken.json": edge_cases,
        "logs/resent.json": [log_line(events[0])] * 2,
        "blank.json": [""],
        "logs/_retry.json": [log_line(events[1]), "{"],
        "/.logs//2021-02-08T10:00.gz": [log_line(events[2])],
        "logs/2021/02/2021-02-08-c0000.json": [log_line(events[3]), "cut"],
        "logs/2021/02/2021-02-08-c0000.json.1": [log_line(events[4])],
        "logs/2021/02/2021-02-17.json": SCHEMA_DRIFT_RECORDS,
    }
    song_files = {
        f"songs/{n % 5}/{n}.json": json.dumps(s, indent=1) for n, s in enumerate(songs)
    }
    song_files |= {f"odd/{n // 2}/{n}.json": text for n, text in enumerate(edge_cases)}
    for path in (
        "top.json",
        "catalog/A/_1.json",
        "catalog/A",
        "catalog/a/.2",
        "../x:y",
    ):
        song_files[path] = json.dumps(song())
    record_keys = [
        ("events", "logs/broken.json", n) for n in range(1, 2 * len(edge_cases))
    ]
    record_keys += [("songs", path, 1) for path in song_files]
    repair_texts = [
        "",
        "{",
        '{"ts": 1.5, "num_songs": 1.5}',
        *map(log_line, events[:3]),
    ]
    repair_texts += map(json.dumps, songs[:3])
    repairs = [
        (2**33 + n, *rng.choice(record_keys), rng.choice(repair_texts))
        for n in range(200)
    ]
    return {
        "staging_events": events,
        "staging_songs": songs,
        "new_events": make_edge_case_events(rng, 120, [1, 70, 71, 72])
        + rng.sample(events, 40),
        "new_songs": make_edge_case_songs(rng, 14, _TRACKS[6:])
        + [song(song_id="SO99", artist_id="AR99")],
        "event_lines": [
            {"file_path": path, "line_no": 2 * n + 1, "raw_line": line}
            for path, lines in logs.items()
            for n, line in enumerate(lines)
        ],
        "song_files": [
            {"file_path": path, "raw_text": text} for path, text in song_files.items()
        ],
        "repaired_records": [
            dict(zip(_DATASET_COLUMNS["repaired_records"], row))
            for row in repairs + repairs[::3]
        ],
    }
