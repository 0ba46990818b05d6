"""Tests for loading raw files into staging tables. The malformed records are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from playmart.plans import staging
from playmart.schemas import (
    EVENT_PATHS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    quarantine_of,
)
from playmart.session import create_local_df
from playmart.sources.archives import restore_files
from playmart.sources.json_records import parse_records
from playmart.sources.listing import list_files
from playmart.sources.raw_files import (
    RawFiles,
    read_lines,
    read_whole_files,
    require_exists,
    with_line_numbers,
)
from tests.compare import assert_same_rows
from tests.rows import (
    MALFORMED_RECORDS,
    make_event,
    make_events_df,
    log_line,
    song,
    write_files,
)

ARCHIVE_DDL = "file_path string, line_no bigint, record string"


def parse_lines(spark, lines):
    raw_df = create_local_df(spark, [(line,) for line in lines], "record string")
    return parse_records(raw_df, STAGING_EVENTS, EVENT_PATHS).collect()


def test_parse_errors_report_reason_and_column(spark):
    expected = {
        " \t": ("blank", None),
        '{"status": 200': ("syntax", None),
        '{"status": 200} {"status": 200}': ("syntax", None),
        '{"status": 200},{"__seal__": 1}]}': ("syntax", None),
        '[{"status": 200}]': ("syntax", None),
        '{"status": "oops"}': ("type", "status"),
        '{"status": 7.5}': ("type", "status"),
        '{"itemInSession": 2147483648, "sessionId": 2147483648}': (
            "type",
            "iteminsession",
        ),
        json.dumps({"ts": "noon", "firstName": "é" * 513}): ("width", "firstname"),
        json.dumps({"firstName": "é" * 512, "userAgent": "u" * 65535}): (None, None),
    }
    assert [(r.reason, r.column_name) for r in parse_lines(spark, expected)] == [
        *expected.values()
    ]
    assert all(
        row.reason and row.record for row in parse_lines(spark, MALFORMED_RECORDS)
    )


def test_parses_valid_edge_case_values(spark):
    line = '{"userId": 39, "status": "200", "firstname": "x", "song": "\\u00e9 ", "more": [1]}'
    (row,) = parse_lines(spark, [line])
    assert (row.userid, row.status, row.firstname, row.song) == ("39", 200, None, "é ")
    assert row.reason is None and row.record is None


def test_json_paths_map_to_columns_by_position_and_extract_nested_values(spark):
    table = Table("t", {"a": "int", "b": "string", "c": "string"})
    record = '{"b": 1, "B": "upper", "x.y": {"z": [0, "deep"]}}'
    raw_df = create_local_df(spark, [(record,)], "record string")
    parsed_df = parse_records(raw_df, table, ["$.b", "$['B']", "$['x.y'].z[1]"])
    assert parsed_df.select("a", "b", "c").collect() == [(1, "upper", "deep")]
    with pytest.raises(ValueError, match="3 columns"):
        parse_records(raw_df, table, ["$.a"])
    with pytest.raises(ValueError, match="key path"):
        parse_records(raw_df, table, ["a", "b", "c"])


def test_event_logs_round_trip_through_nested_folders(spark, warehouse, tmp_path):
    events = [
        make_event(ts=n, song=f'"\\é\U0001f319{n}', registration=1.5e12)
        for n in range(4)
    ]
    lines = [log_line(row, ensure_ascii=row["ts"] % 2) for row in events]
    file_contents = {
        "2021/01/a.json": f"{lines[0]}\r\n\r\n{lines[1]}\r\n",
        "day=2/b.json": f"oops\n{lines[2]}",
    }
    folder = write_files(tmp_path / "raw logs", file_contents)
    (tmp_path / "raw logs" / "c.json.gz").write_bytes(gzip.compress(lines[3].encode()))
    (tmp_path / "raw logs" / "d.json").write_bytes(b'{"song": "\xff"}')
    staging.load_event_logs(warehouse, folder)

    assert_same_rows(
        warehouse.read(STAGING_EVENTS).collect(),
        make_events_df(spark, *events).collect(),
    )
    assert sorted(warehouse.read(quarantine_of(STAGING_EVENTS)).collect()) == [
        ("d.json", "syntax", None, '{"song": "\ufffd"}'),
        ("day=2/b.json", "syntax", None, "oops"),
    ]


def test_song_files_are_read_whole_and_appended(warehouse, tmp_path):
    record = json.dumps(song(year=2001), indent=2)
    file_contents = {
        "A/B/1.json": record,
        "A/2.json": record * 2,
        "A/3.json": "",
        "4.json": " \n",
    }
    for _ in range(2):
        staging.load_song_files(warehouse, write_files(tmp_path, file_contents))
    valid_df = warehouse.read(STAGING_SONGS).select("song_id", "year")
    assert valid_df.collect() == [("SO1", "2001")] * 2
    quarantined_df = warehouse.read(quarantine_of(STAGING_SONGS)).select(
        "file_path", "record"
    )
    assert quarantined_df.collect() == [("A/2.json", record * 2)] * 2


def test_small_song_files_are_combined_into_one_output_file(
    warehouse, configure, tmp_path
):
    configure({"spark.sql.files.openCostInBytes": "64m"})
    file_contents = {
        f"{n % 3}/{n}.json": json.dumps(song(song_id=str(n))) for n in range(20)
    }
    staging.load_song_files(warehouse, write_files(tmp_path, file_contents))
    stored_df = warehouse.read(STAGING_SONGS)
    assert stored_df.count() == 20 and len(stored_df.inputFiles()) == 1


def test_strict_load_is_all_or_nothing_per_log_file_or_song_folder(warehouse, tmp_path):
    first_line = log_line(make_event(ts=1))
    second_line = log_line(make_event(ts=2))
    logs = {"good.json": first_line, "bad.json": second_line + "\n{", "no": "\n"}
    songs = {"a/1.json": json.dumps(song()), "a/2.json": "[]", "a/b/3.json": "{}"}
    report_df = staging.load_staging_all_or_nothing(
        warehouse,
        write_files(tmp_path / "logs", logs),
        write_files(tmp_path / "songs", songs),
    )
    assert sorted(report_df.collect()) == [
        ("events", "bad.json", 2, 1, "failed", 0),
        ("events", "good.json", 1, 0, "loaded", 1),
        ("events", "no", 0, 0, "loaded", 0),
        ("songs", "a", 2, 1, "failed", 0),
        ("songs", "a/b", 1, 0, "loaded", 1),
    ]
    assert warehouse.read(STAGING_EVENTS).select("ts").collect() == [(1,)]
    assert warehouse.read(STAGING_SONGS).select("song_id").collect() == [(None,)]


def test_line_numbers_are_correct_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines_by_file = {
        name: [f"{name} {n}" if n % 9 else "" for n in range(1, 300)]
        for name in ("a", "b/c")
    }
    lines_df = read_lines(
        spark,
        write_files(tmp_path, {k: "\n".join(v) for k, v in lines_by_file.items()}),
    )
    assert lines_df.select("file_path", "piece").distinct().count() > 6
    assert_same_rows(
        with_line_numbers(lines_df).collect(),
        [
            (name, line, n)
            for name, lines in lines_by_file.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_restore_preserves_line_numbers(spark, tmp_path):
    lines = [("x/a.json", 4, "d"), ("x/a.json", 2, "b"), ("é +.json", 1, "z\n")]
    archive_df = create_local_df(spark, lines, ARCHIVE_DDL)
    folder = tmp_path / "new folder"
    restore_files(archive_df, str(folder))
    assert (folder / "x/a.json").read_text() == "\nb\n\nd"
    assert (folder / "é +.json").read_text() == "z\n"
    with pytest.raises(FileExistsError):
        restore_files(archive_df, str(folder))


def test_large_file_is_restored_in_parts_and_read_as_one_file(spark, tmp_path):
    lines = [("x/a.json", n, f"line {n}") for n in (2, 3, 4, 5, 6, 7, 10**12)]
    folder = restore_files(
        create_local_df(spark, lines, ARCHIVE_DDL), str(tmp_path / "out"), 3
    )
    assert len(list(tmp_path.glob("out/x/*"))) == 4
    numbered_df = with_line_numbers(read_lines(spark, folder)).filter("record != ''")
    assert_same_rows(
        numbered_df.select("file_path", "line_no", "record").collect(), lines
    )


def test_restore_prevents_path_traversal_and_round_trips_paths(spark, tmp_path):
    paths = [
        "../outside",
        "/absolute",
        "a/_hidden",
        "",
        "a",
        "a/",
        "a//b",
        ".",
        "./a",
        "a/..",
        "_",
    ]
    paths += [
        "10:00.json",
        "b.json",
        "b.json/c",
        "c.gz",
        "_SUCCESS",
        "d._COPYING_",
        "e\n\x00",
    ]
    paths += [
        "%",
        "%2F",
        "%-",
        "%/",
        "f.after-line-7",
        "[*]?{\\",
        "é" * 300,
        "%." * 150 + "/g",
    ]
    records = [(path, f"record {n}") for n, path in enumerate(paths)]
    archive_df = create_local_df(
        spark, [(path, 1, text) for path, text in records], ARCHIVE_DDL
    )
    folder = restore_files(archive_df, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert_same_rows(read_lines(spark, folder).drop("piece").collect(), records)
    assert_same_rows(read_whole_files(spark, folder).collect(), records)
    prefix_matches = (
        read_lines(spark, RawFiles(folder, "a/")).select("file_path").collect()
    )
    assert sorted(prefix_matches) == [("a/",), ("a/..",), ("a//b",), ("a/_hidden",)]


def test_load_includes_hidden_files_and_skips_marker_files(warehouse, tmp_path):
    valid_paths = [
        "ok.json",
        "_retry.json",
        ".late/a.json",
        "10:00.json",
        "_k=v/b.json",
    ]
    file_contents = dict.fromkeys(valid_paths, "{}") | {"_bad": "{", "empty": ""}
    markers = dict.fromkeys(
        ["_SUCCESS", ".gone.crc", "_temporary/0/x", "y._COPYING_"], "no data"
    )
    folder = write_files(tmp_path, file_contents | markers)
    staging.load_staging(warehouse, folder, folder)
    for table in (STAGING_EVENTS, STAGING_SONGS):
        assert warehouse.read(table).count() == len(valid_paths)
        assert warehouse.read(quarantine_of(table)).select("file_path").collect() == [
            ("_bad",)
        ]

    report_df = staging.load_staging_all_or_nothing(warehouse, folder, folder).filter(
        "source = 'events'"
    )
    row_counts = dict(report_df.select("prefix", "rows_stored").collect())
    assert row_counts == dict.fromkeys(valid_paths, 1) | {"_bad": 0, "empty": 0}


@pytest.mark.parametrize(
    "location, expected",
    [
        ("a", ["1.json", "1.json.bak", "_2.json"]),
        ("a/1.json", ["1.json"]),
        ("a/1", ["1.json", "1.json.bak"]),
        ("a*/*.json", ["a/1.json", "a/_2.json", "ab/3.json"]),
        ("a?", ["ab/3.json"]),
        ("A", []),
        ("missing/x", []),
    ],
)
def test_location_resolves_as_folder_file_glob_or_prefix(
    spark, tmp_path, location, expected
):
    # other.gz is not valid gzip, so opening it would fail.
    paths = ["a/1.json", "a/1.json.bak", "a/_2.json", "ab/3.json", "other.gz"]
    write_files(tmp_path, dict.fromkeys(paths, "plain text"))
    for reader in (read_lines, read_whole_files):
        rows = reader(spark, f"{tmp_path}/{location}").collect()
        assert sorted(row.file_path for row in rows) == expected
    if not expected:
        with pytest.raises(FileNotFoundError):
            require_exists(spark, f"{tmp_path}/{location}")


def test_lists_nested_folders_in_multiple_passes(spark, tmp_path):
    file_contents = {
        f"{a}/{b}/{b}.json": "x" * a for a in range(4) for b in range(3)
    } | {"top": ""}
    files_df = list_files(spark, write_files(tmp_path, file_contents), listings=2)
    assert sorted(files_df.collect()) == sorted(
        (path, len(text)) for path, text in file_contents.items()
    )
