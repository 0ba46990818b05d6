"""End-to-end CLI tests on a few input files. The malformed line is synthetic."""

from __future__ import annotations

import json
import uuid

import pytest

from playmart.cli import main
from playmart.maintenance.facts import PlayFact
from playmart.maintenance.staged import StagingTable
from playmart.schemas import EVENT_PATHS
from playmart.sources.store import Store
from tests.rows import make_event, log_line, song, write_dataset, write_files


@pytest.fixture
def raw(tmp_path) -> list[str]:
    valid_log = "\n".join(log_line(make_event(ts=ts)) for ts in (1, 2))
    logs = {
        "2021/good.json": valid_log,
        "2021/bad.json": log_line(make_event(ts=3)) + '\n{"cut',
    }
    songs_dir = write_files(tmp_path / "songs", {"A/B/C/1.json": json.dumps(song())})
    return ["--logs", write_files(tmp_path / "logs", logs), "--songs", songs_dir]


@pytest.fixture
def command(spark, tmp_path):
    """Provide a CLI runner bound to one warehouse that returns the exit status and output rows."""
    target_args = [
        "--database",
        f"cli_{uuid.uuid4().hex}",
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]

    def run_command(*args: str) -> tuple[int, list]:
        output_dir = str(tmp_path / uuid.uuid4().hex)
        status = main([*args, *target_args, "--output", output_dir])
        return status, sorted(
            map(tuple, spark.read.parquet(output_dir).collect()), key=repr
        )

    return run_command


def test_run_is_idempotent_and_supports_append(command, raw, caplog):
    status, summary = command("run", *raw)
    assert status == 0 and ("top_users", 1, "Ada", "Lee", 3) in summary
    assert "songplay sample 3" in caplog.text
    assert command("run", *raw) == (0, summary)
    assert ("rows", 3, "songplay", None, 15) in command("run", "--append", *raw)[1]


def test_missing_input_directory_preserves_existing_tables(command, raw, tmp_path):
    command("load", *raw)
    with pytest.raises(FileNotFoundError):
        command("run", *raw[:3], str(tmp_path / "typo"))
    assert command("sql", "SELECT count(*) AS n FROM staging_events") == (0, [(3,)])


def test_runs_individual_steps_with_custom_json_paths(command, raw, tmp_path):
    json_paths = [path.replace("location", "lastName") for path in EVENT_PATHS]
    write_files(tmp_path, {"paths.json": json.dumps({"jsonpaths": json_paths})})
    assert command("reset")[0] == 0
    assert (
        command("load", "--strict", "--key-paths", str(tmp_path / "paths.json"), *raw)[
            0
        ]
        == 1
    )
    assert command("build", "--strict")[0] == 0
    assert ("top_locations", 1, "Lee", None, 2) in command("report")[1]
    assert command("export", str(tmp_path / "export"))[1] == [(1970, 1, 2, 1, 1, 1, 2)]


def test_streaming_log_files(spark, raw, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for _ in range(2):
        assert main(["stream", "logs", "--inbox", raw[1], "--store", store.folder]) == 0
    assert StagingTable.events(store).rows.read().count() == 3
    quarantine_df = (
        StagingTable.events(store)
        .quarantine.read()
        .select("file_path", "line_no", "record")
    )
    assert quarantine_df.collect() == [("2021/bad.json", 2, '{"cut')]


def test_strict_run_continues_after_failed_steps(command, raw, tmp_path, caplog):
    status, steps = command(
        "run", "--strict", "--logs", f"{raw[1]}/*/good.json", *raw[2:]
    )
    assert status == 0 and "top_users 1: Ada Lee, 2 plays" in caplog.text
    status, steps = command("run", "--strict", *raw[:3], str(tmp_path / "typo"))
    assert status == 1 and sorted(steps)[:3] == [
        (1, "load", "staging_events", "failed", 1, 2),
        (2, "load", "staging_songs", "failed", None, 1),
        (3, "insert", "songplay", "done", 0, 4),
    ]


def test_streamed_logs_support_build_report_replay_and_purge(
    spark, command, raw, tmp_path
):
    store_args = ["--store", str(tmp_path / "store")]
    stream_args = ["--inbox", str(tmp_path / "inbox"), *store_args]
    assert ("staging_events", 3, 1) in command("load", *raw, *store_args)[1]
    logs = {
        name: log_line(make_event(userid="2", firstname="Bo"))
        for name in ("a.json", "_b.json")
    }
    write_files(tmp_path / "inbox", logs)
    assert main(["stream", "logs", *stream_args]) == 0
    assert ("songplay", 5, 0) in command("build", *store_args)[1]
    assert ("top_users", 2, "Bo", "Lee", 2) in command("report", *store_args)[1]

    close_account_line = log_line(make_event(userid="2", page="CloseAccount"))
    write_files(tmp_path / "inbox", {"23:59.json": close_account_line})
    assert main(["stream", "star", *stream_args]) == 0
    write_files(tmp_path / "inbox", {".late": log_line(make_event(ts=4))})
    assert main(["stream", "star", *stream_args]) == 0
    repair = {
        "source": "events",
        "file_path": "2021/bad.json",
        "line_no": 2,
        "raw_text": "{}",
    }
    write_dataset(tmp_path, repaired_records=[repair | {"repair_id": 1}])
    assert (
        main(["replay", f"--repairs={tmp_path}/repaired_records.parquet", *store_args])
        == 0
    )
    assert ("staging_events", 8, 5, 1) in command("purge", *store_args)[1]
    assert main(["compact", *store_args]) == 0

    for table in Store(spark, store_args[1]).tables():
        assert all("2" not in row for row in table.read().collect()), table.table.name
    assert command("sql", "SELECT count(*) AS n FROM songplay", *store_args)[1] == [
        (4,)
    ]
    assert command("export", str(tmp_path / "export"), *store_args)[1][0][2] == 4
    assert len({row[0] for row in command("sample", *store_args)[1]}) == 7


def test_merges_and_queries_dataset(spark, tmp_path, capsys):
    data_dir = write_dataset(
        tmp_path, staging_events=[make_event()], staging_songs=[song()]
    )
    input_args = [
        f"--events={data_dir}/staging_events.parquet",
        f"--songs={data_dir}/staging_songs.parquet",
    ]
    assert (
        main(["merge", "--store", f"{data_dir}/store", "--delivery", "0", *input_args])
        == 0
    )
    assert PlayFact(Store(spark, f"{data_dir}/store")).rows.read().count() == 1
    assert main(["query", "top_users", "--data", data_dir]) == main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "|Ada" in stdout and "weekly_song_chart" in stdout
