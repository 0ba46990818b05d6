"""Tests for loading archived song files. All songs and malformed records are synthetic."""

from __future__ import annotations

import itertools
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error

from playmart.quality import queries
from playmart.session import create_local_df
from playmart.sources import archives, listing, names
from playmart.sources.raw_files import read_whole_files
from tests.compare import assert_same_rows
from tests.rows import song, write_dataset
from tests.volume.spies import spy_on


def test_at_most_two_song_file_batches_are_on_disk_at_once(
    spark, monkeypatch, tmp_path
):
    batch_dirs = []

    def count_batch_files(_, folder):
        batch_dirs.append(batch_dir := Path(folder.removeprefix("file:")))
        assert sum(path.exists() for path in batch_dirs[:]) <= 2
        return len(list(batch_dir.rglob("*.json")))

    texts = [json.dumps(song()), json.dumps(song(year="unknown")), "{"] * 4
    song_files = [
        {"file_path": f"a/{n}.json", "raw_text": text} for n, text in enumerate(texts)
    ]
    event_lines = [{"file_path": "log.json", "line_no": 1, "raw_line": "oops"}]
    data_dir = write_dataset(tmp_path, song_files=song_files, event_lines=event_lines)
    monkeypatch.setattr(archives, "FILES_PER_PORTION", 4, raising=False)
    file_counts = spy_on(monkeypatch, listing, "read_contents", count_batch_files)
    assert sorted(queries.quarantine_summary(spark, data_dir).collect()) == [
        ("songs", "integer", "year", 4),
        ("staging_events", "syntax", None, 1),
        ("staging_songs", "syntax", None, 4),
    ]
    assert file_counts == [4, 4, 4] and not any(
        folder.exists() for folder in batch_dirs
    )


@pytest.mark.parametrize("paths", [[], ["a/1.json", "_b", "../c"]])
def test_files_are_not_split_across_batches(spark, monkeypatch, paths):
    monkeypatch.setattr(archives, "FILES_PER_PORTION", 3)
    lines = [(path, n, f"line {n}") for path in paths for n in (1, 2)]
    archive_df = create_local_df(
        spark, lines, "file_path string, line_no bigint, record string"
    )
    result_df = read_whole_files(spark, archives.ArchivedFolder(archive_df))
    assert_same_rows(result_df.collect(), [(path, "line 1\nline 2") for path in paths])


def test_safe_paths_skip_escaping(spark, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_replace", lambda *_: raise_error("escaped").cast("string")
    )
    paths_df = create_local_df(
        spark, [("logs/day=1/a_b.c.json",), ("é +.json",)], "path string"
    )
    assert (
        paths_df.select(names.encode_stored_name(paths_df.path, lit(0))).collect()
        == paths_df.collect()
    )


def test_all_unsafe_paths_are_escaped(spark):
    byte_sequences = (
        itertools.product(b"a/._%:\x00\n\xff", repeat=length) for length in range(5)
    )
    raw_df = create_local_df(
        spark,
        [(bytes(path),) for path in itertools.chain(*byte_sequences)],
        "raw binary",
    )
    path = col("raw").cast("string")
    expected = concat(names._escape_path(path), lit(".after-line-7"))
    assert (
        raw_df.filter(names.encode_stored_name(path, lit(7)) == expected).count()
        == raw_df.count()
    )
