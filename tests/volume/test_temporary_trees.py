from __future__ import annotations

from pathlib import Path

from playmart.session import create_local_df
from playmart.sources import archives, files
from tests.volume.spies import spy_on


def test_executors_delete_files_in_large_temp_directory(spark, monkeypatch):
    def count_json_files(folder):
        return len(list(Path(folder.removeprefix("file:")).rglob("*.json")))

    monkeypatch.setattr(archives, "_FILES_REMOVED_IN_TURN", 2)
    records = [("d/" * depth + "song.json", 1, "{}") for depth in range(6)]
    archive_df = create_local_df(
        spark, records, "file_path string, line_no bigint, record string"
    )
    remaining_file_counts = spy_on(
        monkeypatch, files, "remove", lambda _, folder: count_json_files(folder)
    )
    with archives.temporary_tree(spark) as folder:
        assert count_json_files(archives.restore_files(archive_df, folder)) == 6
    assert remaining_file_counts == [0] and not files.exists(spark, folder)
