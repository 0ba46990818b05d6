"""A file-based journal of small numbered entries, where the latest entry is authoritative."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from playmart.sources import files

_ENTRIES_PER_FOLDER = 1000


class JournalEntry(NamedTuple):
    number: int
    revision: int
    content: dict


@dataclass(frozen=True)
class Journal:
    """An append-only log with atomic writes. Subdirectories keep latest-entry lookups fast."""

    spark: SparkSession
    folder: str

    def has(self, number: int) -> bool:
        return files.exists(self.spark, self._path(number))

    def last(self) -> JournalEntry:
        """Return the highest-numbered entry's latest revision, or an empty entry numbered -1."""
        for subdir in reversed(files.find(self.spark, self.folder, "[0-9]*")):
            if path := files.find_last(self.spark, subdir, "*.json"):
                return JournalEntry(**json.loads(files.read_text(self.spark, path)))
        return JournalEntry(-1, 0, {})

    def write(
        self, number: int, content: dict | None = None, revision: int = 0
    ) -> None:
        """Append an entry. Raise ``FileExistsError`` if it already exists."""
        text = json.dumps(JournalEntry(number, revision, content or {})._asdict())
        files.write_text(self.spark, self._path(number, revision), text)

    def _path(self, number: int, revision: int = 0) -> str:
        suffix = f"r{revision:06}" if revision else ""
        return f"{self.folder}/{number // _ENTRIES_PER_FOLDER:07}/{number:010}{suffix}.json"
