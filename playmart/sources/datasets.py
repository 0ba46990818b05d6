"""Read activity log and catalogue deliveries from a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def events(self) -> DataFrame:
        """The historical activity log."""
        return self._read("staging_events", STAGING_EVENTS.ddl)

    @property
    def catalogue(self) -> DataFrame:
        """The existing song catalogue."""
        return self._read("staging_songs", STAGING_SONGS.ddl)

    @property
    def new_events(self) -> DataFrame:
        """The next incremental batch of events, including late-arriving and redelivered rows."""
        return self._read("new_events", STAGING_EVENTS.ddl)

    @property
    def new_catalogue(self) -> DataFrame:
        """The next batch of catalogue inserts and updates."""
        return self._read("new_songs", STAGING_SONGS.ddl)

    @property
    def log_lines(self) -> DataFrame:
        """Archived JSON log files as raw records: ``file_path``, ``line_no``, ``record``."""
        lines_df = self._read(
            "event_lines", "file_path string, line_no bigint, raw_line string"
        )
        return lines_df.withColumnRenamed("raw_line", "record")

    @property
    def song_files(self) -> DataFrame:
        """Archived JSON song files as raw records, one per file."""
        return self._read("song_files", "file_path string, raw_text string").select(
            "file_path",
            lit(1).cast("bigint").alias("line_no"),
            col("raw_text").alias("record"),
        )

    @property
    def repairs(self) -> DataFrame:
        """Proposed replacement records: ``repair_id``, ``source`` and the raw record columns."""
        ddl = "repair_id bigint, source string, file_path string, line_no bigint, raw_text string"
        return self._read("repaired_records", ddl).withColumnRenamed(
            "raw_text", "record"
        )

    def _read(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.folder}/{name}.parquet")
