"""Parquet tables updated through numbered, atomic and idempotent loads.

A load writes its rows to a new directory, ``<table>/load_no=<n>/attempt=<id>``, then commits a
small manifest under ``<table>/_loads`` listing the table's active directories. Readers use the
latest manifest, and writing an already committed load is a no-op, so a job that fails at any point
can be retried with the same load number. Loads must be written in ascending order, by one writer
at a time. Compaction and purges revise the latest manifest without consuming a load number.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections import defaultdict, deque
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, desc, lit

from playmart.operators.joins import lookup
from playmart.operators.ranking import first_per_group
from playmart.schemas import Table
from playmart.session import scratch_folder, create_local_df
from playmart.sources import files
from playmart.sources.journal import Journal

log = logging.getLogger(__name__)

FILE_BYTES = 256 << 20
MAX_UNFOLDED_LOADS = 16


class Store:
    """The root directory of a set of manifest-based tables.

    Args:
        grace_loads: Number of subsequent loads of a table for which a directory written and then
            replaced by this instance is retained, so in-flight readers can finish. Directories
            left by earlier runs are never deleted; see :meth:`LoadedTable.obsolete_folders`.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_loads: int = 10):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.grace_loads = grace_loads
        self._in_use: dict[str, set[str]] = defaultdict(set)
        self._replaced: dict[str, deque[set[str]]] = defaultdict(deque)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark))

    def tables(self) -> list[LoadedTable]:
        """Return every table with a committed load, reconstructed from its manifest."""
        table_types = {
            subclass.__name__: subclass for subclass in LoadedTable.__subclasses__()
        }
        tables = []
        for manifest in (journal.last().content for journal in self._journals()):
            if manifest:
                table = Table(manifest["name"], manifest["columns"], manifest["key"])
                tables.append(table_types[manifest["kind"]](self, table))
        return tables

    def load_number(self, step: str) -> int:
        """Allocate ``step`` a load number above all earlier ones. Retries get the same number."""
        step_path = f"{self.folder}/_steps/step-{quote(step, safe='')}"
        if not files.exists(self.spark, step_path):
            issued = Journal(self.spark, f"{self.folder}/_issued")
            load_no = 1 + max(
                journal.last().number for journal in [issued, *self._journals()]
            )
            # Concurrent jobs write to different tables, so they can share a load number.
            with suppress(FileExistsError):
                issued.write(load_no)
            files.write_text(self.spark, step_path, str(load_no))
        return int(files.read_text(self.spark, step_path))

    def tidy_up(
        self, table_name: str, written_path: str, active_paths: Collection[str]
    ) -> None:
        """Track a newly written directory and delete this instance's expired directories."""
        owned_paths = self._in_use[table_name] | {written_path}
        self._in_use[table_name] = owned_paths.intersection(active_paths)
        self._replaced[table_name].append(owned_paths.difference(active_paths))
        self.remove_replaced(table_name, self.grace_loads)

    def remove_replaced(self, table_name: str, grace_loads: int = 0) -> None:
        """Delete directories written by this instance that the table no longer references."""
        while len(self._replaced[table_name]) > grace_loads:
            for folder in self._replaced[table_name].popleft():
                files.remove(self.spark, folder)

    def _journals(self) -> list[Journal]:
        folders = files.find(self.spark, self.folder, "*/_loads")
        return [Journal(self.spark, folder) for folder in folders]


class Load(NamedTuple):
    """A data directory containing the rows of load ``number``, or of all loads up to it.

    For a daily table, ``days`` lists the days for which its rows are still valid.
    """

    number: int
    attempt: str
    days: Sequence[int]


class LoadedTable:
    """Base class for manifest-based tables. Reads include the ``load_no`` that wrote each row."""

    def __init__(self, store: Store, table: Table):
        self.store = store
        self.spark = store.spark
        self.table = table
        self.folder = f"{store.folder}/{table.name}"
        self._manifests = Journal(self.spark, f"{self.folder}/_loads")

    def is_finished(self, load_no: int) -> bool:
        return self._manifests.has(load_no)

    def last_load(self) -> int:
        """Return the latest load number, or -1 if no load has been committed."""
        return self._manifests.last().number

    def loads(self) -> list[Load]:
        """Return the active manifest entries, oldest first."""
        return [
            Load(*entry) for entry in self._manifests.last().content.get("loads", ())
        ]

    def read(self) -> DataFrame:
        return self.read_folders(self.loads())

    def read_load(self, first: int, last: int | None = None) -> DataFrame:
        """Read the rows written by load ``first``, or by loads ``first`` through ``last``."""
        df = self.read_folders([load for load in self.loads() if load.number >= first])
        return df.filter(col("load_no").between(first, first if last is None else last))

    def read_folders(self, loads: Sequence[Load], condition: str = "true") -> DataFrame:
        """Read the given entries. In ``condition``, ``load_no`` is the directory's load number."""
        table = self._with_added_columns()
        if not loads:
            return create_local_df(
                self.spark, [], table.with_columns(load_no="int").ddl
            )
        reader = self.spark.read.schema(
            table.with_columns(moved_from="int", load_no="int").ddl
        )
        df = reader.option("basePath", self.folder).parquet(
            *map(self._folder_of, loads)
        )
        columns = (f"`{name}`" for name in table.columns)
        return df.filter(condition).selectExpr(
            *columns, "coalesce(moved_from, load_no) AS load_no"
        )

    def add_columns(self, **columns: str) -> None:
        """Add columns to the schema without rewriting data. They are null in existing rows."""
        manifest = self._manifests.last()
        column_types = self._with_added_columns().columns
        if any(
            column_types.get(name, dtype) != dtype for name, dtype in columns.items()
        ):
            raise ValueError(f"a column of {self.table.name} cannot change its type")
        self.table = self.table.with_columns(**columns)
        if (
            manifest.content
            and not columns.keys() <= manifest.content["columns"].keys()
        ):
            self._publish(manifest.number, self.loads(), manifest.revision + 1)

    def rewrite(self, df: DataFrame) -> None:
        """Replace all directories with one containing ``df``, preserving each row's ``load_no``."""
        if loads := self.loads():
            self._merge(loads, df)

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact small files into files of about ``file_bytes`` without changing the data."""
        self._compact(self.loads(), self.read(), file_bytes)

    def obsolete_folders(self) -> list[str]:
        """List uncommitted and replaced directories, safe to delete while no job is running."""
        active_paths = set(map(self._folder_of, self.loads()))
        attempt_paths = files.find(self.spark, self.folder, "load_no=*/attempt=*")
        return [folder for folder in attempt_paths if folder not in active_paths]

    def _commit(
        self,
        load_no: int,
        df: DataFrame,
        kept: Sequence[Load],
        days: Collection[int] = (),
    ) -> None:
        if self.is_finished(load_no):
            log.info("%s already has load %d", self.table.name, load_no)
            return
        if load_no <= (latest_load := self.last_load()):
            raise ValueError(
                f"{self.table.name} is at load {latest_load}, past load {load_no}"
            )
        table = self._with_added_columns()
        missing_columns = (
            table.columns.keys() - self.table.columns.keys() - set(df.columns)
        )
        df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        entry = Load(load_no, f"a{uuid.uuid4().hex}", sorted(days))
        self._write(table.conform(df), entry, kept, load_no, revision=0)

    def _compact(self, loads: Sequence[Load], df: DataFrame, file_bytes: int) -> None:
        sizes = [self._size(load) for load in loads]
        target_file_count = max(
            math.ceil(sum(size.bytes for size in sizes) / file_bytes), 1
        )
        if sum(size.files for size in sizes) >= 2 * target_file_count:
            # Coalesce to avoid a shuffle, which would be several times the size of the files.
            self._merge(loads, df.coalesce(target_file_count))

    def _merge(self, loads: Sequence[Load], df: DataFrame) -> None:
        """Replace consecutive load directories with a single one containing ``df``."""
        manifest = self._manifests.last()
        days = {day for load in loads for day in load.days}
        entry = Load(loads[-1].number, f"a{uuid.uuid4().hex}", sorted(days))
        kept = [
            load
            for load in self.loads()
            if not loads[0].number <= load.number <= entry.number
        ]
        table = self._with_added_columns().with_columns(moved_from="int")
        merged_df = table.conform(df.withColumnRenamed("load_no", "moved_from"))
        self._write(merged_df, entry, kept, manifest.number, manifest.revision + 1)

    def _write(
        self,
        df: DataFrame,
        entry: Load,
        kept: Sequence[Load],
        load_no: int,
        revision: int,
    ) -> None:
        base_manifest = self._manifests.last()
        self._writer(df).parquet(self._folder_of(entry))
        if self._manifests.last() != base_manifest:
            raise RuntimeError(
                f"another job has changed {self.table.name}; run this one again"
            )
        active_loads = sorted([*kept, entry])
        self._publish(load_no, active_loads, revision)
        self.store.tidy_up(
            self.table.name,
            self._folder_of(entry),
            set(map(self._folder_of, active_loads)),
        )

    def _size(self, load: Load) -> files.Size:
        return files.size(self.spark, self._folder_of(load))

    def _publish(
        self, load_no: int, active_loads: Sequence[Load], revision: int
    ) -> None:
        table = self._with_added_columns()
        (table_type,) = (
            cls for cls in LoadedTable.__subclasses__() if isinstance(self, cls)
        )
        metadata = {"name": table.name, "columns": table.columns, "key": table.key}
        self._manifests.write(
            load_no,
            {"kind": table_type.__name__, **metadata, "loads": active_loads},
            revision,
        )

    def _with_added_columns(self) -> Table:
        stored_columns = self._manifests.last().content.get("columns", {})
        return replace(self.table, columns={**stored_columns, **self.table.columns})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _folder_of(self, load: Load) -> str:
        return f"{self.folder}/load_no={load.number}/attempt={load.attempt}"


class AppendTable(LoadedTable):
    """A table where each load appends rows."""

    def append(self, load_no: int, df: DataFrame) -> None:
        self._commit(load_no, df, kept=self.loads())

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact consecutive directories of small files, skipping those with large files."""

        def has_small_files(load: Load) -> bool:
            size = self._size(load)
            return 2 * size.bytes < size.files * file_bytes

        for is_small, group in groupby(self.loads(), has_small_files):
            if is_small and (loads := list(group)):
                self._compact(loads, self.read_folders(loads), file_bytes)


class SnapshotTable(LoadedTable):
    """A table where each load overwrites all rows."""

    def replace(self, load_no: int, df: DataFrame) -> None:
        self._commit(load_no, df, kept=[])


class KeyedTable(LoadedTable):
    """A merge-on-read table. Loads write only changed rows; reads return the latest per key."""

    def upsert(self, load_no: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Periodically compact all loads."""
        self._commit(load_no, df, kept=self.loads())
        if len(self.loads()) > MAX_UNFOLDED_LOADS:
            self.rewrite(self.read())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to ``keys``."""
        versions = super().read()
        key_columns = [self.table.key]
        if keys is not None:
            versions = lookup(
                versions, keys.select(*key_columns), key_columns, "left_semi"
            )
        return first_per_group(versions, key_columns, [desc("load_no")])


class DailyTable(LoadedTable):
    """A table where each load appends to or overwrites only specific ``epoch_day`` values.

    Reads open only the loads containing the requested days. Within a load, files are clustered by
    day, so file statistics enable data skipping. ``folder_per_day`` instead partitions by day with
    one file per partition, which suits small tables. An already partitioned table stays that way.
    """

    def __init__(self, store: Store, table: Table, folder_per_day: bool = False):
        super().__init__(store, table)
        self.folder_per_day = folder_per_day

    def append(self, load_no: int, days: Collection[int], df: DataFrame) -> None:
        """Append ``df``, whose rows must all fall within ``days``."""
        self._commit(load_no, df, self.loads(), days)

    def replace(self, load_no: int, days: Collection[int], df: DataFrame) -> None:
        """Overwrite ``days`` with ``df``, whose rows must fall within them. Days may be emptied."""
        self._commit(load_no, df, self._loads_on(self.days().difference(days)), days)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the given ``days``, or all days by default."""
        loads = self._loads_on(self.days() if days is None else days)
        # For each day, ignore rows written before its most recent overwrite.
        min_load_by_day = {
            day: load.number for load in reversed(loads) for day in load.days
        }
        days_sql, min_loads_sql = (
            ", ".join(f"{n}L" for n in values)
            for values in (min_load_by_day, min_load_by_day.values())
        )
        is_active = f"load_no >= map_from_arrays(array({days_sql}), array({min_loads_sql}))[epoch_day]"
        return self.read_folders(loads, f"epoch_day IN ({days_sql}) AND {is_active}")

    def days(self) -> set[int]:
        """Return every day that has ever been written."""
        return {day for load in self.loads() for day in load.days}

    def _merge(self, loads: Sequence[Load], df: DataFrame) -> None:
        self.folder_per_day |= bool(
            files.find_last(self.spark, self.folder, "*/*/epoch_day=*")
        )
        super()._merge(loads, df)

    def _loads_on(self, days: Collection[int]) -> list[Load]:
        pruned = (
            load._replace(days=[d for d in load.days if d in days])
            for load in self.loads()
        )
        return [load for load in pruned if load.days]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.folder_per_day:
            num_partitions = self.spark.sparkContext.defaultParallelism
            return df.repartition(num_partitions, "epoch_day").write.partitionBy(
                "epoch_day"
            )
        return df.hint("rebalance", "epoch_day").sortWithinPartitions("epoch_day").write


def collect_distinct_days(df: DataFrame) -> set[int]:
    """Collect the distinct ``epoch_day`` values, bounded by date range rather than data volume."""
    return {day for (day,) in df.select("epoch_day").distinct().collect()}
