"""A database of Parquet tables in Spark's catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, pmod

from playmart.operators.constraints import (
    Rule,
    validate,
    enforce,
    required_rules,
    width_rule,
)
from playmart.operators.keys import next_surrogate_key, with_surrogate_key
from playmart.schemas import Table, quarantine_of
from playmart.session import scratch_folder, create_local_df
from playmart.sources import files
from playmart.sources.journal import Journal

# Partition column that separates rows with a non-null bucket key from those with a null one.
PLACED = "is_placed"


class Tables(Protocol):
    """Read-only warehouse interface used by reports, samples and exports."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


class Warehouse:
    """Creates, loads and drops declared tables, queryable in SQL as ``<database>.<table>``.

    Tables are managed by the catalog. A session without a persistent metastore recovers existing
    tables from their directories. Each table supports one writer at a time.

    Args:
        database: Database name. The database is created if it does not exist.
        location: Database directory. Defaults to the location chosen by the catalog.
        buckets: Bucket tables by their declared layout into this many buckets. This adds a shuffle
            per write and avoids one in every later join on the bucket key. The count must be set
            before the first table is created and is then persisted. Rows with a null bucket key
            are stored in a separate partition to avoid skewing one bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.database = database
        requested_location = files.qualify_path(spark, location) if location else None
        clause = _location_clause(requested_location) if requested_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {clause}")
        self.location = unquote(spark.catalog.getDatabase(database).locationUri)
        if requested_location and requested_location != files.qualify_path(
            spark, self.location
        ):
            raise ValueError(f"database {database} already lies at {self.location}")
        self.buckets = self._settle_buckets(buckets)

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(
            spark, f"playmart_{uuid.uuid4().hex}", scratch_folder(spark), buckets
        )

    def name_of(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def folder_of(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def create(self, table: Table, *, enforce_widths: bool = False) -> None:
        """Register the table in the catalog if it is missing, preserving any existing data.

        ``enforce_widths`` persists the declared column width limits. Until the table is dropped,
        they apply to every :meth:`append` in any session, regardless of what the writer declares.
        """
        if enforce_widths:
            self._store_widths(table, dict(table.widths))
        if self.spark.catalog.tableExists(self.name_of(table)):
            return
        clauses = [f"CREATE TABLE {self.name_of(table)} ({table.ddl}) USING parquet"]
        if self._keeps_nulls_apart(table):
            clauses.append("OPTIONS (partitionOverwriteMode 'static')")
            clauses.append(f"PARTITIONED BY ({PLACED} boolean)")
        if self._is_bucketed(table):
            sort_clause = f"SORTED BY (`{table.sorted_by}`)" if table.sorted_by else ""
            cluster_clause = f"CLUSTERED BY (`{table.placed_by}`)"
            clauses.append(
                f"{cluster_clause} {sort_clause} INTO {self.buckets} BUCKETS"
            )
        if folder_exists := self._has_folder(table):
            clauses.append(_location_clause(self.folder_of(table)))
        self.spark.sql(" ".join(clauses))
        if folder_exists and self._keeps_nulls_apart(table):
            self.spark.catalog.recoverPartitions(self.name_of(table))

    def drop(self, table: Table, *, keep_widths: bool = False) -> None:
        """Drop the table if it exists, including its data and stored width limits."""
        statement = f"DROP TABLE IF EXISTS {self.name_of(table)}"
        self.spark.sql(statement)
        if self._has_folder(table):
            # A table recovered from its directory is external, so DROP alone would leave its data.
            self._insert(
                table, create_local_df(self.spark, [], table.ddl), overwrite=True
            )
            self.spark.sql(statement)
        if not keep_widths:
            self._store_widths(table, {})

    def reset(self, tables: Iterable[Table]) -> None:
        """Drop the tables and their quarantine tables, then recreate the tables empty."""
        for table in tables:
            self.drop(table)
            self.drop(quarantine_of(table))
            self.drop(_draft_table(table))
            self.create(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table with input splits based on size rather than buckets."""
        df = self.read_by_bucket(table)
        if self._is_bucketed(table):
            return (
                self.spark.read.schema(df.schema)
                .parquet(self.folder_of(table))
                .drop(PLACED)
            )
        return df

    def read_by_bucket(self, table: Table) -> DataFrame:
        """Read the table so that joins and aggregations on the bucket key need no shuffle.

        Rows with a null bucket key are excluded. One task reads a whole bucket, so prefer
        :meth:`read` if keys may be skewed.
        """
        self._refuse_during_rewrite(table)
        self.create(table)
        df = self.spark.table(self.name_of(table))
        return df.filter(PLACED).drop(PLACED) if self._keeps_nulls_apart(table) else df

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        strict: bool = False,
        first_id: int | None = None,
    ) -> None:
        """Append rows, matching columns by name.

        Nothing is appended if evaluating ``df`` fails or a required column contains a null. Rows
        that exceed the table's stored width limits are quarantined, or fail the whole append if
        ``strict`` is set.

        Surrogate keys start above the existing ones. A caller that has just computed the table's
        :func:`next_surrogate_key` can pass it as ``first_id`` to avoid another scan.
        """
        self._refuse_during_rewrite(table)
        if rules := self.width_rules(table):
            if strict:
                df = enforce(df, rules)
            else:
                df, rejected_df = validate(df, rules)
                self.append(quarantine_of(table), rejected_df)
        self._insert(table, df, overwrite=False, first_id=first_id)

    def width_rules(self, table: Table) -> list[Rule]:
        """Return validation rules for the table's stored width limits, if any."""
        return [
            width_rule(*limit) for limit in self._widths(table).last().content.items()
        ]

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from it.

        The new data is fully written before the old data is deleted. If the job fails after that
        point, using the table raises an error until :meth:`finish_rewrite` is called.
        """
        self._refuse_during_rewrite(table)
        draft = _draft_table(table)
        self._insert(draft, df, overwrite=True)
        files.write_text(self.spark, self._ready_marker(draft))
        self.finish_rewrite(table)

    def finish_rewrite(self, table: Table) -> None:
        """Complete a pending :meth:`rewrite` whose data is fully written, if there is one."""
        draft = _draft_table(table)
        if not files.exists(self.spark, self._ready_marker(draft)):
            return
        self.create(draft)
        self.drop(table, keep_widths=True)
        is_managed = (
            self.spark.catalog.getTable(self.name_of(draft)).tableType == "MANAGED"
        )
        if (
            is_managed
            and not self._has_folder(table)
            and not self._keeps_nulls_apart(table)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name_of(draft)} RENAME TO {self.name_of(table)}"
            )
        else:
            self._insert(table, self.read(draft), overwrite=False)
            files.move(
                self.spark,
                self._ready_marker(draft),
                f"{self.folder_of(draft)}/_APPLIED",
            )
            self.drop(draft)

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, first_id: int | None = None
    ) -> None:
        self.create(table)
        if table.required:
            df = enforce(df, required_rules(table))
        if self._is_bucketed(table):
            # Rebalance to limit files per bucket while splitting skewed buckets across tasks.
            bucket = pmod(F.hash(table.placed_by), lit(self.buckets))
            df = (
                df.withColumn("_bucket", bucket)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        if table.key_is_generated and table.key not in df.columns:
            if first_id is None:
                first_id = next_surrogate_key(self.read(table), table.key)
            df = with_surrogate_key(df, table.key, first_id)
        df = table.conform(df)
        if self._keeps_nulls_apart(table):
            df = df.withColumn(PLACED, isnotnull(table.placed_by))
        df.write.insertInto(self.name_of(table), overwrite)

    def _widths(self, table: Table) -> Journal:
        return Journal(self.spark, f"{self.location}/_widths/{table.name}")

    def _store_widths(self, table: Table, widths: dict[str, int]) -> None:
        journal = self._widths(table)
        if (latest_entry := journal.last()).content != widths:
            journal.write(latest_entry.number + 1, widths)

    def _refuse_during_rewrite(self, table: Table) -> None:
        if files.exists(self.spark, self._ready_marker(_draft_table(table))):
            raise RuntimeError(
                f"a rewrite of {table.name} is unfinished; run its job again"
            )

    def _is_bucketed(self, table: Table) -> bool:
        return bool(self.buckets and table.placed_by)

    def _keeps_nulls_apart(self, table: Table) -> bool:
        return self._is_bucketed(table) and table.placed_by not in table.required

    def _has_folder(self, table: Table) -> bool:
        return files.exists(self.spark, self.folder_of(table))

    def _ready_marker(self, draft: Table) -> str:
        return f"{self.folder_of(draft)}/_READY"

    def _settle_buckets(self, requested_buckets: int | None) -> int | None:
        metadata_path = f"{self.location}/_BUCKETS"
        if files.exists(self.spark, metadata_path):
            stored_buckets = int(files.read_text(self.spark, metadata_path))
            if requested_buckets not in (None, stored_buckets):
                raise ValueError(
                    f"{self.database} was created with {stored_buckets} buckets"
                )
            return stored_buckets
        if requested_buckets:
            if files.find(self.spark, self.location, "[^_.]*"):
                raise ValueError(
                    f"{self.database} already holds tables without buckets"
                )
            files.write_text(self.spark, metadata_path, str(requested_buckets))
        return requested_buckets


def _draft_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}_rewrite_draft")


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
