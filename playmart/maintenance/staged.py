"""Staging tables that load each raw record once and track its source location."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from playmart.functions.columns import present
from playmart.maintenance.blocklist import Blocklist, extract_user_id
from playmart.operators.joins import lookup
from playmart.operators.ranking import first_per_group
from playmart.schemas import (
    EVENT_PATHS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    quarantine_of,
)
from playmart.session import run_concurrently
from playmart.sources.files import temporary_table
from playmart.sources.json_records import (
    JsonColumn,
    bad_records,
    is_valid_record,
    parse_records,
)
from playmart.sources.store import AppendTable, Store

SOURCE_LOCATION_COLUMNS = ("file_path", "line_no")


@dataclass(frozen=True)
class StagingTable:
    """A staging table and its quarantine. The JSON key ``paths`` map to columns by position.

    Records of accounts purged from the store are excluded from both tables.
    """

    store: Store
    table: Table
    paths: Sequence[str] | None = None

    @classmethod
    def events(cls, store: Store, paths: Sequence[str] = EVENT_PATHS) -> StagingTable:
        return cls(store, STAGING_EVENTS, paths)

    @classmethod
    def songs(cls, store: Store) -> StagingTable:
        return cls(store, STAGING_SONGS)

    @property
    def rows(self) -> AppendTable:
        """The table of valid rows. ``repair_id`` is set on rows loaded from a repair."""
        lineage_columns = {
            "file_path": "string",
            "line_no": "bigint",
            "repair_id": "bigint",
        }
        return AppendTable(self.store, self.table.with_columns(**lineage_columns))

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self.store, quarantine_of(self.table).with_columns(line_no="bigint")
        )

    def append_typed(self, load_no: int, df: DataFrame) -> None:
        """Append rows that already match the table schema as is, with null lineage columns."""
        null_lineage = dict.fromkeys([*SOURCE_LOCATION_COLUMNS, "repair_id"], lit(None))
        self.rows.append(load_no, self._admitted(df).withColumns(null_lineage))

    def load(
        self, load_no: int, records: DataFrame, added: Sequence[JsonColumn] = ()
    ) -> None:
        """Append valid ``records`` (``file_path``, ``line_no``, ``record``); quarantine the rest.

        The schema is extended with any ``added`` columns it lacks; they are null in existing rows.
        """
        self.store_parsed(load_no, self.parse(records, added), added)

    def parse(self, records: DataFrame, added: Sequence[JsonColumn] = ()) -> DataFrame:
        extended_df = records.withColumns(
            {column.name: column.value for column in added}
        )
        return parse_records(extended_df, self.table, self.paths)

    def store_parsed(
        self, load_no: int, parsed_df: DataFrame, added: Sequence[JsonColumn] = ()
    ) -> None:
        """Run the write step of :meth:`load`, for records assigned line numbers after parsing."""
        target_table = self.rows
        target_table.add_columns(**{column.name: column.kind for column in added})
        with temporary_table(parsed_df) as materialized_df:
            valid_df = materialized_df.filter(is_valid_record()).withColumn(
                "repair_id", lit(None)
            )
            invalid_df = self.quarantine.table.conform(bad_records(materialized_df))
            run_concurrently(
                self.store.spark,
                [
                    lambda: self.quarantine.append(load_no, self._admitted(invalid_df)),
                    lambda: target_table.append(load_no, self._admitted(valid_df)),
                ],
            )

    def replay(self, load_no: int, repairs: DataFrame) -> None:
        """Load each quarantined record's latest valid repair and remove it from quarantine.

        ``repairs`` has ``repair_id``, ``file_path``, ``line_no`` and the corrected ``record``. Only
        repairs for quarantined records are parsed. A record is written before it is removed from
        quarantine and is never written twice, so a replay is idempotent under any load number and
        safe to interrupt.
        """
        pending_keys = self._unrepaired().select(*SOURCE_LOCATION_COLUMNS)
        parsed_df = self.parse(
            lookup(repairs, pending_keys, SOURCE_LOCATION_COLUMNS, "left_semi")
        )
        latest_df = first_per_group(
            parsed_df.filter(is_valid_record()),
            SOURCE_LOCATION_COLUMNS,
            [desc("repair_id")],
        )
        self.rows.append(load_no, self._admitted(latest_df))
        self.quarantine.rewrite(self._unrepaired().hint("rebalance"))

    def _admitted(self, df: DataFrame) -> DataFrame:
        return (
            df
            if extract_user_id(self.table.columns) is None
            else Blocklist(self.store).admitted(df)
        )

    def _unrepaired(self) -> DataFrame:
        repaired_keys = (
            self.rows.read()
            .filter(present("repair_id"))
            .select(*SOURCE_LOCATION_COLUMNS)
        )
        return lookup(
            self.quarantine.read(), repaired_keys, SOURCE_LOCATION_COLUMNS, "left_anti"
        )
