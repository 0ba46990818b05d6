"""Event deduplication across loads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, lit

from playmart.functions.calendar import epoch_day
from playmart.functions.events import fingerprint
from playmart.operators.joins import lookup
from playmart.schemas import Table
from playmart.sources.store import DailyTable, Store


class EventLedger(DailyTable):
    """A table with one row per distinct event, stored under the load that first delivered it.

    A redelivered event keeps its original timestamp, so a batch is compared only against the days
    it contains, regardless of the size of the history or how late the event arrives.

    Args:
        columns: Names and types of the columns to store in addition to the fingerprint and day.
    """

    def __init__(self, store: Store, name: str, **columns: str):
        columns = {"fingerprint": "binary", **columns, "epoch_day": "bigint"}
        super().__init__(store, Table(name, columns))

    def admit(
        self, load_no: int, days: Collection[int], entries: DataFrame
    ) -> DataFrame:
        """Deduplicate ``entries``, then append and return those not seen in earlier loads."""
        distinct_entries = self.table.conform(entries).distinct()
        self.append(load_no, days, self.unseen_before(load_no, days, distinct_entries))
        return self.read_load(load_no)

    def unseen_before(
        self, load_no: int, days: Collection[int], entries: DataFrame
    ) -> DataFrame:
        """Return the ``entries`` not seen in earlier loads, keeping duplicates within the batch."""
        seen_df = self.read(days).filter(col("load_no") < load_no).select("fingerprint")
        return lookup(entries, seen_df, ["fingerprint"], "left_anti")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Sort each file by day for page skipping; the data is too large to repartition by day."""
        return df.sortWithinPartitions("epoch_day").write


def to_ledger_entries(events: DataFrame) -> DataFrame:
    """Add ``fingerprint`` and ``epoch_day`` to events. Null timestamps map to day 0."""
    day = epoch_day(coalesce("ts", lit(0)))
    return events.withColumns({"fingerprint": fingerprint(), "epoch_day": day})
