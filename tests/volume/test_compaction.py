from __future__ import annotations

from playmart.schemas import Table
from playmart.sources.store import AppendTable
from tests.test_plans import plan_of
from tests.volume.spies import spy_on


def test_compaction_merges_files_without_shuffle(spark, store, monkeypatch):
    table = AppendTable(store, Table("numbers", {"id": "bigint"}))
    for load_no in range(2):
        table.append(load_no, spark.range(6, numPartitions=3))
    rows_before = sorted(table.read().collect())
    plans = spy_on(monkeypatch, table, "_writer", plan_of)
    table.compact()
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert (
        len(table.read().inputFiles()) == 1
        and sorted(table.read().collect()) == rows_before
    )
