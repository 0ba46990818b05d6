from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from playmart.operators.constraints import enforce, width_rules
from playmart.schemas import (
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    quarantine_of,
)
from playmart.session import checkpoint_root, scratch_folder, create_local_df
from playmart.sources import files
from playmart.sources.journal import Journal
from playmart.sources.store import AppendTable, DailyTable, SnapshotTable, Store
from playmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import (
    make_catalogue_df,
    make_event,
    make_events_df,
    make_songplay_df,
    song,
)
from tests.stops import Stop, stopping_at

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
DAILY_TABLE = Table("dated", {"value": "string", "epoch_day": "bigint"})
MONDAY, TUESDAY, WEDNESDAY = -3, -2, -1


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same location under a new database name to simulate a fresh session catalog."""
    return Warehouse(warehouse.spark, f"{warehouse.database}_again", warehouse.location)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_tables_can_be_queried_by_name_and_dropped_with_their_files(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(3))
    assert (
        spark.sql(f"SELECT sum(id) FROM {warehouse.database}.numbers").first()[0] == 3
    )
    warehouse.drop(NUMBERS_TABLE)
    warehouse.drop(NUMBERS_TABLE)
    assert not files.exists(spark, warehouse.folder_of(NUMBERS_TABLE))


def test_new_catalog_can_read_append_to_and_reset_existing_tables(spark, tmp_path):
    original = Warehouse(spark, "found_again", str(tmp_path / "it's 100% here"))
    original.append(NUMBERS_TABLE, spark.range(2))
    reopened = reopen_warehouse(original)
    reopened.append(NUMBERS_TABLE, spark.range(2, 3))
    assert ids(reopened.read(NUMBERS_TABLE)) == [0, 1, 2]
    reopened.reset([NUMBERS_TABLE])
    assert ids(reopened.read(NUMBERS_TABLE)) == []


def test_database_rejects_location_or_bucketing_change(spark, warehouse, tmp_path):
    warehouse.create(NUMBERS_TABLE)
    with pytest.raises(ValueError, match="already lies at"):
        Warehouse(spark, warehouse.database, str(tmp_path))
    with pytest.raises(ValueError, match="without buckets"):
        Warehouse(spark, warehouse.database, buckets=4)
    bucketed = Warehouse.scratch(spark, buckets=4)
    assert reopen_warehouse(bucketed).buckets == 4
    with pytest.raises(ValueError, match="4 buckets"):
        Warehouse(spark, bucketed.database, buckets=5)


def test_failed_append_writes_no_rows(spark, warehouse):
    warehouse.append(STAGING_EVENTS, make_events_df(spark, make_event()))
    batch_df = make_events_df(
        spark, make_event(), make_event(), make_event(artist="é" * 513)
    ).repartition(3)
    with pytest.raises(PySparkException, match="width.*artist"):
        warehouse.append(STAGING_EVENTS, enforce(batch_df, width_rules(STAGING_EVENTS)))
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_staging_tables_are_co_bucketed_and_sorted(spark, tmp_path):
    warehouse = Warehouse(spark, "laid_out", str(tmp_path), buckets=4)
    events = [
        make_event(song=f"title {n % 9}", page=f"page {n * 7 % 5}") for n in range(90)
    ]
    warehouse.append(STAGING_EVENTS, make_events_df(spark, *events))
    warehouse.append(
        STAGING_SONGS,
        make_catalogue_df(spark, *(song(title=e["song"]) for e in events)),
    )

    buckets = defaultdict(set)
    for table in (STAGING_EVENTS, STAGING_SONGS):
        for path in Path(tmp_path, table.name).rglob("*.parquet"):
            columns = pq.read_table(path).to_pydict()
            assert columns.get("page", []) == sorted(columns.get("page", []))
            for title in columns[table.placed_by]:
                buckets[title].add(re.search(r"_(\d+)\.", path.name)[1])
    assert len(buckets) == 9 and all(
        len(bucket_ids) == 1 for bucket_ids in buckets.values()
    )


def test_events_with_null_bucket_key_are_stored_separately(spark):
    warehouse = Warehouse.scratch(spark, buckets=4)
    events_df = make_events_df(
        spark, *(make_event(song=None if n % 2 else str(n), ts=n) for n in range(40))
    )
    warehouse.append(STAGING_EVENTS, events_df)
    for path in Path(warehouse.folder_of(STAGING_EVENTS).removeprefix("file:")).rglob(
        "*.parquet"
    ):
        songs = pq.read_table(path)["song"]
        assert songs.null_count in (0, len(songs))
    for instance in (warehouse, reopen_warehouse(warehouse)):
        instance.rewrite(STAGING_EVENTS, instance.read(STAGING_EVENTS))
        assert_same_rows(instance.read(STAGING_EVENTS).collect(), events_df.collect())
        assert spark.table(instance.name_of(STAGING_EVENTS)).count() == 40
        assert instance.read_by_bucket(STAGING_EVENTS).count() == 20


def test_persisted_width_constraints_apply_to_all_writers_until_table_is_dropped(
    spark, warehouse
):
    table_without_widths = replace(STAGING_SONGS, widths={})
    batch_df = make_catalogue_df(
        spark, song(title="é" * 512), song(title="é" * 512 + " ")
    )
    warehouse.create(STAGING_SONGS, enforce_widths=True)
    warehouse.rewrite(STAGING_SONGS, make_catalogue_df(spark))
    reopened = reopen_warehouse(warehouse)
    with pytest.raises(PySparkException, match="width.*title"):
        reopened.append(table_without_widths, batch_df.repartition(2), strict=True)
    assert reopened.read(table_without_widths).isEmpty()
    reopened.append(table_without_widths, batch_df)
    assert reopened.read(table_without_widths).select("title").collect() == [
        ("é" * 512,)
    ]
    assert reopened.read(quarantine_of(table_without_widths)).first()[1:3] == (
        "width",
        "title",
    )
    reopened.reset([table_without_widths])
    reopened.append(STAGING_SONGS, batch_df)
    assert reopened.read(STAGING_SONGS).count() == 2


def test_append_fails_on_null_in_required_column(spark, warehouse):
    play = {"start_time": 1, "user_id": "1", "song_id": "SO1", "artist_id": "AR1"}
    with pytest.raises(PySparkException, match="required.*user_id"):
        warehouse.append(
            SONGPLAY, make_songplay_df(spark, [play, play | {"user_id": None}])
        )
    assert warehouse.read(SONGPLAY).isEmpty()


def test_compaction_skips_large_files(spark, store):
    table = AppendTable(store, NUMBERS_TABLE)
    for load_no, count in enumerate([1, 2, 20_000, 3, 0]):
        table.append(load_no, spark.range(count, numPartitions=1))
    rows_before = table.read().collect()
    large_load = table.loads()[2]
    table.compact(file_bytes=20_000)
    assert [load.number for load in table.loads()] == [
        1,
        2,
        4,
    ] and large_load in table.loads()
    assert sorted(table.read().collect()) == sorted(rows_before)
    assert table.read_load(0).collect() == [(0, 0)]


def test_rewrite_fails_on_concurrent_append(spark, store, monkeypatch):
    table = AppendTable(store, NUMBERS_TABLE)
    concurrent_table = AppendTable(store, NUMBERS_TABLE)
    table.append(1, spark.range(2))

    def append_then_get_writer(df):
        concurrent_table.append(2, spark.range(2, 3))
        return df.write

    monkeypatch.setattr(table, "_writer", append_then_get_writer)
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(table.read().filter("id > 0"))
    assert ids(table.read()) == [0, 1, 2]


def test_journal_finds_latest_entry_across_subfolders(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number, revision in [(999, 0), (999, 1), (1000, 0), (1000, 1), (20_000, 0)]:
        journal.write(number, {"seen": revision}, revision)
        assert journal.last() == (number, revision, {"seen": revision})


def test_load_number_is_stable_per_step_and_new_numbers_exceed_existing_loads(
    spark, store
):
    assert [store.load_number(step) for step in ("a/b", "c", "a/b")] == [0, 1, 0]
    AppendTable(store, NUMBERS_TABLE).append(7, spark.range(1))
    assert store.load_number("d") == 8


def test_skewed_bucket_is_written_by_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    table = Table("hot", {"key": "int", "id": "bigint"}, placed_by="key")
    warehouse = Warehouse.scratch(spark, buckets=2)
    warehouse.append(
        table, spark.range(0, 80_000, numPartitions=4).withColumn("key", lit(1))
    )
    assert len(warehouse.read(table).inputFiles()) == 4


@pytest.mark.parametrize("new_catalog", [False, True])
@pytest.mark.parametrize(
    "owner, step, expected",
    [(files, "write_text", [0, 1, 2]), (Warehouse, "drop", [1, 2])],
)
def test_interrupted_rewrite_recovers_to_old_or_new_rows(
    spark, warehouse, owner, step, expected, new_catalog
):
    warehouse.append(NUMBERS_TABLE, spark.range(3))
    with stopping_at(owner, step), pytest.raises(Stop):
        warehouse.rewrite(NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).filter("id > 0"))
    warehouse = reopen_warehouse(warehouse) if new_catalog else warehouse
    warehouse.finish_rewrite(NUMBERS_TABLE)
    assert ids(warehouse.read(NUMBERS_TABLE)) == expected
    warehouse.rewrite(NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).filter("id > 1"))
    assert ids(warehouse.read(NUMBERS_TABLE)) == [2]


def test_read_and_append_fail_after_unfinished_rewrite(spark, warehouse):
    with stopping_at(Warehouse, "drop"), pytest.raises(Stop):
        warehouse.rewrite(NUMBERS_TABLE, spark.range(3))
    with pytest.raises(RuntimeError, match="unfinished"):
        warehouse.read(NUMBERS_TABLE)
    with pytest.raises(RuntimeError, match="unfinished"):
        warehouse.append(NUMBERS_TABLE, spark.range(1))


def test_temporary_folder_is_removed_after_use(spark):
    with files.temporary_folder(spark) as temp_dir:
        spark.range(1).write.parquet(temp_dir)
    assert not files.exists(spark, temp_dir)


def test_append_is_idempotent_and_rejects_out_of_order_loads(spark, store):
    table = AppendTable(store, NUMBERS_TABLE)
    assert ids(table.read()) == []
    for load_no in (2, 10, 2, 10):
        table.append(load_no, spark.range(load_no, load_no + 1))
    assert sorted(table.read().collect()) == [(2, 2), (10, 10)]
    with pytest.raises(ValueError, match="past load 3"):
        table.append(3, spark.range(1))


def test_uncommitted_load_is_invisible_and_listed_as_obsolete(spark, store):
    table = SnapshotTable(store, NUMBERS_TABLE)
    table.replace(1, spark.range(1))
    with stopping_at(files, "write_text"), pytest.raises(Stop):
        table.replace(2, spark.range(5))
    assert ids(table.read()) == [0]
    table.replace(2, spark.range(2))
    assert ids(table.read()) == [0, 1]
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 2 and not any(
        table.loads()[0].attempt in path for path in obsolete
    )


def test_run_cleans_up_only_its_own_superseded_snapshots(spark, tmp_path):
    SnapshotTable(Store(spark, str(tmp_path)), NUMBERS_TABLE).replace(0, spark.range(1))
    store = Store(spark, str(tmp_path), grace_loads=1)
    for load_no in range(1, 5):
        SnapshotTable(store, NUMBERS_TABLE).replace(load_no, spark.range(load_no))
    remaining_loads = sorted(
        path.parent.name for path in tmp_path.glob("numbers/*/attempt=*")
    )
    assert remaining_loads == ["load_no=0", "load_no=3", "load_no=4"]


@pytest.mark.parametrize("folder_per_day", [False, True])
def test_replace_overwrites_only_specified_days(spark, store, folder_per_day):
    table = DailyTable(store, DAILY_TABLE, folder_per_day)
    days = [MONDAY, TUESDAY, WEDNESDAY]
    table.replace(
        1, days, create_local_df(spark, [("old", day) for day in days], DAILY_TABLE.ddl)
    )
    table.replace(
        2,
        [TUESDAY, WEDNESDAY],
        create_local_df(spark, [("new", TUESDAY)], DAILY_TABLE.ddl),
    )
    assert sorted(table.read().collect()) == [("new", TUESDAY, 2), ("old", MONDAY, 1)]
    assert table.read([WEDNESDAY]).collect() == []
    assert all("load_no=2" in path for path in table.read([TUESDAY]).inputFiles())


def test_read_prunes_loads_without_requested_days(spark, store):
    table = DailyTable(store, DAILY_TABLE)
    for load_no, days in enumerate([[MONDAY], [MONDAY, TUESDAY], [TUESDAY]]):
        table.append(
            load_no,
            days,
            create_local_df(spark, [("x", day) for day in days], DAILY_TABLE.ddl),
        )
    assert sorted(table.read([TUESDAY]).collect()) == [
        ("x", TUESDAY, 1),
        ("x", TUESDAY, 2),
    ]
    assert not any("load_no=0" in path for path in table.read([TUESDAY]).inputFiles())
