from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.llm.sharding import assign_shards, write_shards
from tests.llm.samples import collect_sorted_by_id, table

DDL = "doc_id long, source string, slot string"


def assert_contiguous_and_balanced(rows, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.fixture(scope="module")
def mixture(spark):
    sources = ["hot"] * 900 + ["mid"] * 333 + [None] * 70 + ["rare"] * 14
    return table(spark, [(n, source, "old") for n, source in enumerate(sources)], DDL)


def test_shards_and_shard_prefixes_preserve_source_distribution(mixture):
    rows = assign_shards(mixture, 7).collect()
    assert_contiguous_and_balanced(rows, 7)
    totals = Counter(row.source for row in rows)
    for shard in range(7):
        for limit in (40, len(rows)):
            counts = Counter(
                row.source for row in rows if row.shard == shard and row.slot < limit
            )
            for source, total in totals.items():
                assert abs(counts[source] - total * counts.total() / len(rows)) < 2.5


def test_assignment_depends_on_seed_not_partitioning(mixture):
    assignments = collect_sorted_by_id(assign_shards(mixture, 7))
    assert collect_sorted_by_id(assign_shards(mixture.coalesce(1), 7)) == assignments
    assert collect_sorted_by_id(assign_shards(mixture, 7, seed=1)) != assignments


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, "large" if n % 2 else f"own {n}", None) for n in range(2000)]
    sharded_df = assign_shards(table(spark, rows, DDL), 4).filter("source = 'large'")
    assert all(
        200 < count < 300 for _, count in sharded_df.groupBy("shard").count().collect()
    )


@pytest.mark.parametrize("count", [0, 1, 5, 40])
def test_handles_small_inputs_null_ids_and_duplicate_rows(spark, count):
    rows = [(None if n % 2 else 1, None, "old") for n in range(count)]
    actual = assign_shards(table(spark, rows, DDL), 16).collect()
    assert len(actual) == count
    assert_contiguous_and_balanced(actual, 16)


def test_shard_files_are_written_in_slot_order(mixture, tmp_path):
    write_shards(assign_shards(mixture, 2), str(tmp_path / "out"))
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert slots == list(range(658))


def test_query_reports_sizes_and_checksums(spark, tmp_path):
    rows = [(0, None, "a"), (1, "é", None), (2, "123456789", "a")]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_by_id(queries.stratified_shards(spark, str(tmp_path)))
    assert [row[1:3] for row in actual] == [(1, 0), (3, 0x0E048D3E), (10, 0xCBF43926)]
    assert {(row.law, row.grown_shard) for row in actual} == {("rows", None)}
