"""Shuffle rows into shards stratified by source.

The rows of each source are ranked in a seeded random order. Sorting all rows by their rank as a
fraction of their source's size interleaves the sources evenly, so any contiguous range, such as a
shard or a batch within it, preserves the source proportions. Both rankings use range partitioning,
which spreads a large source over many tasks. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64

from playmart.functions.columns import truncating_div
from playmart.llm.execution import temp_column_name, workspace
from playmart.llm.ordering import with_row_index
from playmart.operators.joins import lookup
from playmart.session import materialize


def assign_shards(
    df: DataFrame,
    shards: int,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The result depends on ``seed`` and the values of
    ``source`` and ``key``, not on partitioning. Null is treated as its own source. Rows with a
    null or duplicate key each get a slot, with ties broken arbitrarily. Existing ``shard`` and
    ``slot`` columns are overwritten; all other columns are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hash_col, rank_col, min_rank_col, size_col, fraction_col, index_col = (
        temp_column_name() for _ in range(6)
    )
    with workspace(df.sparkSession) as persist:
        hashed = df.withColumn(hash_col, xxhash64(lit(seed), key))
        ranked = with_row_index(hashed, [source, hash_col, key], rank_col, persist)
        source_stats = ranked.groupBy(source).agg(
            F.min(rank_col).alias(min_rank_col), count("*").alias(size_col)
        )
        # Jitter each source, or all the very small ones would end up in the middle shard.
        jitter = shiftrightunsigned(xxhash64(lit(seed), source), 11) / 2**53
        normalized = lookup(
            ranked, source_stats, [source], nulls_match=True
        ).withColumn(
            fraction_col, (col(rank_col) - col(min_rank_col) + jitter) / col(size_col)
        )
        interleaved = with_row_index(
            normalized.drop(hash_col, min_rank_col, size_col),
            [fraction_col, rank_col],
            index_col,
            lambda sorted_df: materialize(sorted_df, as_table=True),
        )
    total_rows = max(interleaved.count(), 1)
    shard = truncating_div(col(index_col) * shards, total_rows)
    shard_start = truncating_div(shard * total_rows + (shards - 1), shards)
    sharded_df = interleaved.withColumns(
        {"shard": shard.cast("int"), "slot": col(index_col) - shard_start}
    )
    return sharded_df.drop(rank_col, fraction_col, index_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
