"""Audits of a built warehouse: referential integrity, quarantined records and bucket skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit

from playmart.functions.columns import sum_where
from playmart.operators.aggregates import value_counts
from playmart.operators.joins import union_labelled
from playmart.operators.ranking import count_by, top_k
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    quarantine_of,
)
from playmart.session import materialize, materialize_with_metrics
from playmart.sources.warehouse import Warehouse

DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)


def foreign_key_audit(warehouse: Warehouse) -> DataFrame:
    """Check referential integrity between the fact table and each dimension.

    Of the ``fact_rows``, ``orphan_rows`` have no match and ``repeated_rows`` have several; an
    inner join would return ``joined_rows``. Only per-key counts are joined, not the full tables.
    """
    key_counts = materialize(
        value_counts(warehouse.read(SONGPLAY), [], [d.key for d in DIMENSIONS])
    )
    match_count = coalesce("partners", lit(0))
    audits = {
        table.name: key_counts.filter(col("counted") == table.key)
        .join(
            count_by(warehouse.read(table), [table.key], "partners"), table.key, "left"
        )
        .agg(
            sum_where(match_count >= 0, "n").alias("fact_rows"),
            sum_where(match_count == 0, "n").alias("orphan_rows"),
            sum_where(match_count > 1, "n").alias("repeated_rows"),
            sum_where(match_count > 0, col("n") * match_count).alias("joined_rows"),
        )
        for table in DIMENSIONS
    }
    return union_labelled("dimension", audits)


def quarantine_summary(warehouse: Warehouse) -> DataFrame:
    """Count each table's quarantined ``records`` by ``reason`` and ``column_name``."""
    quarantined = {
        table.name: warehouse.read(quarantine_of(table)) for table in WAREHOUSE_TABLES
    }
    group_keys = ["table_name", "reason", "column_name"]
    return count_by(union_labelled("table_name", quarantined), group_keys, "records")


def find_hot_keys(df: DataFrame, key: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent values of a bucketing column and their ``share`` of all rows.

    The largest bucket holds at least the top key's share regardless of the bucket count, so
    bucketing only balances the load up to about 1 / share buckets.
    """
    key_counts, metrics = materialize_with_metrics(
        count_by(df, [col(key).alias("key_value")], "row_count"), all=F.sum("row_count")
    )
    hot_keys = top_k(key_counts, [desc("row_count"), asc_nulls_last("key_value")], k)
    share = col("row_count") / lit(metrics["all"])
    return hot_keys.select("position", "key_value", "row_count", share.alias("share"))
