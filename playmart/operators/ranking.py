"""Grouped counts and top-k selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number

from playmart.functions.columns import ColumnOrName


def count_by(df: DataFrame, keys: Sequence[ColumnOrName], count_col: str) -> DataFrame:
    """Count the rows per key into ``count_col``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits at most ``k`` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in
    each task before the shuffle, so a large group is never shuffled to one task in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, keeping all columns."""
    return top_k_per_group(df, keys, order_by, 1).drop("position")


def most_frequent(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the most frequent ``values`` tuple per key. Ties go to the smallest, nulls last."""
    order_by = [desc("_rows"), *map(asc_nulls_last, values)]
    return first_per_group(
        count_by(df, [*keys, *values], "_rows"), keys, order_by
    ).drop("_rows")
