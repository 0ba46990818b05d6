"""Aggregations that are inefficient or run in a single task with plain ``groupBy`` or windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Add each group's sum of ``value_col`` to its rows, without moving the group to one task."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(alias))
    return lookup(df, totals, keys, nulls_match=True)


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the values of each of ``columns`` independently per key, in a single shuffle.

    Each output row has a column name in ``counted``, one value of that column, nulls in the other
    columns, and the row count ``n``. Applying ``count(column)`` to the result therefore gives that
    column's exact distinct count.
    """
    exploded_df = df.withColumn("counted", explode(lit(list(columns)))).withColumns(
        {name: when(col("counted") == name, col(name)) for name in columns}
    )
    return count_by(exploded_df, [*keys, "counted", *columns], "n")
