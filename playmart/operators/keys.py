"""Surrogate key generation and validation of declared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from playmart.operators.ranking import count_by


def with_surrogate_key(df: DataFrame, key_col: str, first_id: int = 0) -> DataFrame:
    """Prepend a column of unique ids greater than or equal to ``first_id``.

    Each partition uses its own id range, so the ids have gaps. A retried task may assign different
    ids, so write the result directly, with no intervening shuffle that could mix the output of two
    task attempts.
    """
    return df.select((monotonically_increasing_id() + first_id).alias(key_col), "*")


def next_surrogate_key(existing_df: DataFrame, key_col: str) -> int:
    """Return the maximum existing id plus one, or 0 for an empty table."""
    return existing_df.agg(coalesce(F.max(key_col) + 1, lit(0))).first()[0]


def find_invalid_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return null or duplicate keys as a string ``key_value`` with its ``row_count``."""
    return (
        count_by(df, [key_col], "row_count")
        .filter(col(key_col).isNull() | (col("row_count") > 1))
        .select(col(key_col).cast("string").alias("key_value"), "row_count")
    )
