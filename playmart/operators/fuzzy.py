"""Fuzzy string matching within an edit distance of one, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from playmart.functions.columns import truncating_div

# More segments give more signatures per string and fewer false positives per signature.
MAX_SEGMENTS = 16


def match_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct string pairs with equal ``on`` columns and 0 or 1 ``edits``.

    An edit inserts, deletes or replaces one code point. It affects a single segment of the right
    string and leaves the prefix and suffix around it unchanged, so both strings share the
    signature that masks this segment. The signature count is bounded regardless of string length.
    """
    left_signatures = _compute_signatures(left, left_col, on, length_changes=[-1, 0, 1])
    right_signatures = _compute_signatures(right, right_col, on, length_changes=[0])
    return (
        left_signatures.join(right_signatures, ["signature", *on])
        .select(
            *on, left_col, right_col, levenshtein(left_col, right_col, 1).alias("edits")
        )
        .filter(col("edits") >= 0)
        .distinct()
    )


def _compute_signatures(
    df: DataFrame, column: str, on: Sequence[str], length_changes: list[int]
) -> DataFrame:
    """Hash the prefix and suffix around each segment of each string.

    Segment boundaries are those of a right string whose length differs by each ``length_changes``
    value.
    """
    length = F.length(column) + col("change")
    segment = col("segment")
    segments = least(greatest(length, lit(1)), lit(MAX_SEGMENTS))
    start, end = (
        truncating_div(length * n, segments).cast("int") for n in (segment, segment + 1)
    )
    signature = xxhash64(
        length, segment, F.left(column, start), F.right(column, length - end)
    )
    return (
        df.select(*on, column)
        .distinct()
        .withColumn("change", explode(lit(length_changes)))
        .withColumn("segment", explode(sequence(lit(0), segments - 1)))
        .select(*on, column, signature.alias("signature"))
    )
