"""Detection of missing and duplicate log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    lit,
    row_number,
    when,
)

from playmart.functions.columns import present, truncating_div

# Item numbers per bitmap, capped so that adding 1 cannot overflow a signed 64-bit integer.
_BITS = 62


def session_log_gaps(events: DataFrame) -> DataFrame:
    """Find sessions with missing or duplicate item numbers between 0 and their maximum.

    Item numbers are packed into small bitmaps before the shuffle, so most sessions are
    shuffled as a single row.
    """
    item_index = col("iteminsession")
    block = col("block")
    bitmap = col("seen")
    item_mask = call_function("shiftleft", lit(1).cast("bigint"), item_index % _BITS)
    bitmaps = (
        events.filter(present("sessionid") & (item_index >= 0))
        .groupBy(
            col("sessionid").alias("session_id"),
            truncating_div(item_index, _BITS).alias("block"),
        )
        .agg(
            count("*").alias("n"),
            F.max(item_index).alias("last"),
            bit_or(item_mask).alias("seen"),
        )
    )
    expected_block = (
        row_number().over(Window.partitionBy("session_id").orderBy("block")) - 1
    )
    trailing_ones = bit_count(bitmap.bitwiseAND(bitwise_not(bitmap + 1)))
    gap_start = when(block > expected_block, expected_block * _BITS).when(
        trailing_ones < _BITS, block * _BITS + trailing_ones
    )
    distinct_count = F.sum(bit_count(bitmap))
    missing_count = F.max("last").cast("bigint") + 1 - distinct_count
    return (
        bitmaps.withColumn("gap", gap_start)
        .groupBy("session_id")
        .agg(
            F.sum("n").alias("events"),
            F.max("last").alias("last_item"),
            missing_count.alias("missing_items"),
            when(missing_count > 0, F.min("gap").cast("int")).alias("first_missing"),
            (F.sum("n") - distinct_count).alias("surplus_rows"),
        )
        .filter((col("missing_items") > 0) | (col("surplus_rows") > 0))
    )
