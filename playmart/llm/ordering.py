"""Global row indexing without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from playmart.functions.columns import ColumnOrName
from playmart.llm.execution import PersistFn, temp_column_name

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], index_col: str, persist: PersistFn
) -> DataFrame:
    """Add a consecutive, zero-based row index ``index_col``, ordered by ``order_by``.

    Rows are range-partitioned, sorted and persisted, then offset by the row count of all preceding
    partitions. The offsets are broadcast, since there is only one per shuffle partition. A skewed
    leading key spreads across partitions as long as the later keys differ. Range partitioning
    scans ``df`` twice to find the boundaries, so persist an expensive input first.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = persist(sorted_df.withColumn(index_col, monotonically_increasing_id()))
    part_col = temp_column_name()
    offset_col = temp_column_name()
    indexed = indexed.withColumn(part_col, shiftright(index_col, _ROW_BITS))
    preceding_count = F.sum("count").over(Window.orderBy(part_col)) - col("count")
    offsets = (
        indexed.groupBy(part_col)
        .count()
        .select(part_col, preceding_count.alias(offset_col))
    )
    row_index = col(offset_col) + col(index_col) % (1 << _ROW_BITS)
    return (
        indexed.join(broadcast(offsets), part_col)
        .withColumn(index_col, row_index)
        .drop(part_col, offset_col)
    )
