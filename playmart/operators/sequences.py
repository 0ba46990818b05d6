"""Window functions over sequences that may be too long for one task.

A standard window sorts all rows of a key in one task, and a shared account or very long session
can make up a large part of the log. To handle this skew, each sequence is split into consecutive
slices, such as hours. Each slice is aggregated to one summary row, the summaries supply the values
carried across slice boundaries, and the slices are then processed independently. The result equals
that of the standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from playmart.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    truncating_div,
)
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by
from playmart.session import materialize


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function of ``value`` that can be computed slice by slice."""

    value: ColumnOrName | int

    @abstractmethod
    def summarize(self, name: str, sort_key: Column) -> Column:
        """Aggregate a slice to a single summary value."""

    @abstractmethod
    def over(self, name: str, window: WindowSpec) -> Column:
        """Apply the window function to the column ``name``."""

    def from_other_slices(self, name: str, window: WindowSpec) -> Column:
        """Return the value carried in from other slices, given a window over the summaries."""
        return self.over(name, window)


class Previous(WindowMeasure):
    """The nearest non-null value before the current row."""

    def summarize(self, name: str, sort_key: Column) -> Column:
        return max_by(name, when(col(name).isNotNull(), sort_key))

    def over(self, name: str, window: WindowSpec) -> Column:
        return last(name, True).over(window.rowsBetween(Window.unboundedPreceding, -1))


class Next(WindowMeasure):
    """The nearest non-null value after the current row."""

    def summarize(self, name: str, sort_key: Column) -> Column:
        return min_by(name, when(col(name).isNotNull(), sort_key))

    def over(self, name: str, window: WindowSpec) -> Column:
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


class RunningSum(WindowMeasure):
    """The cumulative sum, including the current row. ``RunningSum(1)`` gives the row number."""

    def summarize(self, name: str, sort_key: Column) -> Column:
        return F.sum(name)

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def from_other_slices(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_id: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``slice_id`` must be non-decreasing in that order. A task holds the rows of one key and slice,
    or one summary per slice of a key. ``df`` is evaluated twice and must be deterministic.
    """
    df = df.withColumns(
        {
            "_slice": slice_id,
            **{name: as_column(m.value) for name, m in measures.items()},
        }
    )
    summaries = df.groupBy(*keys, "_slice").agg(
        *(
            m.summarize(name, struct(*order_by)).alias(name)
            for name, m in measures.items()
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    # Carry in values from other slices as an extra boundary row at each end of the slice.
    boundary_rows = (
        summaries.withColumns(
            {n: m.from_other_slices(n, key_window) for n, m in measures.items()}
        )
        .dropna(how="all", subset=list(measures))
        .withColumn("_side", explode(lit([-1, 1])))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_side", *order_by)
    return (
        df.withColumn("_side", lit(0))
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns({name: m.over(name, slice_window) for name, m in measures.items()})
        .filter(col("_side") == 0)
        .drop("_slice", "_side")
    )


def with_lead_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_id: Column,
    value: ColumnOrName,
    lead_cols: Sequence[str],
) -> DataFrame:
    """Add ``lead_cols`` holding the ``lead`` of ``value`` at offsets 1, 2, ... within each key.

    The full data is shuffled once. Most rows are resolved within their own slice; only the few
    boundary rows at each end of a slice are regrouped by key.
    """

    def build_leads(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead("_value", n).over(window) for n, name in enumerate(lead_cols, 1)
        }

    df = df.withColumns({"_slice": slice_id, "_value": as_column(value)})
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_head = lag(lit(1), len(lead_cols)).over(slice_window).isNull()
    is_tail = lead(lit(1), len(lead_cols)).over(slice_window).isNull()
    slice_leads = df.withColumns(
        {**build_leads(slice_window), "_early": is_head, "_late": is_tail}
    )
    boundary_rows = slice_leads.filter("_early OR _late").withColumns(
        build_leads(key_window)
    )
    result = slice_leads.filter("NOT _late").union(boundary_rows.filter("_late"))
    return result.drop("_slice", "_value", "_early", "_late")


def global_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Apply :func:`sliced_window` over range partitions, for orderings without natural slices."""
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    sliced = sliced_window(
        materialize(ranged), keys, order_by, col("_range"), **measures
    )
    return sliced.drop("_range")


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, slice_width: int
) -> DataFrame:
    """Compute the count (``size``) and exact ``median`` of the non-null integers for each key.

    Spark's built-in median holds all distinct values of a key in one task's memory. This uses a
    cumulative sum over their histogram instead, in slices of ``slice_width`` consecutive integers.
    """
    histogram = materialize(
        count_by(df.dropna(subset=[column]), [*keys, column], "_rows")
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_rows").alias("size"))
    cumulative = sliced_window(
        histogram,
        keys,
        [column],
        floor_div(column, slice_width),
        _reached=RunningSum("_rows"),
    )
    lower = truncating_div(col("size") + 1, 2)
    upper = truncating_div("size", 2) + 1
    return (
        lookup(cumulative, group_sizes, keys, nulls_match=True)
        .filter((col("_reached") >= lower) & (col("_reached") - col("_rows") < upper))
        .groupBy(*keys, "size")
        .agg(avg(column).alias("median"))
    )


def fill_gaps(counts: DataFrame, index: str) -> DataFrame:
    """Add a row of zeros for each integer missing between the minimum and maximum ``index``."""
    counts = materialize(counts)
    min_index, max_index = counts.agg(F.min(index), F.max(index)).first()
    bounds = (0, 0) if min_index is None else (min_index, max_index + 1)
    return (
        counts.sparkSession.range(*bounds)
        .toDF(index)
        .join(counts, index, "left")
        .fillna(0)
    )
