"""General-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def present(*names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def sum_where(condition: Column, value: ColumnOrName | int) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for use in ``withColumn`` so that it blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, regardless of
    their cost. It does not do so for the output of a generator.
    """
    return explode(array(value))


def truncating_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return call_function("div", as_column(value), lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. ``divisor`` must be positive."""
    return truncating_div(value, divisor) - (as_column(value) % divisor < 0).cast("int")


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))
