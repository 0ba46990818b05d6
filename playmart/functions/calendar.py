"""UTC calendar arithmetic on epoch milliseconds.

All calculations use integers, dates and TIMESTAMP_NTZ values, so results are independent of the
session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    month,
    pmod,
    trunc,
    try_multiply,
    weekofyear,
    year,
)

from playmart.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    truncating_div,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = date(1970, 1, 1)


def date_to_epoch_day(day: date) -> int:
    """Convert a Python date to days since the epoch."""
    return (day - _EPOCH).days


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return date_to_epoch_day(day) * DAY_MS


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return seconds since the epoch, truncated toward zero."""
    return truncating_div(ts, SECOND_MS)


def epoch_hour(ts: ColumnOrName) -> Column:
    return floor_div(ts, HOUR_MS)


def epoch_day(ts: ColumnOrName) -> Column:
    return floor_div(ts, DAY_MS)


def epoch_week(ts: ColumnOrName) -> Column:
    """Return the Monday-based week index, where week 0 contains the epoch."""
    return floor_div(epoch_day(ts) + _EPOCH.weekday(), 7)


def epoch_day_to_date(day: ColumnOrName) -> Column:
    """Convert an :func:`epoch_day` to a date, or null if out of range."""
    return date_from_unix_date(as_column(day).try_cast("int"))


def epoch_week_to_date(week: ColumnOrName) -> Column:
    """Return the Monday of an :func:`epoch_week`."""
    return epoch_day_to_date(as_column(week) * 7 - _EPOCH.weekday())


def utc_date(ts: ColumnOrName) -> Column:
    return epoch_day_to_date(epoch_day(ts))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(epoch_hour(ts), lit(24)).cast("int")


def utc_timestamp(ts: ColumnOrName) -> Column:
    """Return a UTC TIMESTAMP_NTZ truncated toward zero to seconds, or null if out of range."""
    elapsed = try_multiply(expr("INTERVAL 1 SECOND"), epoch_seconds(ts))
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns for a timestamp truncated toward zero to seconds.

    ``week`` is the ISO week, while ``year`` is the calendar year. ``weekday`` is 0 on Sunday.
    """
    truncated_ts = epoch_seconds(ts) * SECOND_MS
    day = utc_date(truncated_ts)
    return {
        "hour": utc_hour(truncated_ts),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "weekday": dayofweek(day) - 1,
    }
