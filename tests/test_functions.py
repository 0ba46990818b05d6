from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct

from playmart.functions import calendar, text
from playmart.functions.columns import floor_div, floor_to
from playmart.functions.events import fingerprint
from playmart.session import create_local_df
from tests.rows import make_event, make_events_df


def evaluate(spark, dtype: str, values, expression) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_calendar_parts_use_utc_in_any_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        1541289600000: (0, 4, 44, 11, 2018, 0),
        1541375999999: (23, 4, 44, 11, 2018, 0),
        1546214400000: (0, 31, 1, 12, 2018, 1),
        1609459200000: (0, 1, 53, 1, 2021, 5),
        1582934400000: (0, 29, 9, 2, 2020, 6),
        1520735400000: (2, 11, 10, 3, 2018, 0),
        0: (0, 1, 1, 1, 1970, 4),
        -1: (0, 1, 1, 1, 1970, 4),
        -1000: (23, 31, 1, 12, 1969, 3),
    }
    parts = struct(*calendar.calendar_parts("x").values())
    assert evaluate(spark, "bigint", expected, parts) == list(expected.values())


def test_days_weeks_and_months_start_at_utc_midnight(spark):
    timestamps = [-1, 0, 1609718399999, 1609718400000]
    days = [date(1969, 12, 31), date(1970, 1, 1), date(2021, 1, 3), date(2021, 1, 4)]
    mondays = [
        date(1969, 12, 29),
        date(1969, 12, 29),
        date(2020, 12, 28),
        date(2021, 1, 4),
    ]
    week_start = calendar.epoch_week_to_date(calendar.epoch_week("x"))
    assert evaluate(spark, "bigint", timestamps, calendar.utc_date("x")) == days
    assert evaluate(spark, "bigint", timestamps, week_start) == mondays
    assert evaluate(spark, "bigint", timestamps, calendar.utc_month("x")) == [
        day.replace(day=1) for day in days
    ]


def test_timestamp_is_truncated_to_seconds_and_null_when_out_of_range(spark):
    timestamps = [1520735400999, -999, 2**63 - 1, None]
    expected = [datetime(2018, 3, 11, 2, 30), datetime(1970, 1, 1), None, None]
    assert (
        evaluate(spark, "bigint", timestamps, calendar.utc_timestamp("x")) == expected
    )


def test_integer_division_is_exact_beyond_double_precision(spark):
    values = [-7, -6, 0, 7, 2**63 - 1, -(2**63) + 5]
    assert evaluate(spark, "bigint", values, floor_div("x", 3)) == [
        v // 3 for v in values
    ]
    assert evaluate(spark, "bigint", values, floor_to("x", 3)) == [
        v // 3 * 3 for v in values
    ]


def test_parse_year_accepts_only_32_bit_integers(spark):
    valid = {
        "1999": 1999,
        " 1999 ": 1999,
        "02011": 2011,
        "+7": 7,
        "0": 0,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        " ",
        "1999.0",
        "19 99",
        "1e3",
        "1999\n",
        "\t1999",
        "2147483648",
        "unknown",
    ]
    assert evaluate(spark, "string", valid, text.parse_year("x")) == list(
        valid.values()
    )
    assert evaluate(spark, "string", invalid, text.parse_year("x")) == [None] * len(
        invalid
    )


def test_extract_platform_returns_first_entry_in_parentheses(spark):
    expected = {
        "A/1 (Os; phone)": "Os",
        "A ( os ) (b)": " os ",
        "A (cut": "cut",
        "(": "",
    }
    expected |= {"A": None, "": None, None: None}
    assert evaluate(spark, "string", expected, text.extract_platform("x")) == list(
        expected.values()
    )


def test_fingerprint_is_consistent_with_row_equality(spark):
    distinct_events = [
        make_event(),
        make_event(auth=""),
        make_event(auth="null"),
        make_event(method=""),
        make_event(length=0.0),
    ]
    events_df = make_events_df(
        spark, *distinct_events, make_event(), make_event(length=-0.0)
    )
    assert events_df.select(fingerprint()).distinct().count() == len(distinct_events)
