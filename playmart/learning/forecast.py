"""Forecast a week of daily plays for each listener location.

A forecast is the location's level times a day-of-week seasonal factor. The level is an
exponentially weighted average of the location's history. Weekly seasonality is pooled across
locations, because most have too little data to estimate their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from playmart.functions.calendar import epoch_day_to_date, date_to_epoch_day, epoch_day
from playmart.functions.columns import present
from playmart.functions.events import is_play
from playmart.operators.ranking import count_by
from playmart.session import materialize

DAYS_PER_WEEK = 7
HALF_LIVES_DAYS = (7, 14, 28, 56)
BACKTEST_WEEKS = 3


def forecast_location_plays(events: DataFrame, cutoff: date) -> DataFrame:
    """Return seven daily ``forecast`` values from the cutoff for each location seen before it.

    ``actual`` and ``week_before`` are the observed plays on that day and a week earlier, for
    comparing the forecast with a seasonal naive baseline.
    """
    cutoff_day = date_to_epoch_day(cutoff)
    plays = events.filter(is_play() & present("ts", "location"))
    daily = materialize(
        count_by(plays, ["location", epoch_day("ts").alias("day")], "plays")
    )
    history = daily.filter(col("day") < cutoff_day)
    totals = dict(history.groupBy("day").agg(F.sum("plays")).collect())
    forecasts = _forecast(
        history, totals, [cutoff_day], [_select_half_life(history, totals, cutoff_day)]
    )
    return (
        _with_lagged_plays(
            _with_lagged_plays(forecasts, daily, "actual"),
            daily,
            "week_before",
            DAYS_PER_WEEK,
        )
        .withColumn("day", epoch_day_to_date("day"))
        .select("location", "day", "forecast", "actual", "week_before")
    )


def _select_half_life(
    history: DataFrame, totals: dict[int, int], cutoff_day: int
) -> int:
    """Return the half-life with the lowest squared error over the backtest weeks."""
    origins = [
        cutoff_day - DAYS_PER_WEEK * weeks for weeks in range(1, BACKTEST_WEEKS + 1)
    ]
    backtests = _with_lagged_plays(
        _forecast(history, totals, origins, HALF_LIVES_DAYS), history, "actual"
    )
    squared_error = F.sum(F.pow(col("forecast") - col("actual"), 2))
    errors = dict(backtests.groupBy("half_life").agg(squared_error).collect())
    return min(HALF_LIVES_DAYS, key=lambda half_life: errors.get(half_life, 0.0))


def _forecast(
    daily: DataFrame,
    totals: dict[int, int],
    origins: Sequence[int],
    half_lives: Sequence[int],
) -> DataFrame:
    """Forecast one week for each origin and half-life, using only data before that origin."""
    param_grid = [
        _forecast_params(totals, origin, half_life)
        for origin in origins
        for half_life in half_lives
    ]
    age = col("origin") - col("day")
    return (
        daily.select("*", inline(array(*param_grid)))
        .filter(age > 0)
        .groupBy("location", "origin", "half_life", "weights")
        .agg(
            F.sum(col("plays") * F.pow(0.5, age / col("half_life"))).alias(
                "faded_plays"
            )
        )
        .select("*", posexplode("weights").alias("ahead", "weight"))
        .select(
            "location",
            "half_life",
            (col("origin") + col("ahead")).alias("day"),
            (col("faded_plays") * col("weight")).alias("forecast"),
        )
    )


def _forecast_params(totals: dict[int, int], origin: int, half_life: int) -> Column:
    """Build a struct with the seven ``weights`` that scale decayed plays to daily forecasts."""
    days = range(min(totals, default=origin), origin)
    weekday_totals = [0] * DAYS_PER_WEEK
    for day, plays in totals.items():
        if day < origin:
            weekday_totals[day % DAYS_PER_WEEK] += plays
    seasonality, decayed_total = [
        sum(weekday_totals) / max(len(days), 1)
    ] * DAYS_PER_WEEK, 0.0
    weekly_decay = 0.5 ** (DAYS_PER_WEEK / half_life)
    for day in days[-DAYS_PER_WEEK:]:
        weeks = (day - days[0]) // DAYS_PER_WEEK + 1
        seasonality[day % DAYS_PER_WEEK] = weekday_totals[day % DAYS_PER_WEEK] / weeks
        decay_sum = (
            0.5 ** ((origin - day) / half_life)
            * (1 - weekly_decay**weeks)
            / (1 - weekly_decay)
        )
        decayed_total += seasonality[day % DAYS_PER_WEEK] * decay_sum
    weights = [
        (
            seasonality[(origin + offset) % DAYS_PER_WEEK] / decayed_total
            if decayed_total
            else 0.0
        )
        for offset in range(DAYS_PER_WEEK)
    ]
    params = {"origin": origin, "half_life": half_life, "weights": weights}
    return struct(*(lit(value).alias(name) for name, value in params.items()))


def _with_lagged_plays(
    df: DataFrame, daily: DataFrame, output_col: str, lag_days: int = 0
) -> DataFrame:
    lagged = daily.withColumn("day", col("day") + lag_days).withColumnRenamed(
        "plays", output_col
    )
    return df.join(lagged, ["location", "day"], "left").fillna(0, [output_col])
