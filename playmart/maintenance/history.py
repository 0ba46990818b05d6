"""Subscription level history (SCD Type 2), which the user dimension does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null

from playmart.functions.calendar import epoch_hour
from playmart.functions.columns import present
from playmart.functions.events import is_listener
from playmart.operators.sequences import (
    Next,
    RunningSum,
    sliced_window,
    with_lead_values,
)
from playmart.schemas import Table
from playmart.session import materialize
from playmart.sources.warehouse import Warehouse

LEVEL_HISTORY = Table(
    "user_level_history",
    {
        "user_id": "string",
        "period_no": "int",
        "level": "string",
        "valid_from": "bigint",
        "valid_to": "bigint",
    },
    placed_by="user_id",
)


def build_level_periods(events: DataFrame) -> DataFrame:
    """Return one row per listener and continuous period at a subscription level.

    Each period is valid until the next one starts; the current period has a null ``valid_to``.
    If several levels share a timestamp, the minimum is used.
    """
    levels = (
        events.filter(is_listener() & present("ts", "level"))
        .groupBy(col("userid").alias("user_id"), col("ts").alias("valid_from"))
        .agg(F.min("level").alias("level"))
    )
    keys, hour = ["user_id"], epoch_hour("valid_from")
    lagged_df = with_lead_values(
        levels, keys, [desc("valid_from")], hour, "level", ["before"]
    )
    changes = materialize(
        lagged_df.filter(~equal_null("level", "before")).drop("before")
    )
    periods = sliced_window(
        changes,
        keys,
        ["valid_from"],
        hour,
        period_no=RunningSum(1),
        valid_to=Next("valid_from"),
    )
    return LEVEL_HISTORY.conform(periods)


def rebuild_level_history(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the level history table with the periods built from ``events`` and return it."""
    warehouse.finish_rewrite(LEVEL_HISTORY)
    warehouse.rewrite(LEVEL_HISTORY, build_level_periods(events))
    return warehouse.read(LEVEL_HISTORY)
