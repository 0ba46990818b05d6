"""Common predicates and expressions over the activity log columns in ``staging_events``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, lit

from playmart.schemas import STAGING_EVENTS

PLAY_PAGE = "NextSong"
SUBSCRIBE_PAGE = "SubmitUpgrade"
CLOSE_ACCOUNT_PAGE = "CloseAccount"


def is_play() -> Column:
    return col("page") == PLAY_PAGE


def is_listener() -> Column:
    """Return true for a logged-in user. Logged-out events have an empty or null user ID."""
    return col("userid").isNotNull() & (col("userid") != "")


def is_error() -> Column:
    return col("status") >= 400


def seconds_played() -> Column:
    """Return the song length if it is positive, otherwise 0."""
    return greatest(col("length").cast("double"), lit(0.0))


def fingerprint() -> Column:
    """Return a null-safe 128-bit hash of all event columns."""
    # xxhash64 skips nulls, so include a null flag per column. It treats -0.0 as 0.0.
    hash_inputs = ", ".join(
        f"`{name}`, `{name}` IS NULL" for name in STAGING_EVENTS.columns
    )
    hashes = (f"lpad(hex(xxhash64({salt}, {hash_inputs})), 16, '0')" for salt in (1, 2))
    return expr(f"unhex(concat({', '.join(hashes)}))")
