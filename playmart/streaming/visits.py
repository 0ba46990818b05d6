"""Sessionize each listener's events into visits by inactivity gap, ignoring session IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from playmart.functions.calendar import MINUTE_MS, epoch_day
from playmart.functions.columns import floor_div, present
from playmart.functions.events import is_listener, is_play
from playmart.schemas import Table
from playmart.session import materialize_with_metrics
from playmart.sources.store import DailyTable, Store, collect_distinct_days

INACTIVITY_GAP_MS = 30 * MINUTE_MS

VISITS = Table(
    "visits",
    {
        "user_id": "string",
        "start_time": "bigint",
        "end_time": "bigint",
        "events": "bigint",
        "plays": "bigint",
        "epoch_day": "bigint",
    },
)


def track_visits(store: Store, load_no: int, events: DataFrame) -> None:
    """Merge a batch of events into the visits table, which is partitioned by visit end day.

    A late event can extend a visit or merge two. Events are pre-aggregated into 30-minute buckets,
    within which no gap can exceed the inactivity limit, so each user has at most 48 rows per day.
    """
    event_intervals = events.filter(is_listener() & present("ts")).select(
        col("userid").alias("user_id"),
        col("ts").alias("start_time"),
        col("ts").alias("end_time"),
        lit(1).alias("events"),
        when(is_play(), 1).otherwise(0).alias("plays"),
    )
    new_parts, metrics = materialize_with_metrics(
        _aggregate_visit_parts(
            event_intervals, floor_div("start_time", INACTIVITY_GAP_MS)
        ),
        days=collect_set("epoch_day"),
        latest=F.max("end_time"),
    )
    table, days = DailyTable(store, VISITS), set(metrics["days"])
    candidate_days = {
        day for day in table.days() - days if days and day >= min(days) - 1
    }
    if candidate_days:
        # File statistics let this filter skip the daily partitions after a late event.
        candidate_visits = table.read(candidate_days).filter(
            col("start_time") <= metrics["latest"] + INACTIVITY_GAP_MS
        )
        days |= collect_distinct_days(
            _find_overlapping_visits(candidate_visits, new_parts)
        )
    table.replace(
        load_no,
        days,
        _sessionize(new_parts.unionByName(VISITS.conform(table.read(days)))),
    )


def _aggregate_visit_parts(parts: DataFrame, group_key: Column) -> DataFrame:
    grouped = parts.withColumn("pool", group_key).groupBy("user_id", "pool")
    return grouped.agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        epoch_day(F.max("end_time")).alias("epoch_day"),
    ).drop("pool")


def _sessionize(parts: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    previous_max_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_parts = parts.withColumn(
        "after_silence", col("start_time") - previous_max_end > INACTIVITY_GAP_MS
    )
    return _aggregate_visit_parts(
        flagged_parts, count_if("after_silence").over(user_window)
    )


def _find_overlapping_visits(visits: DataFrame, new_parts: DataFrame) -> DataFrame:
    """Return visits that overlap the user's new activity range, padded by the inactivity gap."""
    user_ranges = new_parts.groupBy("user_id").agg(
        (F.min("start_time") - INACTIVITY_GAP_MS).alias("earliest"),
        (F.max("end_time") + INACTIVITY_GAP_MS).alias("latest"),
    )
    return visits.join(user_ranges, "user_id").filter(
        "end_time >= earliest AND start_time <= latest"
    )
