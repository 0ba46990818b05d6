"""Incremental event-time aggregations: hourly traffic and trending tracks."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    when,
)

from playmart.functions.calendar import DAY_MS, HOUR_MS, epoch_day
from playmart.functions.columns import floor_to, present
from playmart.functions.events import is_error, is_play
from playmart.maintenance.ledger import EventLedger, to_ledger_entries
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by, top_k_per_group
from playmart.schemas import Table
from playmart.sources.files import temporary_table
from playmart.sources.store import DailyTable, Store, collect_distinct_days

CHART_SIZE = 10
CHART_STEP_MS = 6 * HOUR_MS

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    {
        "hour_start": "bigint",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "errors": "bigint",
        "epoch_day": "bigint",
    },
)
_TRACK_PLAYS = {
    "artist": "string",
    "song": "string",
    "plays": "bigint",
    "epoch_day": "bigint",
}
TRACK_COUNTS = Table("track_counts", {"step_start": "bigint", **_TRACK_PLAYS})
TRENDING_TRACKS = Table(
    "trending_tracks", {"period_start": "bigint", "position": "int", **_TRACK_PLAYS}
)


def count_hourly_traffic(store: Store, load_no: int, events: DataFrame) -> None:
    """Deduplicate events against earlier batches and update the counts per hour and level."""
    ledger = EventLedger(
        store,
        "counted_events",
        hour_start="bigint",
        level="string",
        page="string",
        status="int",
    )
    timestamped = events.filter(present("ts"))
    entries = to_ledger_entries(timestamped).withColumn(
        "hour_start", floor_to("ts", HOUR_MS)
    )
    days = collect_distinct_days(entries)
    counts = {
        "events": lit(1),
        "plays": when(is_play(), 1).otherwise(0),
        "errors": when(is_error(), 1).otherwise(0),
    }
    increments = ledger.admit(load_no, days, entries).withColumns(counts)
    _merge_totals(
        DailyTable(store, HOURLY_TRAFFIC), load_no, days, increments, list(counts)
    )


def chart_trending_tracks(store: Store, load_no: int, events: DataFrame) -> None:
    """Recompute the top tracks for the sliding windows that a batch can affect.

    Windows are 24 hours long and slide by six hours. Plays are pre-aggregated per track and
    six-hour step, so each is counted once even though it belongs to four windows.
    """
    plays = events.filter(is_play() & present("ts", "artist", "song")).select(
        floor_to("ts", CHART_STEP_MS).alias("step_start"),
        "artist",
        "song",
        lit(1).alias("plays"),
        epoch_day("ts").alias("epoch_day"),
    )
    days = collect_distinct_days(plays)
    counts_table = DailyTable(store, TRACK_COUNTS)
    _merge_totals(counts_table, load_no, days, plays, ["plays"])

    chart_days = days | {day - 1 for day in days}
    covered_days = chart_days | {day + 1 for day in days}
    counts = counts_table.read(covered_days)
    order = [desc("plays"), "artist", "song"]
    with temporary_table(_find_chart_candidates(counts, chart_days)) as tracks:
        window_counts = (
            _explode_to_windows(
                lookup(counts, tracks, tracks.columns, "left_semi"), chart_days
            )
            .groupBy("epoch_day", "period_start", "artist", "song")
            .agg(F.sum("plays").alias("plays"))
        )
        charts = top_k_per_group(window_counts, ["period_start"], order, CHART_SIZE)
        DailyTable(store, TRENDING_TRACKS).replace(load_no, chart_days, charts)


def _explode_to_windows(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Explode each row into the windows that contain its step and start on one of ``days``."""
    window_starts = [
        col("step_start") - offset for offset in range(0, DAY_MS, CHART_STEP_MS)
    ]
    return (
        df.withColumn("period_start", explode(array(*window_starts)))
        .withColumn("epoch_day", epoch_day("period_start"))
        .filter(col("epoch_day").isin(*days))
    )


def _find_chart_candidates(counts: DataFrame, days: Collection[int]) -> DataFrame:
    """Return the tracks that could rank in the top K of a window starting on one of ``days``.

    The Kth-highest play count in any step is a lower bound on the window's Kth-highest count. To
    reach that bound, a track needs at least a quarter of it in one step, which prunes the long tail.
    """
    by_plays_desc = Window.partitionBy("step_start").orderBy(desc("plays"))
    lower_bounds = (
        count_by(counts, ["step_start", "plays"], "tracks")
        .withColumn("reached", F.sum("tracks").over(by_plays_desc))
        .filter(col("reached") >= CHART_SIZE)
    )
    thresholds = (
        _explode_to_windows(lower_bounds, days)
        .groupBy("period_start")
        .agg(F.max("plays").alias("bar"))
    )
    return (
        _explode_to_windows(counts, days)
        .join(broadcast(thresholds), "period_start", "left")
        .filter(col("plays") * (DAY_MS // CHART_STEP_MS) >= coalesce("bar", lit(0)))
        .select("artist", "song")
        .distinct()
    )


def _merge_totals(
    stored: DailyTable,
    load_no: int,
    days: Collection[int],
    increments: DataFrame,
    sum_columns: Sequence[str],
) -> None:
    table = stored.table
    totals = (
        table.conform(stored.read(days))
        .union(table.conform(increments))
        .groupBy(*(name for name in table.columns if name not in sum_columns))
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    stored.replace(load_no, days, totals)
