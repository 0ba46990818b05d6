"""Streaming jobs over typed events, each with its row filter and column projection.

Spark cannot push predicates or column pruning from inside a batch function down to the file
source, so both are applied to the stream before it starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.columns import present
from playmart.functions.events import PLAY_PAGE, is_listener, is_play
from playmart.maintenance.blocklist import Blocklist
from playmart.maintenance.dimensions import merge_users
from playmart.plans.star import MATCH_KEY
from playmart.sources.store import Store
from playmart.streaming import counts, loads, reactions, runner, visits


class EventJob(NamedTuple):
    apply: Callable[..., object]
    columns: tuple[str, ...]
    rows: Callable[[], Column] = partial(lit, True)

    def narrow(self, events: DataFrame) -> DataFrame:
        return events.filter(self.rows()).select(*self.columns)


EVENT_JOBS = {
    "songplay": EventJob(
        loads.append_plays,
        (
            *MATCH_KEY,
            "page",
            "ts",
            "userid",
            "level",
            "sessionid",
            "location",
            "useragent",
        ),
        is_play,
    ),
    "users": EventJob(
        merge_users, ("userid", "firstname", "lastname", "gender", "level", "ts")
    ),
    # All columns are needed to deduplicate redelivered records.
    "traffic": EventJob(counts.count_hourly_traffic, ("*",), partial(present, "ts")),
    "trending": EventJob(
        counts.chart_trending_tracks, ("page", "ts", "artist", "song"), is_play
    ),
    "visits": EventJob(visits.track_visits, ("userid", "ts", "page"), is_listener),
    "reactions": EventJob(
        reactions.link_reactions,
        ("userid", "sessionid", "ts", "page", "artist", "song"),
        lambda: is_listener() & col("page").isin(PLAY_PAGE, *reactions.REACTION_PAGES),
    ),
}


def start(
    name: str,
    events: DataFrame,
    store: Store,
    *,
    interval: str | None = None,
    **job_kwargs,
) -> StreamingQuery:
    """Start one of the ``EVENT_JOBS``. The ``songplay`` job requires a ``catalogue`` argument.

    For jobs that read user ids, events from accounts purged from the store are filtered out.
    """
    job = EVENT_JOBS[name]

    def process_batch(store: Store, load_no: int, batch_df: DataFrame) -> None:
        job.apply(store, load_no, Blocklist(store).admitted(batch_df), **job_kwargs)

    return runner.start(
        name, job.narrow(events), store, process_batch, interval=interval
    )
