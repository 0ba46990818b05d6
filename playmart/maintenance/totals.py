"""Daily listening totals that stay exact with new, late-arriving and redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from playmart.functions.calendar import epoch_day_to_date
from playmart.functions.columns import present
from playmart.functions.events import is_play, seconds_played
from playmart.functions.text import null_if_empty
from playmart.maintenance.ledger import EventLedger, to_ledger_entries
from playmart.schemas import Table
from playmart.sources.store import DailyTable, Store, collect_distinct_days

DAILY_TOTALS = Table(
    "daily_totals",
    {
        "day": "date",
        "level": "string",
        "plays": "bigint",
        "listeners": "bigint",
        "seconds": "double",
        "epoch_day": "bigint",
    },
)


def refresh_daily_totals(store: Store, load_no: int, events: DataFrame) -> None:
    """Recompute and overwrite the totals for only those days with a play in ``events``.

    Distinct listener counts are not additive across batches, so a narrow ledger of deduplicated
    plays is stored alongside the totals.
    """
    ledger = EventLedger(
        store, "counted_plays", level="string", userid="string", length="float"
    )
    entries = to_ledger_entries(events.filter(is_play() & present("ts")))
    days = collect_distinct_days(entries)
    ledger.admit(load_no, days, entries)
    totals = (
        ledger.read(days)
        .groupBy("epoch_day", "level")
        .agg(
            count("*").alias("plays"),
            count_distinct(null_if_empty("userid")).alias("listeners"),
            F.sum(seconds_played()).alias("seconds"),
        )
        .withColumn("day", epoch_day_to_date("epoch_day"))
    )
    DailyTable(store, DAILY_TOTALS, folder_per_day=True).replace(load_no, days, totals)
