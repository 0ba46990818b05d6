"""Remove fact table duplicates caused by reruns, resent events and duplicate catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmart.schemas import SONGPLAY
from playmart.session import materialize_with_metrics
from playmart.sources.files import temporary_table
from playmart.sources.warehouse import Warehouse


def deduplicate_plays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate stored plays that differ only in their id, keeping the smallest id.

    Ids increase with each append, so this keeps the oldest row. Returns the ``songplay_id`` of each
    play that had duplicates and the number ``removed``. Counts are pre-aggregated per partition, so
    a play can have any number of duplicates. An interrupted run leaves the old or the new table.
    """
    warehouse.finish_rewrite(SONGPLAY)
    key = SONGPLAY.key
    existing = warehouse.read(SONGPLAY)
    plays = existing.groupBy(*existing.drop(key).columns).agg(
        F.min(key).alias(key), (count("*") - 1).alias("removed")
    )
    with temporary_table(plays) as deduped:
        duplicate_counts = deduped.filter("removed > 0").select(key, "removed")
        report, metrics = materialize_with_metrics(
            duplicate_counts, as_table=True, plays=count("*")
        )
        if metrics["plays"]:
            warehouse.rewrite(SONGPLAY, deduped)
    return report
