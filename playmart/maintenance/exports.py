"""Data exports for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, month, year

from playmart.functions.calendar import utc_date
from playmart.functions.events import is_listener
from playmart.operators.sampling import sample_by_key
from playmart.schemas import SONGPLAY, Table

MONTHLY_PLAYS = Table("plays", {**SONGPLAY.columns, "year": "int", "month": "int"})
MANIFEST = Table(
    "manifest",
    {
        "year": "int",
        "month": "int",
        "row_count": "bigint",
        "users": "bigint",
        "songs": "bigint",
        "first_start": "bigint",
        "last_start": "bigint",
    },
)

SAMPLE_SEED = 20210201


def export_plays_by_month(songplay: DataFrame, output_dir: str) -> DataFrame:
    """Export the fact table to ``<output_dir>/plays``, partitioned by year and month.

    Partition statistics are written to ``<output_dir>/manifest``. Both outputs overwrite only the
    months present in ``songplay``, so a single month can be re-exported. Returns the full manifest.
    """
    play_date = utc_date("start_time")
    month_index = col("year") * 12 + col("month")
    observation = Observation()
    dated_df = songplay.withColumns(
        {"year": year(play_date), "month": month(play_date)}
    )
    observed_df = dated_df.observe(
        observation, collect_set(month_index).alias("months")
    )
    exported_df = _overwrite_month_partitions(MONTHLY_PLAYS, observed_df, output_dir)
    manifest = (
        exported_df.filter(month_index.isin(observation.get["months"]))
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            count_distinct("song_id").alias("songs"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    return _overwrite_month_partitions(MANIFEST, manifest, output_dir)


def export_listener_sample(
    events: DataFrame, output_dir: str, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Export all events for a random sample of listeners to a new directory.

    Unlike row-level sampling, sampling by user keeps sessions and funnels intact.
    """
    sampled_df = sample_by_key(events.filter(is_listener()), "userid", fraction, seed)
    sampled_df.write.parquet(output_dir)
    return events.sparkSession.read.schema(events.schema).parquet(output_dir)


def _overwrite_month_partitions(
    table: Table, df: DataFrame, output_dir: str
) -> DataFrame:
    path = f"{output_dir}/{table.name}"
    writer = table.conform(df).write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=["year", "month"])
    return df.sparkSession.read.schema(table.ddl).parquet(path).select(*table.columns)
