"""Operational reports: peak concurrency, error rates and hourly traffic anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    median,
    min_by,
    pmod,
    posexplode,
    struct,
    try_add,
    try_multiply,
    when,
)

from playmart.functions.calendar import HOUR_MS, SECOND_MS, epoch_hour, utc_date
from playmart.functions.columns import present
from playmart.functions.events import fingerprint, is_error, is_play
from playmart.functions.text import null_if_empty, extract_platform
from playmart.operators.sequences import RunningSum, fill_gaps, sliced_window
from playmart.session import materialize


def compute_peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per UTC day and when it was first reached.

    Each play contributes +1 at its start and -1 at its end. The running sum is partitioned by
    hour, which bounds each partition at 3.6 million distinct timestamps regardless of traffic.
    """
    plays = events.filter(is_play() & present("ts") & (col("length") >= 1))
    plays = plays.select("ts", "length", fingerprint().alias("fingerprint")).distinct()
    # On overflow the end time is null, so the play stays active through the end of the log.
    end_ts = try_add(
        "ts", try_multiply(col("length").try_cast("bigint"), lit(SECOND_MS))
    )
    boundary_counts = materialize(
        plays.select(posexplode(array("ts", end_ts)).alias("is_end", "moment"))
        .filter(present("moment"))
        .groupBy("moment")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    delta = col("starts") - col("ends")
    return (
        sliced_window(
            boundary_counts,
            [],
            ["moment"],
            epoch_hour("moment"),
            running=RunningSum(delta),
        )
        .filter(col("starts") > 0)
        .groupBy(utc_date("moment").alias("day"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running").alias("peak"),
            min_by("moment", struct(-col("running"), "moment")).alias("peak_time"),
        )
    )


def error_rate_by_platform(events: DataFrame) -> DataFrame:
    """Return requests, errors, error rate and affected listeners per UTC day and platform."""
    return (
        events.filter(present("ts", "status"))
        .groupBy(
            utc_date("ts").alias("day"), extract_platform("useragent").alias("platform")
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            (count_if(is_error()) / count("*")).alias("error_rate"),
            count_distinct(when(is_error(), null_if_empty("userid"))).alias(
                "listeners_hit"
            ),
        )
    )


def detect_hourly_anomalies(events: DataFrame, threshold: float = 5) -> DataFrame:
    """Flag hours whose active session count is an outlier for that hour of the week.

    ``typical`` is the median and ``spread`` the median absolute deviation (MAD), so an outage
    does not skew its own baseline. An hour is ``unusual`` if it is more than ``threshold`` MADs
    from the median, using a minimum MAD of 1.
    """
    hourly = (
        events.filter(present("ts", "sessionid"))
        .groupBy(epoch_hour("ts").alias("hour"))
        .agg(count_distinct("sessionid").alias("sessions"))
    )
    hour_of_week_window = Window.partitionBy(pmod("hour", lit(7 * 24)))
    deviation = F.abs(col("sessions") - col("typical"))
    return (
        fill_gaps(hourly, "hour")
        .withColumn("typical", median("sessions").over(hour_of_week_window))
        .withColumn("spread", median(deviation).over(hour_of_week_window))
        .select(
            (col("hour") * HOUR_MS).alias("hour_start"),
            "sessions",
            "typical",
            "spread",
            (deviation > threshold * greatest("spread", lit(1.0))).alias("unusual"),
        )
    )
