"""Listener reports: taste profiles, activity, retention and subscription conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from playmart.functions.calendar import (
    epoch_day_to_date,
    epoch_week_to_date,
    epoch_day,
    epoch_week,
)
from playmart.functions.columns import present, sum_where
from playmart.functions.events import (
    CLOSE_ACCOUNT_PAGE,
    PLAY_PAGE,
    SUBSCRIBE_PAGE,
    is_listener,
    is_play,
)
from playmart.operators.aggregates import value_counts
from playmart.operators.joins import lookup, union_labelled
from playmart.operators.ranking import count_by, top_k_per_group
from playmart.operators.sequences import exact_median, fill_gaps
from playmart.operators.similarity import find_similar_sets
from playmart.session import materialize, materialize_with_metrics, create_local_df

FUNNEL_PAGES = (PLAY_PAGE, "Advert", "Upgrade", SUBSCRIBE_PAGE)
ACTIVITY_WINDOWS_DAYS = (1, 7, 28)
_WAIT_BUCKET_MS = 1_000_000
_SUBSCRIBER_TRANSITIONS = {
    "first_seen": ("unknown", "paying"),
    "upgraded": ("free", "paying"),
    "downgraded": ("paying", "free"),
    "closed": ("paying", "closed"),
}


def build_taste_profiles(songplay: DataFrame) -> DataFrame:
    """Compute each user's play count, distinct counts, top artist and ``effective_artists``.

    ``effective_artists`` is the inverse Simpson index: the number of equally played artists that
    would give the same diversity.
    """
    enriched = songplay.withColumns(
        {"day": epoch_day("start_time"), "paid": col("level") == "paid"}
    )
    counts = value_counts(
        enriched, ["user_id"], ["song_id", "artist_id", "day", "paid"]
    )
    artist_plays = when(present("artist_id"), col("n"))
    plays = F.sum(artist_plays)
    artist_sort_key = when(present("artist_id"), struct(-col("n"), "artist_id"))
    return counts.groupBy("user_id").agg(
        plays.alias("plays"),
        count("song_id").alias("songs"),
        count("artist_id").alias("artists"),
        count("day").alias("active_days"),
        (sum_where(col("paid"), "n") / plays).alias("paid_share"),
        min_by("artist_id", artist_sort_key).alias("top_artist_id"),
        (F.pow(plays, 2) / F.sum(F.pow(artist_plays, 2))).alias("effective_artists"),
    )


def recent_plays(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each listener's ``k`` most recent tracks, including those not in the catalogue."""
    tracks = (
        events.filter(is_listener() & is_play() & present("ts", "artist", "song"))
        .groupBy(col("userid").alias("user_id"), "artist", "song")
        .agg(
            F.max("ts").alias("last_played"), count_distinct("ts").alias("times_played")
        )
    )
    latest = top_k_per_group(
        tracks, ["user_id"], [desc("last_played"), "artist", "song"], k
    )
    return latest.select(
        "user_id", "position", "artist", "song", "last_played", "times_played"
    )


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Find pairs of accounts with highly similar track sets, a pattern typical of bots."""
    plays = events.filter(is_listener() & is_play() & present("artist", "song"))
    pairs = find_similar_sets(
        plays, "userid", ["artist", "song"], threshold, min_tracks
    )
    return pairs.toDF("user_a", "user_b", "shared_tracks", "similarity")


def count_active_listeners(events: DataFrame) -> DataFrame:
    """Count new listeners and exact rolling 1-, 7- and 28-day active listeners for each day.

    Each active day is carried forward until the listener's next one. A listener is therefore
    counted only through their most recent active day, which turns distinct counts into plain sums.
    """
    active_days = (
        events.filter(is_listener() & present("ts"))
        .select("userid", epoch_day("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    days_until_next = lead("day").over(user_window) - col("day")
    intervals = active_days.withColumns(
        {
            "stands_for": least(days_until_next, lit(max(ACTIVITY_WINDOWS_DAYS))),
            "is_first": lag("day").over(user_window).isNull(),
        }
    )
    interval_counts, metrics = materialize_with_metrics(
        count_by(intervals, ["day", "stands_for", "is_first"], "n"),
        last_day=F.max("day"),
    )
    age = col("age")
    daily_counts = (
        interval_counts.withColumn(
            "age", explode(sequence(lit(0), col("stands_for") - 1))
        )
        .groupBy((col("day") + age).alias("day"))
        .agg(
            sum_where(col("is_first") & (age == 0), "n").alias("new_listeners"),
            *(
                sum_where(age < days, "n").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS_DAYS
            ),
        )
        .filter(col("day") <= lit(metrics["last_day"]))
    )
    return fill_gaps(daily_counts, "day").withColumn("day", epoch_day_to_date("day"))


def compute_subscriber_balance(events: DataFrame) -> DataFrame:
    """Compute opening and closing subscriber counts per UTC day, with inflows and outflows.

    A listener's end-of-day state is closed once they have closed their account. Otherwise it is
    paying or free according to their latest level (the smallest level breaks timestamp ties), or
    unknown if they have none. Events are pre-aggregated to one row per listener and day, so window
    partitions stay small even for the most active accounts.
    """
    level_sort_key = when(present("level"), struct(bitwise_not("ts"), "level"))
    user_days = (
        events.filter(is_listener() & present("ts"))
        .groupBy("userid", epoch_day("ts").alias("day"))
        .agg(
            F.min(level_sort_key)["level"].alias("level"),
            bool_or(col("page") == CLOSE_ACCOUNT_PAGE).alias("closes"),
        )
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    level = last("level", ignorenulls=True).over(user_window)
    state = (
        when(bool_or("closes").over(user_window), "closed")
        .when(level.isNull(), "unknown")
        .when(level == "paid", "paying")
        .otherwise("free")
    )
    transitions = user_days.withColumn("after", state).withColumn(
        "before", lag("after", 1, "unknown").over(user_window)
    )
    flows = transitions.groupBy("day").agg(
        *(
            count_if((col("before") == before) & (col("after") == after)).alias(name)
            for name, (before, after) in _SUBSCRIBER_TRANSITIONS.items()
        )
    )
    net_change = expr("first_seen + upgraded - downgraded - closed")
    closing = F.sum(net_change).over(Window.orderBy("day"))
    balance = fill_gaps(flows, "day").withColumns(
        {"opening": closing - net_change, "closing": closing}
    )
    return balance.select(
        epoch_day_to_date("day").alias("day"),
        "opening",
        *_SUBSCRIBER_TRANSITIONS,
        "closing",
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention by sign-up week, counting listeners who play a song as active."""
    # One row per listener and week with plays, plus a null-week row for any other events.
    user_weeks = (
        events.filter(is_listener())
        .groupBy("userid", when(is_play(), epoch_week("ts")).alias("week"))
        .agg(F.min("registration").alias("registration"))
    )
    user_window = Window.partitionBy("userid")
    cohort_activity = user_weeks.select(
        epoch_week(floor(F.min("registration").over(user_window))).alias("cohort"),
        "week",
        (row_number().over(user_window.orderBy("week")) == 1).alias("is_first"),
    )
    cohort_size = F.sum("firsts").over(Window.partitionBy("cohort"))
    return (
        cohort_activity.groupBy("cohort", "week")
        .agg(count("*").alias("active"), count_if("is_first").alias("firsts"))
        .withColumn("cohort_size", cohort_size)
        .filter(col("week") >= col("cohort"))
        .select(
            epoch_week_to_date("cohort").alias("cohort_week"),
            (col("week") - col("cohort")).cast("int").alias("week_no"),
            "cohort_size",
            "active",
            (col("active") / col("cohort_size")).alias("retention"),
        )
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the ordered free-to-paid funnel: listeners, conversion and median time per step."""
    # Only a listener's first free play affects the funnel, so collapse their plays to one row.
    is_funnel_event = col("page").isin(*FUNNEL_PAGES) & (
        ~is_play() | (col("level") == "free")
    )
    funnel_events = materialize(
        events.filter(is_listener() & present("ts") & is_funnel_event)
        .groupBy("userid", "page", when(~is_play(), col("ts")).alias("moment"))
        .agg(F.min("ts").alias("ts"))
    )
    steps, wait_times, converted_users = [], {}, None
    for step_no, page in enumerate(FUNNEL_PAGES, 1):
        visits = funnel_events.filter(col("page") == page)
        if converted_users is None:
            visits = visits.withColumn("since", lit(None))
        else:
            visits = lookup(visits, converted_users, ["userid"]).filter(
                col("ts") >= col("since")
            )
        wait_ms = F.min(col("ts") - col("since"))
        converted_users, metrics = materialize_with_metrics(
            visits.groupBy("userid").agg(
                F.min("ts").alias("since"), wait_ms.alias("wait")
            ),
            listeners=count("*"),
        )
        listener_count = metrics["listeners"]
        prev_count = steps[-1][2] if steps else None
        steps.append(
            (
                step_no,
                page,
                listener_count,
                listener_count / prev_count if prev_count else None,
            )
        )
        wait_times[step_no] = converted_users.select("wait")

    medians = exact_median(
        union_labelled("step_no", wait_times), ["step_no"], "wait", _WAIT_BUCKET_MS
    )
    schema = "step_no int, page string, listeners bigint, conversion double"
    return create_local_df(events.sparkSession, steps, schema).join(
        medians.select("step_no", col("median").alias("median_ms")), "step_no", "left"
    )
