"""Session reports: activity within sessions and overlap between an account's sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from playmart.functions.calendar import epoch_day, epoch_hour
from playmart.functions.columns import present, sum_where
from playmart.functions.events import (
    SUBSCRIBE_PAGE,
    fingerprint,
    is_listener,
    is_play,
    seconds_played,
)
from playmart.functions.text import null_if_empty
from playmart.operators.aggregates import with_group_total
from playmart.operators.joins import lookup
from playmart.operators.markov import compute_hitting_probabilities
from playmart.operators.sequences import (
    Next,
    Previous,
    RunningSum,
    sliced_window,
    with_lead_values,
)
from playmart.session import materialize


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events from signed-in listeners that have a session id and a timestamp."""
    return events.filter(is_listener() & present("sessionid", "ts")).withColumnsRenamed(
        {"userid": "user_id", "sessionid": "session_id"}
    )


def get_session_bounds(events: DataFrame) -> DataFrame:
    """Return the ``start_time`` and ``end_time`` of each listener session."""
    return (
        filter_session_events(events)
        .groupBy("user_id", "session_id")
        .agg(F.min("ts").alias("start_time"), F.max("ts").alias("end_time"))
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, activity and entry/exit pages, ignoring duplicates."""
    sort_key = struct(
        "ts", isnull("iteminsession"), "iteminsession", isnull("page"), "page"
    )
    return (
        filter_session_events(events.withColumn("fingerprint", fingerprint()))
        .select(
            "user_id",
            "session_id",
            "ts",
            "iteminsession",
            "page",
            "length",
            "fingerprint",
        )
        .distinct()
        .groupBy("user_id", "session_id")
        .agg(
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            sum_where(is_play(), seconds_played()).alias("song_seconds"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def track_skip_rates(events: DataFrame) -> DataFrame:
    """Compute skip rates: how often the session's next play starts before a track's midpoint."""
    session_cols = ["userid", "sessionid"]
    order_cols = ["ts", "iteminsession", "artist", "song", "length"]
    is_valid_play = (
        is_play()
        & is_listener()
        & present(*session_cols, *order_cols)
        & (col("length") > 0)
    )
    plays = events.filter(is_valid_play).select(*session_cols, *order_cols).distinct()
    half_length_ms = col("length").cast("double") * 500
    return (
        with_lead_values(
            plays, session_cols, order_cols, epoch_hour("ts"), "ts", ["next_ts"]
        )
        .groupBy("artist", "song")
        .agg(
            count("*").alias("plays"),
            count("next_ts").alias("followed"),
            count_if(col("next_ts") - col("ts") < half_length_ms).alias("skipped"),
        )
        .withColumn("skip_rate", try_divide("skipped", "followed"))
    )


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute page transition frequencies and mean gaps. A null ``to_page`` marks a session end."""
    order_cols = ["ts", "iteminsession", "page"]
    visits = (
        events.select("sessionid", *order_cols)
        .filter(present("sessionid", *order_cols))
        .distinct()
    )
    visits_with_next = with_lead_values(
        visits,
        ["sessionid"],
        order_cols,
        epoch_hour("ts"),
        struct("page", "ts"),
        ["to"],
    )
    gap_ms = col("to.ts") - col("ts")
    transitions = materialize(
        visits_with_next.groupBy(
            col("page").alias("from_page"), col("to.page").alias("to_page")
        ).agg(count("*").alias("moves"), avg(gap_ms).alias("mean_gap_ms"))
    )
    share = col("moves") / col("all_moves")
    return with_group_total(transitions, ["from_page"], "moves", "all_moves").select(
        "from_page", "to_page", "moves", share.alias("share"), "mean_gap_ms"
    )


def compute_upgrade_probability_by_page(events: DataFrame) -> DataFrame:
    """Compute the probability that a free session reaches a subscription from each page.

    Sessions are modelled as a Markov chain estimated by :func:`compute_page_transitions`.
    """
    transitions = compute_page_transitions(
        events.filter(col("level") == "free")
    ).withColumnsRenamed({"from_page": "state", "to_page": "next_state"})
    visits = transitions.groupBy("state").agg(F.sum("moves").alias("visits"))
    probabilities = compute_hitting_probabilities(transitions, SUBSCRIBE_PAGE)
    return visits.join(probabilities, "state").withColumnRenamed("state", "page")


def overlapping_sessions(events: DataFrame) -> DataFrame:
    """Find listeners with concurrent sessions, with their overlap count and peak concurrency.

    Uses a sweep line over session start and end times to avoid comparing all pairs.
    """
    boundaries = get_session_bounds(events).select(
        "user_id", posexplode(array("start_time", "end_time")).alias("is_end", "moment")
    )
    boundary_counts = materialize(
        boundaries.groupBy("user_id", "moment").agg(
            F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
        )
    )
    starts, ends = col("starts"), col("ends")
    running_counts = sliced_window(
        boundary_counts,
        ["user_id"],
        ["moment"],
        epoch_day("moment"),
        left_open=RunningSum(starts - ends),
        next_starts=Next("starts"),
    )
    concurrency = col("left_open") + ends
    # A session has no overlap if no other is open at its start and it ends before the next starts.
    is_non_overlapping = (
        (starts == 1) & (concurrency == 1) & ((ends == 1) | (col("next_starts") == 0))
    )
    return (
        running_counts.groupBy("user_id")
        .agg(
            F.sum(starts).alias("sessions"),
            (F.sum(starts) - count_if(is_non_overlapping)).alias("overlapping"),
            F.max(concurrency).alias("peak"),
            min_by("moment", struct(-concurrency, "moment")).alias("peak_time"),
        )
        .filter(col("overlapping") > 0)
    )


def attribute_anonymous_events(events: DataFrame) -> DataFrame:
    """Attribute anonymous events to the session's next user, falling back to the previous one."""
    session_events = events.filter(present("sessionid", "ts")).withColumnRenamed(
        "sessionid", "session_id"
    )
    users_by_ts = materialize(
        session_events.groupBy("session_id", "ts").agg(
            F.min(null_if_empty("userid")).alias("user_now"),
            bool_or(~is_listener()).alias("needed"),
        )
    )
    adjacent_users = sliced_window(
        users_by_ts,
        ["session_id"],
        ["ts"],
        epoch_hour("ts"),
        user_after=Next("user_now"),
        user_before=Previous("user_now"),
    )
    next_user = coalesce("user_now", "user_after")
    basis = when(next_user.isNotNull(), "next").when(present("user_before"), "previous")
    attributions = adjacent_users.filter("needed").select(
        "session_id",
        "ts",
        coalesce(next_user, "user_before").alias("user_id"),
        basis.otherwise("none").alias("basis"),
    )
    anonymous_events = session_events.filter(~is_listener()).select(
        "session_id", "ts", "page"
    )
    return lookup(anonymous_events, attributions, ["session_id", "ts"])
