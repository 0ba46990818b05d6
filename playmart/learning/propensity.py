"""Churn and upgrade propensity models with a four-week horizon.

Each model is trained on point-in-time listener snapshots, labelled with the outcome over the next
four weeks. All label windows end by the cutoff, so no future data leaks into the scores.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from playmart.functions.calendar import date_to_epoch_day, epoch_day
from playmart.functions.columns import present, sum_where
from playmart.functions.events import (
    CLOSE_ACCOUNT_PAGE,
    PLAY_PAGE,
    SUBSCRIBE_PAGE,
    is_listener,
)
from playmart.session import materialize, materialize_with_metrics

HORIZON_DAYS = 28
TRAINING_DAYS_BEFORE_CUTOFF = (28, 35, 42)

_COUNTED_PAGES = {
    "plays": PLAY_PAGE,
    "adverts": "Advert",
    "offers_seen": "Upgrade",
    "subscriptions": SUBSCRIBE_PAGE,
    "likes": "Like",
    "dislikes": "Dislike",
    "errors": "Error",
    "closings": CLOSE_ACCOUNT_PAGE,
}


def predict_churn(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict whether each listener seen before the cutoff is inactive for the next four weeks.

    ``score`` is the churn probability. ``churned`` is the observed outcome, for evaluation.
    """
    return _predict(events, cutoff, lit(True), col("later_events") == 0, "churned")


def predict_upgrade(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict whether each listener on the free tier at the cutoff subscribes within four weeks.

    ``score`` is the upgrade probability. ``upgraded`` is the observed outcome, for evaluation.
    """
    is_free = col("level") == "free"
    return _predict(events, cutoff, is_free, col("later_subscriptions") > 0, "upgraded")


def _predict(
    events: DataFrame, cutoff: date, is_eligible: Column, label: Column, label_name: str
) -> DataFrame:
    cutoff_day = date_to_epoch_day(cutoff)
    activity = materialize(_aggregate_daily_activity(events))
    history = activity.filter(col("day") < cutoff_day)
    snapshot_days = [
        cutoff_day,
        *(cutoff_day - days for days in TRAINING_DAYS_BEFORE_CUTOFF),
    ]
    is_training = col("as_of") < cutoff_day
    examples, metrics = materialize_with_metrics(
        _build_snapshots(history, snapshot_days)
        .filter(is_eligible)
        .withColumn("label", label.cast("double")),
        examples=count_if(is_training),
        positives=count_if(is_training & label),
    )
    if 0 < metrics["positives"] < metrics["examples"]:
        score = _fit_logistic_regression(examples.filter(is_training))
    else:
        score = lit((metrics["positives"] + 1) / (metrics["examples"] + 2))
    scored = examples.filter(~is_training).select("user_id", score.alias("score"))
    actuals = (
        activity.withColumn("as_of", lit(cutoff_day))
        .groupBy("user_id")
        .agg(*_future_activity_aggregates())
    )
    return scored.join(actuals, "user_id").select(
        "user_id", "score", label.alias(label_name)
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    vectors = examples.select("label", array_to_vector("features").alias("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    page_counts = (
        count_if(col("page") == page).alias(name)
        for name, page in _COUNTED_PAGES.items()
    )
    return (
        events.filter(is_listener() & present("ts"))
        .groupBy(col("userid").alias("user_id"), epoch_day("ts").alias("day"), "level")
        .agg(count("*").alias("events"), F.max("ts").alias("last_ts"), *page_counts)
    )


def _future_activity_aggregates() -> list[Column]:
    in_horizon = (col("day") - col("as_of")).between(0, HORIZON_DAYS - 1)
    return [
        sum_where(in_horizon, name).alias(f"later_{name}")
        for name in ("events", "subscriptions")
    ]


def _build_snapshots(activity: DataFrame, snapshot_days: list[int]) -> DataFrame:
    """Build listener features as of the start of each snapshot day, with subsequent outcomes."""
    age = when(col("day") < col("as_of"), col("as_of") - col("day"))

    def sum_recent(name: str) -> Column:
        return sum_where(age <= HORIZON_DAYS, name)

    def has_occurred(name: str) -> Column:
        return bool_or(age.isNotNull() & (col(name) > 0))

    def count_active_days(lookback_days: int) -> Column:
        day_bit = call_function("shiftleft", lit(1), age.cast("int"))
        return bit_count(bit_or(when(age <= lookback_days, day_bit).otherwise(0)))

    recency_key = when(
        age.isNotNull() & present("level"), struct(-col("last_ts"), "level")
    )
    latest_level = min_by("level", recency_key)
    active_day_rate = count_active_days(HORIZON_DAYS) / least(
        F.max(age), lit(HORIZON_DAYS)
    )
    features = [
        log1p(F.min(age)),
        log1p(F.min(age) * active_day_rate),
        active_day_rate,
        *(
            log1p(count_active_days(lookback_days))
            for lookback_days in (7, 14, HORIZON_DAYS)
        ),
        *(log1p(sum_recent(name)) for name in ("plays", "adverts", "offers_seen")),
        *(
            sum_recent(name) / (sum_recent("events") + 20)
            for name in ("likes", "dislikes", "errors")
        ),
        has_occurred("subscriptions"),
        has_occurred("closings"),
        latest_level.eqNullSafe("paid"),
    ]
    return (
        activity.withColumn("as_of", explode(lit(snapshot_days)))
        .groupBy("user_id", "as_of")
        .agg(
            count(age).alias("known_days"),
            latest_level.alias("level"),
            array(*(feature.cast("double") for feature in features)).alias("features"),
            *_future_activity_aggregates(),
        )
        .filter(col("known_days") > 0)
    )
