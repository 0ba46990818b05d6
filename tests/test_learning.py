"""Test that models beat simple baselines on held-out data without post-cutoff data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from playmart.functions.calendar import DAY_MS, HOUR_MS, midnight_ms
from playmart.learning import forecast, propensity, queries, recommendations, segments
from playmart.learning.release_years import estimate_release_years
from playmart.learning.scenes import detect_artist_communities
from playmart.registry import load_sql
from playmart.sources.datasets import Dataset
from tests.compare import assert_same_rows, connect
from tests.rows import (
    make_catalogue_df,
    make_event,
    make_events_df,
    make_songplay_df,
    song,
)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize(
    "query, least_area", [(queries.predict_churn, 0.75), (queries.predict_upgrade, 0.6)]
)
def test_propensity_scores_meet_minimum_auc(spark, sample_dir, query, least_area):
    scored_pdf = query(spark, sample_dir).toPandas()
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.user_id.is_unique
    assert area_under_curve(scored_pdf.score, scored_pdf.iloc[:, 2]) >= least_area


def test_propensity_eligibility_and_outcome_labels(spark):
    cutoff, cutoff_ms = date(1970, 3, 1), 59 * DAY_MS
    events_df = make_events_df(
        spark,
        *(
            make_event(userid=user, ts=cutoff_ms - 1)
            for user in ("back", "late", "tie", "", None)
        ),
        make_event(userid="back", ts=cutoff_ms + 28 * DAY_MS - 1, page="SubmitUpgrade"),
        make_event(userid="late", ts=cutoff_ms + 28 * DAY_MS, page="SubmitUpgrade"),
        make_event(userid="tie", ts=cutoff_ms - 1, level="paid"),
        make_event(userid="paid", ts=1),
        make_event(userid="paid", ts=2, level="paid"),
        make_event(userid="paid", ts=3, level=None),
        make_event(userid="new", ts=cutoff_ms),
    )
    churned = propensity.predict_churn(events_df, cutoff).drop("score").collect()
    upgraded = propensity.predict_upgrade(events_df, cutoff).drop("score").collect()
    assert dict(churned) == {"back": False, "late": True, "tie": True, "paid": True}
    assert dict(upgraded) == {"back": True, "late": False, "tie": False}


@pytest.mark.parametrize(
    "model, columns",
    [
        (propensity.predict_churn, ["user_id", "score"]),
        (propensity.predict_upgrade, ["user_id", "score"]),
        (forecast.forecast_location_plays, ["location", "day", "forecast"]),
    ],
)
def test_predictions_ignore_events_at_or_after_cutoff(spark, data_root, model, columns):
    events_df = Dataset(spark, str(data_root / "sf0.01")).events
    cutoff = date(2021, 1, 4)
    history_df = events_df.where(col("ts") < midnight_ms(cutoff))
    actual_pdf, expected_pdf = (
        model(df, cutoff).select(columns).sort(columns[:-1]).toPandas()
        for df in (events_df, history_df)
    )
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, rtol=1e-8)


def test_recommendations_ignore_plays_at_or_after_cutoff(spark, data_root, tmp_path):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    history_df = dataset.events.where(
        col("ts") < midnight_ms(queries.RECOMMENDATION_CUTOFF)
    )
    history_df.write.parquet(str(tmp_path / "staging_events.parquet"))
    dataset.catalogue.write.parquet(str(tmp_path / "staging_songs.parquet"))
    data_dirs = (dataset.folder, str(tmp_path))
    assert_same_rows(
        *(queries.recommend_songs(spark, path).collect() for path in data_dirs)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = queries.forecast_location_plays(spark, sample_dir).toPandas()
    assert (forecast_pdf.groupby("location").size() == 7).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    error, naive_error = (
        ((forecast_pdf[c] - forecast_pdf.actual) ** 2).sum()
        for c in ("forecast", "week_before")
    )
    assert error <= 0.9 * naive_error


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    plays = [
        make_event(location=location, ts=day * DAY_MS)
        for location, scale in (("", 1), ("Y", 3))
        for day in range(35)
        for _ in range(scale * (day % 7))
    ]
    forecast_pdf = forecast.forecast_location_plays(
        make_events_df(spark, *plays), date(1970, 1, 29)
    ).toPandas()
    assert (
        len(forecast_pdf) == 14
        and (forecast_pdf.actual == forecast_pdf.week_before).all()
    )
    assert forecast_pdf.forecast.tolist() == pytest.approx(forecast_pdf.actual.tolist())


def test_clustering_is_no_worse_than_six_hour_buckets(spark):
    rng = random.Random(7)
    plays = [
        make_event(
            userid=str(user),
            ts=round(rng.gauss(user % 24, 2)) * HOUR_MS + rng.randrange(3),
        )
        for user in range(96)
        for _ in range(12)
    ]
    actual = segments.cluster_listeners(
        make_events_df(spark, *plays, make_event(userid=""), make_event(ts=None))
    )
    actual = actual.toPandas().set_index("user_id").sort_index()
    plays_pdf = pd.DataFrame(plays)[["userid", "ts"]].drop_duplicates()
    hourly_counts = pd.crosstab(plays_pdf.userid, plays_pdf.ts // HOUR_MS % 24)
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    def compute_squared_distances(groups):
        return ((profiles - profiles.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        )

    assert actual.plays.tolist() == hourly_counts.sum(axis=1).tolist()
    assert actual.peak_hour.tolist() == hourly_counts.idxmax(axis=1).tolist()
    assert set(actual.segment) == {0, 1, 2, 3}
    assert actual.distance.tolist() == pytest.approx(
        compute_squared_distances(actual.segment).tolist()
    )
    assert (
        actual.distance.sum() <= compute_squared_distances(actual.peak_hour // 6).sum()
    )


def test_release_year_estimates_beat_global_median(spark, sample_dir):
    estimates_pdf = queries.estimate_release_year(spark, sample_dir).dropna().toPandas()
    years = connect(sample_dir).sql(load_sql("dated_catalogue")).df().year_no
    baseline_mae = (estimates_pdf.known_year - years[years > 0].median()).abs().mean()
    assert (
        estimates_pdf.known_year - estimates_pdf.estimated_year
    ).abs().mean() <= 0.6 * baseline_mae


def test_release_year_falls_back_from_artist_id_to_name_to_global_estimate(spark):
    other_songs = [song(artist_id="AR2", artist_name="Bob", year="2000")] * 9
    catalogue_df = make_catalogue_df(
        spark, song(year="1970"), song(year="0"), song(year="x"), *other_songs
    )
    new_songs_df = make_catalogue_df(
        spark,
        song(song_id="by id", artist_name="Bob", year="1"),
        song(song_id="by name", artist_id=None, artist_name=" ANN", year="0"),
        song(song_id="unknown", artist_id="", artist_name=None, year=None),
    )
    assert_same_rows(
        estimate_release_years(catalogue_df, new_songs_df).collect(),
        [("by id", 1970.0, 1), ("by name", 1970.0, None), ("unknown", 2000.0, None)],
    )


def test_recommendations_beat_popularity_baseline_on_held_out_plays(spark, sample_dir):
    recommended_pdf = queries.recommend_songs(spark, sample_dir).toPandas()
    plays_pdf = (
        connect(sample_dir).sql(load_sql("play_fact")).df().query("user_id != ''")
    )
    is_train = plays_pdf.start_time < midnight_ms(queries.RECOMMENDATION_CUTOFF)
    train_pairs, test_pairs = (
        set(zip(p.user_id, p.song_id))
        for p in (plays_pdf[is_train], plays_pdf[~is_train])
    )
    listener_counts = Counter(song_id for _, song_id in train_pairs)
    popular = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    baseline = set()
    for user in {user for user, _ in train_pairs}:
        candidates = (
            (user, song_id) for song_id in popular if (user, song_id) not in train_pairs
        )
        baseline.update(next(candidates) for _ in range(10))
    pairs = set(zip(recommended_pdf.user_id, recommended_pdf.song_id))
    assert (
        len(pairs) == len(recommended_pdf) == len(baseline) and not pairs & train_pairs
    )
    assert len(pairs & test_pairs) > len(baseline & test_pairs)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_best_blend", lambda preferences: (3, 0.75))
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 4)
    rng = random.Random(8)
    songs_by_user = {
        str(u): {int(40 * rng.random() ** 2) for _ in range(2 + u)} for u in range(25)
    }
    songs_by_user |= {"nearly all": set(range(38)), "all": set(range(40))}
    plays = [
        {
            "user_id": user,
            "song_id": f"S{n:02}",
            "artist_id": f"A{n % 6}",
            "start_time": n,
        }
        for user, songs in songs_by_user.items()
        for n in songs
    ]
    song_share = {
        n: count / len(plays)
        for n, count in Counter(p["start_time"] for p in plays).items()
    }

    def score(songs: set[int], n: int) -> float:
        artist_share = sum(
            value for other, value in song_share.items() if other % 6 == n % 6
        )
        discounted_count = max(sum(other % 6 == n % 6 for other in songs) - 0.75, 0)
        prior_weight = 3 + 0.75 * len({other % 6 for other in songs})
        return (
            (discounted_count + prior_weight * artist_share)
            / (len(songs) + 3)
            * song_share[n]
            / artist_share
        )

    actual = recommendations.recommend_songs(
        make_songplay_df(spark, plays * 2), k=3
    ).collect()
    for user, songs in songs_by_user.items():
        rows = sorted(row for row in actual if row.user_id == user)
        top_scores = sorted(
            (score(songs, n) for n in song_share if n not in songs), reverse=True
        )[:3]
        assert [row.score for row in rows] == pytest.approx(top_scores)
        assert [score(songs, int(row.song_id[1:])) for row in rows] == pytest.approx(
            top_scores
        )


@pytest.fixture(scope="module")
def three_genres(spark):
    """Build sessions that pick the user's genre 90% of the time, plus one isolated song."""
    rng, plays = random.Random(9), []
    for user in range(150):
        for step in range(12):
            item_id = f"{user % 3 if rng.random() < 0.9 else rng.randrange(3)}-{rng.randrange(15)}"
            session = {
                "user_id": str(user),
                "session_id": 1,
                "start_time": step * HOUR_MS // 5,
            }
            plays.append({**session, "song_id": item_id, "artist_id": item_id})
    plays.append({"user_id": "", "start_time": 0, "song_id": "x", "artist_id": "x"})
    return make_songplay_df(spark, plays)


def test_community_detection_recovers_synthetic_genres(three_genres):
    actual = detect_artist_communities(three_genres).collect()
    assert all(row.community_id[0] == row.artist_id[0] for row in actual)
    assert Counter(row.community_size for row in actual) == {15: 45, 1: 1}
