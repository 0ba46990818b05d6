"""Test that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, lit, when

from playmart.analytics import queries, sketches
from playmart.functions.calendar import DAY_MS
from playmart.registry import load_sql
from tests.compare import assert_matches_sql, connect


def test_small_audiences_are_exact_and_include_empty_user_id(spark, awkward_dir):
    estimated_df = queries.approx_artist_audience(spark, awkward_dir)
    assert_matches_sql(estimated_df, awkward_dir, load_sql("exact_artist_audience"))


def test_large_audience_has_bounded_error_and_sketch_size(spark):
    plays_df = spark.range(400_000).select(
        lit("AR1").alias("artist_id"),
        (col("id") % 100_001).cast("string").alias("user_id"),
        (col("id") % 4 * 10 * DAY_MS).alias("start_time"),
    )
    sketches_df = sketches.build_daily_audience_sketches(plays_df)
    assert sketches_df.agg(F.max(length("audience"))).first()[0] <= 9000
    for row in sketches.estimate_artist_audience(sketches_df).collect():
        assert row.plays == 400_000 and abs(row.users - 100_001) <= 5000


def test_quantiles_are_observed_durations_within_rank_error(spark):
    sessions_df = spark.range(0, 30_000, numPartitions=4).select(
        lit("1").alias("userid"),
        col("id").alias("sessionid"),
        explode(array(lit(0), lit(0), lit(None), (col("id") + 1) * 7)).alias("ts"),
    )
    rows = sketches.estimate_session_quantiles(sessions_df).collect()
    assert [row.percent for row in rows] == [25, 50, 75, 90, 99]
    for row in rows:
        rank, remainder = divmod(row.duration_ms, 7)
        assert (
            row.sessions == 30_000
            and remainder == 0
            and abs(rank - 300 * row.percent) <= 16
        )


def test_finds_heavy_hitters_when_track_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    title = (
        when(row_id % 3 == 0, 'a "hit", \\ \U0001f319')
        .when(row_id < 460, "early")
        .when(row_id % 990 == 1, "steady")
        .when(row_id % 3000 == 2, "minor")
        .otherwise(row_id.cast("string"))
    )
    plays_df = spark.range(0, 300_000, numPartitions=4).select(
        lit("NextSong").alias("page"), lit("").alias("artist"), title.alias("song")
    )
    exact_counts = dict(plays_df.groupBy("song").count().filter("count > 1").collect())
    actual = sketches.find_frequent_tracks(plays_df).collect()
    assert {row.song for row in actual} == {
        title for title, n in exact_counts.items() if n > 300
    }
    assert len(actual) == 3
    for row in actual:
        assert (
            row.total_plays == 300_000
            and abs(row.plays - exact_counts[row.song]) <= 150
        )


def test_similar_listeners_have_high_recall_and_exact_metrics(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = set(
        connect(data_dir).sql(load_sql("exact_similar_listeners")).fetchall()
    )
    actual = {
        tuple(row)
        for row in queries.approx_similar_listeners(spark, data_dir).collect()
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 0
