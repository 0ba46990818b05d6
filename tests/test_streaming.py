"""Check that streaming queries restarted after a mid-batch failure match the batch result."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.calendar import DAY_MS, MINUTE_MS
from playmart.registry import load_sql
from playmart.sources import files
from playmart.sources.store import DailyTable
from playmart.streaming import counts, queries, reactions, runner, visits
from tests.compare import assert_matches_sql
from tests.rows import make_event, make_events_df
from tests.stops import match_commit_marker_write, stopping_at


@pytest.mark.parametrize(
    "query, stop_in, definition",
    [
        (queries.stream_load_event_logs, "staging_events", "stream_load_event_logs"),
        (queries.stream_songplay, "songplay", "play_fact"),
        (queries.stream_upsert_users, "users", "stream_upsert_users"),
        (queries.stream_hourly_traffic, "hourly_traffic", "stream_hourly_traffic"),
        (queries.stream_trending_tracks, "trending_tracks", "stream_trending_tracks"),
        (queries.stream_gap_sessions, "visits", "stream_gap_sessions"),
        (queries.stream_play_reactions, "session_plays", "stream_play_reactions"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, monkeypatch, awkward_dir, query, stop_in, definition
):
    original_start, batch_ids = runner.start, []

    def fail_then_restart(name, stream, store, job, interval=None):
        def record_and_run_batch(store, load_no, batch_df):
            batch_ids.append(load_no)
            job(store, load_no, batch_df)

        with stopping_at(files, "write_text", match_commit_marker_write(stop_in, 1)):
            with pytest.raises(StreamingQueryException, match="Stop"):
                original_start(
                    name, stream, store, record_and_run_batch
                ).awaitTermination()
        return original_start(name, stream, store, record_and_run_batch)

    monkeypatch.setattr(runner, "start", fail_then_restart)
    result_df = query(spark, awkward_dir)
    assert batch_ids == [0, 1, 1, 2]
    assert_matches_sql(result_df.drop("songplay_id"), awkward_dir, load_sql(definition))


def test_new_files_are_read_once_and_events_deduplicated(spark, store, tmp_path):
    for events in (
        [make_event(ts=1)],
        [make_event(ts=1), make_event(ts=2, status=500)],
        [],
    ):
        make_events_df(spark, *events).write.parquet(str(tmp_path), mode="append")
        stream_df = runner.stream_events(spark, str(tmp_path), files_per_batch=10)
        runner.start(
            "traffic", stream_df, store, counts.count_hourly_traffic
        ).awaitTermination()
    traffic_df = DailyTable(store, counts.HOURLY_TRAFFIC).read()
    assert traffic_df.select("hour_start", "events", "plays", "errors").collect() == [
        (0, 2, 2, 1)
    ]


def test_late_event_merges_visits_across_days(spark, store):
    def process_batch(load_no, minutes):
        batch_df = make_events_df(
            spark, *(make_event(ts=minute * MINUTE_MS) for minute in minutes)
        )
        visits.track_visits(store, load_no, batch_df)
        rows = DailyTable(store, visits.VISITS).read().collect()
        spans = (
            (v.start_time // MINUTE_MS, v.end_time // MINUTE_MS, v.events) for v in rows
        )
        return sorted(spans)

    multi_day_minutes = range(1480, 6000, 30)
    unmerged_visits = [(1430, 1430, 1), (1480, 5980, 151), (9000, 9000, 1)]
    assert process_batch(0, [1430, *multi_day_minutes, 9000]) == unmerged_visits
    for _ in range(2):
        assert process_batch(1, [1455]) == [(1430, 5980, 153), (9000, 9000, 1)]
    unchanged_df = DailyTable(store, visits.VISITS).read().filter("events = 1")
    assert unchanged_df.first().load_no == 0


def test_reaction_is_relinked_when_more_recent_play_arrives_late(spark, store):
    def process_event(load_no, event):
        reactions.link_reactions(store, load_no, make_events_df(spark, event))
        return [
            link.song
            for link in DailyTable(store, reactions.PLAY_REACTIONS).read().collect()
        ]

    assert (
        process_event(0, make_event(ts=DAY_MS - 15 * MINUTE_MS - 1, song="too early"))
        == []
    )
    assert process_event(1, make_event(ts=DAY_MS, page="Like")) == [None]
    assert process_event(
        2, make_event(ts=DAY_MS - 15 * MINUTE_MS, song="yesterday")
    ) == ["yesterday"]
    assert process_event(3, make_event(ts=DAY_MS, song="same moment")) == [
        "same moment"
    ]
    assert process_event(4, make_event(ts=DAY_MS - 1, song="earlier")) == [
        "same moment"
    ]
