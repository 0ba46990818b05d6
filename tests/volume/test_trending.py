from __future__ import annotations

from playmart.sources.store import DailyTable
from playmart.streaming import counts
from tests.rows import make_event, make_events_df
from tests.volume.spies import spy_on


def test_ranking_prunes_long_tail_but_keeps_steadily_played_track(
    spark, store, monkeypatch
):
    hit_plays = [make_event(song=f"Hit {n}", ts=0) for n in range(10)] * 8
    steady_plays = [
        make_event(song="Always", ts=step * counts.CHART_STEP_MS) for step in range(4)
    ] * 2
    later_plays = [
        make_event(song=f"Late {n}", ts=3 * counts.CHART_STEP_MS) for n in range(10)
    ] * 5
    tail_plays = [make_event(song=f"Tail {n}", ts=0) for n in range(30)]

    def count_tail_rows(df, *_):
        return df.filter("song LIKE 'Tail%'").count()

    ranked_tail_counts = spy_on(monkeypatch, counts, "top_k_per_group", count_tail_rows)
    counts.chart_trending_tracks(
        store,
        0,
        make_events_df(spark, *hit_plays, *steady_plays, *later_plays, *tail_plays),
    )
    chart_df = (
        DailyTable(store, counts.TRENDING_TRACKS).read().filter("period_start = 0")
    )
    expected = [("Always", 8), *((f"Hit {n}", 8) for n in range(9))]
    assert chart_df.orderBy("position").select("song", "plays").collect() == expected
    assert ranked_tail_counts == [0]
