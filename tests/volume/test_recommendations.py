from __future__ import annotations

from playmart.learning import recommendations
from tests.rows import make_songplay_df
from tests.volume.spies import spy_on


def test_rank_lookups_are_bounded_by_artist_song_count(spark, monkeypatch):
    def count_rank_lookups(df, lookup_df, on, *_, **__):
        return df.count() if "artist_rank" in on else 0

    plays = [
        dict(user_id=n, song_id=f"S{n}", artist_id="A", start_time=1) for n in "12"
    ]
    lookup_counts = spy_on(monkeypatch, recommendations, "lookup", count_rank_lookups)
    result_df = recommendations.recommend_songs(make_songplay_df(spark, plays)).select(
        "user_id", "song_id"
    )
    assert sorted(result_df.collect()) == [("1", "S2"), ("2", "S1")]
    assert sum(lookup_counts) == 4
