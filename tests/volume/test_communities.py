from __future__ import annotations

from playmart.learning.scenes import detect_artist_communities
from playmart.operators import communities
from tests.rows import make_songplay_df
from tests.volume.spies import counted, spy_on


def test_fact_table_is_computed_once_and_edges_are_cached(spark, monkeypatch):
    plays = [
        dict(user_id="1", session_id=n // 2, start_time=n, artist_id=str(n))
        for n in range(4)
    ]
    fact_df, rows_computed = counted(make_songplay_df(spark, plays))
    cached_flags = spy_on(
        monkeypatch,
        communities,
        "_best_communities",
        lambda edges_df, *_: edges_df.is_cached,
    )
    result_df = detect_artist_communities(fact_df).select("artist_id", "community_id")
    assert dict(result_df.collect()) == {"0": "0", "1": "0", "2": "2", "3": "2"}
    assert rows_computed.value == 4 and cached_flags and all(cached_flags)
