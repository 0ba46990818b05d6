from __future__ import annotations

from playmart.operators import similarity
from playmart.session import create_local_df
from tests.volume.spies import spy_on


def test_prunes_pairs_sharing_only_frequent_items_and_matches_large_sets(
    spark, monkeypatch
):
    item_sets = {n: {0, 1, 2, 3, *range(100 * n, 100 * n + 8)} for n in range(1, 41)}
    item_sets |= {50: set(range(9000, 9020)), 51: set(range(9000, 9021))}
    rows = [(set_id, item) for set_id, items in item_sets.items() for item in items]
    memberships_df = create_local_df(spark, rows, "who int, item int")
    monkeypatch.setattr(similarity, "_ITEMS_IN_ONE_TASK", 20, raising=False)
    candidate_counts = spy_on(
        monkeypatch, similarity, "_verified", lambda pairs_df, *_: pairs_df.count()
    )
    result_df = similarity.find_similar_sets(memberships_df, "who", ["item"], 0.5)
    assert result_df.collect() == [(50, 51, 20, 20 / 21)]
    assert candidate_counts[0] < 10
