from __future__ import annotations

import pytest

from playmart.maintenance.ledger import EventLedger, to_ledger_entries
from playmart.plans import star
from playmart.session import materialize
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.test_plans import plan_of


@pytest.mark.parametrize(
    "limit, join",
    [("-1", "ShuffledHash"), ("100b", "ShuffledHash"), ("1MB", "BroadcastHash")],
)
def test_match_plays_uses_hash_join_without_sort(spark, configure, limit, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    plays_df = star.extract_plays(
        make_events_df(spark, make_event(), make_event(song="Unlisted"))
    )
    joined_df = star.match_plays(
        plays_df, materialize(make_catalogue_df(spark, song()), as_table=True)
    )
    assert join in plan_of(joined_df) and "Sort" not in plan_of(joined_df)
    assert dict(joined_df.select("song", "song_id").collect()) == {
        "Alpha": "SO1",
        "Unlisted": None,
    }


def test_ledger_rewrite_preserves_input_partitioning(spark, store):
    ledger = EventLedger(store, "seen")
    ledger.admit(
        0,
        [0],
        to_ledger_entries(
            make_events_df(spark, *(make_event(ts=ts) for ts in range(8)))
        ),
    )
    ledger.rewrite(ledger.read().repartition(2))
    assert len(ledger.read().inputFiles()) == 2 and ledger.read([0]).count() == 8
