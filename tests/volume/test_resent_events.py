from __future__ import annotations

from playmart.functions.calendar import DAY_MS
from playmart.maintenance import deliveries
from playmart.maintenance.blocklist import Blocklist
from playmart.schemas import STAGING_EVENTS
from playmart.session import create_local_df
from tests.compare import assert_same_rows
from tests.rows import make_catalogue_df, make_event, make_events_df
from tests.volume.spies import spy_on


def test_full_row_comparison_is_limited_to_days_with_new_events(
    spark, store, monkeypatch
):
    history = [make_event(ts=day * DAY_MS) for day in range(1, 7)]
    blocked_events = [make_event(ts=day * DAY_MS, userid="9") for day in range(1, 7)]
    new_events = [
        make_event(ts=6 * DAY_MS + 1),
        make_event(ts=6 * DAY_MS + 1),
        make_event(ts=None),
    ]
    live = deliveries.LiveWarehouse(store)
    live.stage("history", make_events_df(spark, *history), make_catalogue_df(spark))
    Blocklist(store).add(create_local_df(spark, [("9",)], "id string"))
    monkeypatch.setattr(live, "build", lambda: None)

    def count_full_rows(df, *_):
        return df.count() if "useragent" in df.columns else 0

    full_row_counts = spy_on(monkeypatch, deliveries, "lookup", count_full_rows)
    live.merge_events(
        "resent", make_events_df(spark, *history, *blocked_events, *new_events)
    )
    assert sum(full_row_counts) == 4
    expected_df = make_events_df(spark, *history, *new_events)
    assert_same_rows(live.read(STAGING_EVENTS).collect(), expected_df.collect())
