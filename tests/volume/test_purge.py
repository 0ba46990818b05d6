from __future__ import annotations

from playmart.maintenance.privacy import purge_closed_accounts
from playmart.schemas import STAGING_EVENTS
from tests.rows import make_event, make_events_df
from tests.test_plans import plan_of
from tests.volume.spies import spy_on


def test_purging_few_closed_accounts_does_not_shuffle_events(
    spark, warehouse, configure, monkeypatch
):
    plays = [
        make_event(userid=str(n), ts=n, song=str(7**n % 10**40)) for n in range(3000)
    ]
    warehouse.append(
        STAGING_EVENTS, make_events_df(spark, *plays, make_event(page="CloseAccount"))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    plans = spy_on(monkeypatch, warehouse, "rewrite", lambda table, df: plan_of(df))
    assert ("staging_events", 3001, 2999, 1) in purge_closed_accounts(
        warehouse
    ).collect()
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
