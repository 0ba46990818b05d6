"""Data deletion for listeners who closed their accounts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from playmart.functions.columns import sum_where
from playmart.functions.events import CLOSE_ACCOUNT_PAGE, is_listener
from playmart.maintenance.blocklist import Blocklist, extract_user_id
from playmart.maintenance.history import LEVEL_HISTORY
from playmart.maintenance.staged import StagingTable
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by
from playmart.schemas import SONGPLAY, STAGING_EVENTS, USERS, Table, quarantine_of
from playmart.session import materialize, run_concurrently, create_local_df
from playmart.sources.store import LoadedTable, Store
from playmart.sources.warehouse import Warehouse

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, accounts bigint"
)


def purge_closed_accounts(warehouse: Warehouse) -> DataFrame:
    """Delete all rows for closed accounts from the event, play and user tables.

    Returns ``table_name``, ``rows_before``, ``rows_after`` and the number of closed ``accounts``
    found per table. Events are purged last because they identify the closed accounts, so an
    interrupted purge can be completed by rerunning it. The level history is also purged, as are
    quarantined rows from which a user id can be extracted.
    """
    tables = [
        SONGPLAY,
        USERS,
        LEVEL_HISTORY,
        *map(quarantine_of, (STAGING_EVENTS, SONGPLAY)),
    ]
    for table in (STAGING_EVENTS, *tables):
        warehouse.finish_rewrite(table)
    closed_accounts = _materialize_closed_accounts(warehouse.read(STAGING_EVENTS))

    def purge(table: Table) -> tuple:
        rewrite = partial(warehouse.rewrite, table)
        rows_before, _, account_count = _purge(
            closed_accounts, warehouse.read(table), rewrite
        )
        rows_after = warehouse.read(table).count() if account_count else rows_before
        return table.name, rows_before, rows_after, account_count

    songplay, users, *_ = run_concurrently(
        warehouse.spark, [partial(purge, t) for t in tables]
    )
    return create_local_df(
        warehouse.spark, [purge(STAGING_EVENTS), songplay, users], _REPORT_SCHEMA
    )


def purge_store(store: Store, events: DataFrame | None = None) -> DataFrame:
    """Like :func:`purge_closed_accounts`, for every table in a store that contains user ids.

    Closed accounts are identified from ``events``, which defaults to the store's staged events.
    They are added to the :class:`Blocklist` first, so later deliveries and repairs cannot
    reintroduce them.

    Superseded files written by this run are deleted immediately. Those from earlier runs are no
    longer read, but still contain the purged rows until the table's ``obsolete_folders()`` are
    deleted. Both row counts come from the scan for closed accounts; tables are not read back
    after the rewrite.
    """
    staged_events = StagingTable.events(store).rows
    closed_accounts = _materialize_closed_accounts(
        staged_events.read() if events is None else events
    )
    Blocklist(store).add(closed_accounts)

    def purge(table: LoadedTable) -> tuple:
        counts = _purge(closed_accounts, table.read(), table.rewrite)
        store.remove_replaced(table.table.name)
        return table.table.name, *counts

    purge_tasks = [
        partial(purge, table)
        for table in store.tables()
        if table.folder != staged_events.folder
        and extract_user_id(table.table.columns) is not None
    ]
    report_rows = run_concurrently(store.spark, purge_tasks)
    return create_local_df(
        store.spark, [purge(staged_events), *report_rows], _REPORT_SCHEMA
    )


def _materialize_closed_accounts(events: DataFrame) -> DataFrame:
    """Materialize closed account ids with a known size, so a small list can be broadcast."""
    closures = events.filter(is_listener() & (col("page") == CLOSE_ACCOUNT_PAGE))
    return materialize(
        closures.selectExpr("userid AS closed_id").distinct(), as_table=True
    )


def _purge(
    closed_accounts: DataFrame, df: DataFrame, rewrite: Callable[[DataFrame], None]
) -> tuple[int, int, int]:
    """Purge one table and return its row counts before and after, and the closed account count."""
    df = df.withColumn("_user", extract_user_id(df.columns))
    rows_before, rows_after, account_count = (
        count_by(df, ["_user"], "n")
        .join(closed_accounts, col("_user") == col("closed_id"), "left")
        .agg(
            coalesce(F.sum("n"), lit(0)),
            sum_where(isnull("closed_id"), "n"),
            count("closed_id"),
        )
        .first()
    )
    if account_count:
        rewrite(lookup(df, closed_accounts.toDF("_user"), ["_user"], "left_anti"))
    return rows_before, rows_after, account_count
