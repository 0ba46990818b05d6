"""Prevent purged accounts from being re-ingested when their records are redelivered."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, sha2, unhex

from playmart.operators.joins import lookup
from playmart.schemas import Table
from playmart.sources.store import AppendTable, Store

_DIGEST_COLUMN = "account_digest"
# Quarantined records may not be valid JSON, so the user id is extracted with a regex.
_USER_ID_PATTERN = r'"(?:userId|userid|user_id)"\s*:\s*"?([^",}]*)'

PURGED_ACCOUNTS = Table("purged_accounts", {_DIGEST_COLUMN: "binary"})


class Blocklist:
    """Accounts whose rows are blocked from being ingested into a store.

    Only a SHA-256 digest of each user id is stored. Short ids can be brute-forced from their
    digests, so this table needs the same access controls as the others.
    """

    def __init__(self, store: Store):
        self._table = AppendTable(store, PURGED_ACCOUNTS)

    def add(self, user_ids: DataFrame) -> None:
        """Block the ids in the single-column DataFrame ``user_ids``. This is idempotent."""
        digests = (
            user_ids.select(_digest(user_ids[0]).alias(_DIGEST_COLUMN))
            .dropna()
            .distinct()
        )
        new_digests = digests.join(self._table.read(), _DIGEST_COLUMN, "left_anti")
        if not new_digests.isEmpty():
            self._table.append(self._table.last_load() + 1, new_digests)

    def admitted(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of blocked accounts. The join is skipped until the first purge."""
        user_id = extract_user_id(df.columns)
        if user_id is None or not self._table.loads():
            return df
        hashed = df.withColumn(_DIGEST_COLUMN, _digest(user_id))
        return lookup(hashed, self._table.read(), [_DIGEST_COLUMN], "left_anti").drop(
            _DIGEST_COLUMN
        )


def extract_user_id(columns: Collection[str]) -> Column | None:
    """Return the user id expression for a table with these columns, or None if there is none."""
    for name in ("user_id", "userid"):
        if name in columns:
            return col(name)
    return (
        regexp_extract("record", _USER_ID_PATTERN, 1) if "record" in columns else None
    )


def _digest(user_id: Column) -> Column:
    return unhex(sha2(user_id, 256))
