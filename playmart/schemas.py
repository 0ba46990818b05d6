"""Warehouse table definitions: columns, constraints and physical layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Maximum length of staging string columns, in UTF-8 bytes.
TEXT_WIDTH = 1024
USER_AGENT_WIDTH = 65535


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        columns: Mapping of column name to Spark SQL type, in schema order.
        key: Primary key column. Uniqueness is audited, not enforced.
        key_is_generated: Whether rows without a key are assigned a surrogate key on write.
        required: Non-nullable columns.
        widths: Maximum length of each string column, in UTF-8 bytes.
        placed_by: Column to bucket by in a bucketed warehouse.
        sorted_by: Column to sort each file by in a bucketed warehouse.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    key_is_generated: bool = False
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    placed_by: str | None = None
    sorted_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for readers and ``CREATE TABLE``."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this table definition with ``columns`` appended."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)


def _text_widths(columns: Mapping[str, str]) -> dict[str, int]:
    return {name: TEXT_WIDTH for name, dtype in columns.items() if dtype == "string"}


_EVENT_COLUMNS = {
    "artist": "string",
    "auth": "string",
    "firstname": "string",
    "gender": "string",
    "iteminsession": "int",
    "lastname": "string",
    "length": "float",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionid": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "useragent": "string",
    "userid": "string",
}

_CATALOGUE_COLUMNS = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_latitude": "float",
    "artist_longitude": "float",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": "float",
    "year": "string",
}

STAGING_EVENTS = Table(
    "staging_events",
    _EVENT_COLUMNS,
    widths={**_text_widths(_EVENT_COLUMNS), "useragent": USER_AGENT_WIDTH},
    placed_by="song",
    sorted_by="page",
)

STAGING_SONGS = Table(
    "staging_songs",
    _CATALOGUE_COLUMNS,
    widths=_text_widths(_CATALOGUE_COLUMNS),
    placed_by="title",
)

SONGPLAY = Table(
    "songplay",
    {
        "songplay_id": "bigint",
        "start_time": "bigint",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key="songplay_id",
    key_is_generated=True,
    required=("start_time", "user_id", "song_id", "artist_id"),
    placed_by="user_id",
    sorted_by="location",
)

USERS = Table(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="user_id",
    required=("user_id",),
    placed_by="user_id",
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key="song_id",
    required=("song_id",),
    placed_by="song_id",
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key="artist_id",
    required=("artist_id",),
)

TIME = Table(
    "time",
    {
        "start_time": "bigint",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
    required=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAY, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# JSON keys that are camelCase in the activity log. All other keys match their column names.
_CAMEL_CASE_KEYS = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)
_LOG_KEY_BY_COLUMN = {key.lower(): key for key in _CAMEL_CASE_KEYS}

EVENT_KEYS = tuple(_LOG_KEY_BY_COLUMN.get(name, name) for name in _EVENT_COLUMNS)
EVENT_PATHS = tuple(f"$['{key}']" for key in EVENT_KEYS)


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table definition for records rejected from ``table``.

    ``record`` holds the raw text read from ``file_path``, or a derived row serialized as JSON.
    """
    return Table(
        f"{table.name}_quarantine",
        {
            "file_path": "string",
            "reason": "string",
            "column_name": "string",
            "record": "string",
        },
    )
