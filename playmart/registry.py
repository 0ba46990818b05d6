"""Discovery of the built-in queries and their reference SQL.

A query is a public function ``(spark, data_dir) -> DataFrame`` in one of the modules below. If it
can be expressed in SQL, ``sql/<name>.sql`` next to that module holds an unoptimized reference
implementation in the DuckDB dialect. The tests validate each query against its reference.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "playmart.plans.queries",
    "playmart.quality.queries",
    "playmart.maintenance.queries",
    "playmart.analytics.queries",
    "playmart.streaming.queries",
    "playmart.learning.queries",
    "playmart.plans.steps",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in map(importlib.import_module, QUERY_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _sql_files()


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing ``{{other}}`` with that file as a subquery."""
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
