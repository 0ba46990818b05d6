"""String parsing and normalization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_extract, trim, when

from playmart.functions.columns import ColumnOrName, as_column

# Stricter than Spark's casts, which also accept values such as '1f', 'NaN' and '7\t'.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOATING_TYPES = ("float", "double")


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as the Spark SQL type ``data_type``, returning null if invalid.

    Integers must be digits with an optional sign and fit the type. Floats must be finite.
    """
    text = as_column(text)
    value = text.try_cast(data_type)
    if data_type in _INTEGER_TYPES:
        return when(text.rlike(_INTEGER_PATTERN), value)
    if data_type in _FLOATING_TYPES:
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return value


def parse_year(text: ColumnOrName) -> Column:
    """Trim and parse a catalogue year as an integer, returning null if invalid."""
    return parse_as(trim(text), "int")


def known_year(text: ColumnOrName) -> Column:
    """Like :func:`parse_year`, but null unless positive, as the catalogue uses 0 for unknown."""
    year = parse_year(text)
    return when(year > 0, year)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(as_column(text) != "", as_column(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for empty or whitespace-only strings."""
    return ~as_column(text).rlike(r"(?U)\S")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text, preserving accents."""
    return lower(trim(text))


def extract_platform(user_agent: ColumnOrName) -> Column:
    """Extract the first parenthesized token of a user agent, or null if there is none."""
    user_agent = as_column(user_agent)
    return when(user_agent.contains("("), regexp_extract(user_agent, r"\(([^;)]*)", 1))
