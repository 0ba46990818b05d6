"""Strict parsing of raw JSON records into the typed columns of a table.

Spark's JSON reader is too permissive for a warehouse load. It keeps the first of two objects on a
line and only validates the columns that a query reads, yet it rejects quoted numbers. Records are
therefore read as text, parsed once into strings, then cast and validated column by column.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playmart.functions.columns import with_pushdown_barrier, present
from playmart.functions.text import is_blank, parse_as
from playmart.operators.constraints import Rule, first_violation, width_rule
from playmart.schemas import Table

BLANK = "blank"

_SENTINEL = "__seal__"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_KEY_PATH = re.compile(r"\$(?:\['([^']+)'\]|\.(\w+))(.*)")
# Maps each column type to a regex matching the JSON variant types it accepts.
_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}


class JsonColumn(NamedTuple):
    """An optional column extracted from a JSON path such as ``$.trial.group`` or ``$.tags[0]``."""

    name: str
    kind: str
    path: str

    @property
    def value(self) -> Column:
        """The value extracted from ``record``, or null if missing or of the wrong JSON type."""
        variant = try_variant_get(try_parse_json("record"), self.path, "variant")
        type_matches = schema_of_variant(variant).rlike(f"^({_JSON_TYPES[self.kind]})")
        return when(type_matches, variant.try_cast(self.kind))


def extract_json_paths(raw_df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add ``is_object`` and one string column per named JSON path, extracted from ``record``.

    Paths start with ``$['key']`` or ``$.key`` and may reference nested values. Keys are
    case-sensitive. Missing keys and JSON nulls return null, and numbers are returned as strings.
    """
    path_parts = {name: _split_key_path(path) for name, path in paths.items()}
    keys = list(dict.fromkeys([_SENTINEL, *(key for key, _ in path_parts.values())]))
    columns = {}
    for name, (key, subpath) in path_parts.items():
        field = col(f"_members.m{keys.index(key)}")
        columns[name] = get_json_object(field, f"${subpath}") if subpath else field
    parsed_df = _with_top_level_fields(raw_df, keys)
    return parsed_df.withColumns({"is_object": present("_members"), **columns}).drop(
        "_members"
    )


def parse_records(
    raw_df: DataFrame, table: Table, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse raw records, adding the columns of ``table`` plus ``reason`` and ``column_name``.

    JSON paths map to columns by position. If ``paths`` is omitted, each column is read from the
    top-level key with the same name.

    ``reason`` is null for valid records, whose raw text is dropped to save space. Otherwise it is
    ``blank``, ``syntax``, or ``type`` or ``width`` for the first column that fails validation.
    """
    if paths is None:
        paths = [f"$['{name}']" for name in table.columns]
    if len(paths) != len(table.columns):
        raise ValueError(
            f"{table.name} has {len(table.columns)} columns, got {len(paths)} paths"
        )

    text_cols = {name: f"_text_{name}" for name in table.columns}
    rules = [
        Rule(BLANK, None, is_blank("record")),
        Rule("syntax", None, ~col("is_object")),
    ]
    for name, dtype in table.columns.items():
        if dtype != "string":
            rules.append(
                Rule("type", name, col(text_cols[name]).isNotNull() & isnull(name))
            )
        elif name in table.widths:
            rules.append(width_rule(name, table.widths[name]))

    violation = col("_fault")
    return (
        extract_json_paths(raw_df, dict(zip(text_cols.values(), paths)))
        .withColumns(
            {c: parse_as(text_cols[c], dtype) for c, dtype in table.columns.items()}
        )
        .withColumn("_fault", with_pushdown_barrier(first_violation(rules)))
        .withColumn("record", when(violation.isNotNull(), make_valid_utf8("record")))
        .select(*raw_df.columns, *table.columns, "_fault.reason", "_fault.column_name")
    )


def is_valid_record() -> Column:
    """Return a predicate matching parsed records that passed validation."""
    return col("reason").isNull()


def is_invalid_record() -> Column:
    """Return a predicate matching non-blank parsed records that failed validation."""
    return col("reason").isNotNull() & (col("reason") != BLANK)


def bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records, rebalanced to avoid writing one small file per task."""
    return parsed_df.filter(is_invalid_record()).hint("rebalance")


def _with_top_level_fields(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_members`` struct with each top-level key's string value in fields m0, m1, etc.

    The struct is null unless the record is exactly one JSON object. To check this, the record is
    wrapped in an array, followed by a sentinel object containing its hash. The sentinel is parsed
    as the second element only if the record has no unclosed delimiters or trailing content.
    """
    checksum = xxhash64("record").cast("string")
    wrapped = concat(
        lit('{"items":['), "record", lit(f',{{"{_SENTINEL}":'), checksum, lit("}]}")
    )
    item_schema = StructType([StructField(key, StringType()) for key in keys])
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )
    parsed_df = raw_df.withColumn(
        "_json", with_pushdown_barrier(from_json(wrapped, schema, _STRICT_JSON))
    )
    items = col("_json.items")
    is_single_object = (
        col("_json.corrupt").isNull()
        & (get(items, 1)[_SENTINEL] == checksum)
        & is_valid_utf8("record")
    )
    # Spark field names are case-insensitive, unlike JSON keys, so switch to positional names.
    positional_schema = StructType(
        [StructField(f"m{i}", StringType()) for i in range(len(keys))]
    )
    fields = when(is_single_object, get(items, 0)).cast(positional_schema)
    return parsed_df.withColumn("_members", fields).drop("_json")


def _split_key_path(path: str) -> tuple[str, str]:
    match = _KEY_PATH.fullmatch(path)
    if not match:
        raise ValueError(f"a key path must start with $['key'] or $.key, got {path!r}")
    return match[1] or match[2], match[3]
