"""Encode the paths of archived records as file names, and decode them.

Any string is a valid path. Characters that a file system or Spark would reject, treat as hidden or
misinterpret are percent-encoded. ``%-`` represents an empty path segment, and ``%/`` continues a
segment that is too long.

A long log may be split into part files. ``<name>.after-line-<n>`` holds the file ``<name>``
starting at line n + 1. Names without a ``.json`` extension always get this suffix, so they are not
mistaken for compressed files and cannot collide with directory names, whose dots are escaped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

_PART_SUFFIX = ".after-line-"
_PART = rf"{re.escape(_PART_SUFFIX)}(\d{{1,19}})\z"
_LONG_PATH_BYTES = 200
# Matches short paths that need no escaping. Invalid UTF-8 is matched as U+FFFD.
_SAFE_PATH = r"\A(?:(?!_)[^%:\x00\x{FFFD}/.]++/)*+(?![._])[^%:\x00\x{FFFD}/]++\z"


def encode_stored_name(path: Column, line_offset: Column) -> Column:
    """Return the stored name for the part of file ``path`` that starts after ``line_offset`` lines.

    Escaping a path costs about as much as parsing a record, so safe paths skip it.
    """

    def add_part_suffix(name: Column) -> Column:
        omit_suffix = (line_offset == 0) & name.endswith(".json")
        return when(omit_suffix, name).otherwise(
            concat(name, lit(_PART_SUFFIX), line_offset)
        )

    is_safe = (octet_length(path) <= _LONG_PATH_BYTES) & path.rlike(_SAFE_PATH)
    return when(is_safe, add_part_suffix(path)).otherwise(
        add_part_suffix(_escape_path(path))
    )


def decode_original_path(name: Column, escaped: bool) -> Column:
    """Return a stored name's original path. Only restored directories have ``escaped`` names."""
    path = regexp_replace(name, _PART, "")
    return unquote(regexp_replace(path, "%[/-]", "")) if escaped else path


def part_line_offset(name: Column) -> Column:
    """Return the number of lines that precede this part in the original file."""
    return coalesce(
        nullif(regexp_extract(name, _PART, 1), lit("")).cast("long"), lit(0)
    )


def unquote(text: Column) -> Column:
    """Decode percent-encoded text. Malformed input is returned unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def _escape_path(path: Column) -> Column:
    name = regexp_replace(path, "%", "%25")
    name = regexp_replace(regexp_replace(name, ":", "%3A"), r"\x00", "%00")
    split_name = regexp_replace(name, "([^/]{50})(?=[^/])", "$1%/")
    name = when(octet_length(name) > _LONG_PATH_BYTES, split_name).otherwise(name)
    name = regexp_replace(name, r"(?<=\A|/)(?=/|\z)", "%-")
    name = regexp_replace(name, r"(?<=\A|/)_", "%5F")
    return regexp_replace(name, r"(?<=\A|/)\.|\.(?=[^/]*/)", "%2E")
