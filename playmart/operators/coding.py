"""Hashing and dictionary encoding of long strings to reduce shuffle size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
)

from playmart.operators.ranking import count_by

CODEBOOK_SIZE = 1000

_MAX_ENCODED_VALUE_BYTES = 512


def hash_columns(*names: str) -> Column:
    """Hash the string columns together with SHA-256, truncated to 128 bits; null if any is null."""
    parts = (
        part for name in names for part in (octet_length(name), lit(":"), col(name))
    )
    return unhex(substring(sha2(concat(*parts), 256), 1, 32))


@dataclass(frozen=True)
class Codebook:
    """A dictionary encoding of the most frequent values (``texts``) in ``columns``.

    Values outside the dictionary are left unchanged.
    """

    columns: Sequence[str]
    texts: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], size: int = CODEBOOK_SIZE
    ) -> Codebook:
        values = df.select(explode(array(*columns)).alias("text"))
        short_values = values.filter(octet_length("text") <= _MAX_ENCODED_VALUE_BYTES)
        top_values = (
            count_by(short_values, ["text"], "n").orderBy(desc("n"), "text").limit(size)
        )
        return cls(columns, [row.text for row in top_values.collect()])

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each value found in the dictionary with null and add its code in a new column."""
        codes = {
            _code_column_name(name): array_position(self._array, col(name))
            for name in self.columns
        }
        unencoded = {
            name: when(col(_code_column_name(name)) == 0, col(name))
            for name in self.columns
        }
        return df.withColumns(codes).withColumns(unencoded)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the values replaced by :meth:`encode` and drop the code columns."""
        decoded = {
            name: coalesce(
                name, get(self._array, col(_code_column_name(name)).cast("int") - 1)
            )
            for name in self.columns
        }
        return df.withColumns(decoded).drop(*map(_code_column_name, self.columns))

    @property
    def _array(self) -> Column:
        return from_json(lit(json.dumps(list(self.texts))), "array<string>")


def _code_column_name(name: str) -> str:
    return f"_code_{name}"
