"""Column constraints, which Parquet tables declare but do not enforce.

The same rules can be used to quarantine invalid rows, fail a write, or count violations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    to_json,
    when,
)

from playmart.functions.columns import any_of, sum_where
from playmart.functions.text import parse_year
from playmart.schemas import Table


class Rule(NamedTuple):
    """A constraint. ``broken`` is true for rows that violate it and is never null."""

    reason: str
    column_name: str | None
    broken: Column


class ValidationResult(NamedTuple):
    """The valid rows, and the rejected rows in the quarantine table schema."""

    rows: DataFrame
    rejects: DataFrame


def required_rules(table: Table) -> list[Rule]:
    return [Rule("required", name, col(name).isNull()) for name in table.required]


def width_rule(name: str, max_bytes: int) -> Rule:
    return Rule("width", name, col(name).isNotNull() & (octet_length(name) > max_bytes))


def width_rules(table: Table) -> list[Rule]:
    return [width_rule(name, max_bytes) for name, max_bytes in table.widths.items()]


def year_rule() -> Rule:
    return Rule(
        "integer", "year", col("year").isNotNull() & parse_year("year").isNull()
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    return any_of(rule.broken for rule in rules)


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return a struct of ``reason`` and ``column_name`` for the first violated rule, or null."""
    violations = [
        when(
            rule.broken,
            struct(
                lit(rule.reason).alias("reason"),
                lit(rule.column_name).cast("string").alias("column_name"),
            ),
        )
        for rule in rules
    ]
    return coalesce(*violations)


def validate(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Split ``df`` into rows that satisfy all rules and rejected rows."""
    violation = first_violation(rules)
    rejects = df.filter(violates_any(rules)).select(
        lit(None).cast("string").alias("file_path"),
        violation["reason"].alias("reason"),
        violation["column_name"].alias("column_name"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )
    # Rebalance to avoid small files, since each task produces only a few rejects.
    return ValidationResult(df.filter(~violates_any(rules)), rejects.hint("rebalance"))


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``df`` with a lazy check that fails any action if a row violates a rule."""
    message = concat(lit("constraint violated: "), to_json(first_violation(rules)))
    return df.filter(when(violates_any(rules), raise_error(message)).otherwise(True))


def count_violations(
    df: DataFrame, rules: Sequence[Rule], weight: Column | int = 1
) -> DataFrame:
    """Count the violations of each rule in a single pass.

    Returns one row per rule: ``column_name``, ``rule``, ``checked_rows`` and ``violations``.
    ``weight`` is the number of rows that each input row represents.
    """
    rule_counts = [
        struct(
            lit(rule.column_name).alias("column_name"),
            lit(rule.reason).alias("rule"),
            sum_where(lit(True), weight).alias("checked_rows"),
            sum_where(rule.broken, weight).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(array(*rule_counts).alias("findings")).select(inline("findings"))
