"""Inspect warehouse tables: schemas, row counts and sample rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    to_json,
)

from playmart.operators.constraints import count_violations, width_rules
from playmart.operators.joins import union_labelled
from playmart.operators.sampling import sample_rows
from playmart.schemas import WAREHOUSE_TABLES, Table, quarantine_of
from playmart.session import create_local_df
from playmart.sources.warehouse import Tables, Warehouse

SAMPLE_SIZE = 10


def row_counts(
    warehouse: Tables, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    row_count = count("*").alias("row_count")
    return union_labelled(
        "table_name", {t.name: warehouse.read(t).agg(row_count) for t in tables}
    )


def stored_and_quarantined_counts(
    warehouse: Tables, tables: Sequence[Table]
) -> DataFrame:
    """Return ``table_name``, ``rows_stored`` and ``rows_quarantined`` for each table."""

    def count_rows(table: Table) -> DataFrame:
        quarantined_count = (
            warehouse.read(quarantine_of(table)).agg(count("*")).scalar()
        )
        stored_count_df = warehouse.read(table).agg(count("*").alias("rows_stored"))
        return stored_count_df.withColumn("rows_quarantined", quarantined_count)

    return union_labelled(
        "table_name", {table.name: count_rows(table) for table in tables}
    )


def width_report(warehouse: Tables, table: Table, offered: DataFrame) -> DataFrame:
    """Report width violations in ``offered`` and the stored ``max_bytes`` per string column."""
    violations_df = count_violations(offered, width_rules(table))
    max_widths = [F.max(octet_length(name)).alias(name) for name in table.widths]
    widths_df = (
        warehouse.read(table)
        .agg(*max_widths)
        .unpivot([], None, "column_name", "max_bytes")
    )
    stats_df = violations_df.join(widths_df, "column_name").withColumn(
        "table_name", lit(table.name)
    )
    counts_df = stored_and_quarantined_counts(warehouse, [table])
    return stats_df.select(
        "table_name",
        "column_name",
        col("violations").alias("too_wide"),
        "max_bytes",
        *(
            counts_df.select(c).scalar().alias(c)
            for c in ("rows_stored", "rows_quarantined")
        ),
    )


def key_counts(
    warehouse: Tables, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return :func:`row_counts` plus the distinct ``key_count``, null for tables without a key."""

    def get_counts(table: Table) -> DataFrame:
        keys = count_distinct(table.key) if table.key else lit(None).cast("bigint")
        return warehouse.read(table).agg(
            count("*").alias("row_count"), keys.alias("key_count")
        )

    return union_labelled(
        "table_name", {table.name: get_counts(table) for table in tables}
    )


def describe(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per column with its catalog metadata and its table's row count."""
    column_metadata = [
        (table.name, position, name, data_type)
        for table in tables
        for position, (name, data_type) in enumerate(
            warehouse.read_by_bucket(table).dtypes, 1
        )
    ]
    ddl = "table_name string, position int, column_name string, data_type string"
    columns_df = create_local_df(warehouse.spark, column_metadata, ddl)
    return columns_df.join(row_counts(warehouse, tables), "table_name")


def sample_tables(
    warehouse: Tables,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Randomly sample each table: ``table_name``, ``sample_no``, ``table_rows``, ``row_json``."""

    def sample_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return sample_rows(df, sample_size, seed).select(
            col("position").alias("sample_no"),
            df.agg(count("*")).scalar().alias("table_rows"),
            to_json(struct(*table.columns)).alias("row_json"),
        )

    return union_labelled(
        "table_name", {table.name: sample_table(table) for table in tables}
    )
