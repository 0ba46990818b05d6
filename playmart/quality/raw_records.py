"""Checks on raw JSON records that report issues for the upstream producer to fix."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    datediff,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
)

from playmart.functions.calendar import utc_date
from playmart.functions.columns import present
from playmart.functions.text import parse_as
from playmart.operators.ranking import count_by
from playmart.schemas import Table
from playmart.sources.json_records import (
    is_invalid_record,
    parse_records,
    extract_json_paths,
)


def find_load_errors(
    raw_df: DataFrame, table: Table, paths: Sequence[str] | None = None
) -> DataFrame:
    """Return the location, reason and first invalid column of records ``table`` would reject."""
    invalid_records = parse_records(raw_df, table, paths).filter(is_invalid_record())
    return invalid_records.select("file_path", "line_no", "reason", "column_name")


def detect_schema_drift(raw_df: DataFrame, expected_keys: Collection[str]) -> DataFrame:
    """List each top-level key and JSON type with its count, first file and whether it is expected.

    This surfaces unknown or incorrectly cased keys, which the loader silently ignores.
    """
    json_objects = extract_json_paths(raw_df, {}).filter("is_object")
    parsed = json_objects.select("file_path", try_parse_json("record").alias("object"))
    exploded = parsed.lateralJoin(
        raw_df.sparkSession.tvf.variant_explode(col("object").outer())
    )
    group_keys = [col("key").alias("json_key"), _json_type("value").alias("json_type")]
    # Pre-aggregate per file with a hash aggregate; min() on a string would sort every exploded row.
    return (
        count_by(exploded, ["file_path", *group_keys], "records")
        .groupBy("json_key", "json_type")
        .agg(F.sum("records").alias("records"), F.min("file_path").alias("first_file"))
        .withColumn("expected", col("json_key").isin(list(expected_keys)))
    )


def arrival_delays(log_lines: DataFrame) -> DataFrame:
    """Count ``events`` by ``arrival_day`` and ``days_late``.

    The arrival day is parsed from the log file name. The result shows how far back late-arriving
    data goes, and therefore how long daily totals can keep changing.
    """
    event_times = extract_json_paths(log_lines, {"ts": "$.ts"}).withColumn(
        "ts", parse_as("ts", "bigint")
    )
    arrival_day = regexp_extract("file_path", r"(\d{4}-\d\d-\d\d)[^/]*$", 1).try_cast(
        "date"
    )
    return (
        count_by(
            event_times.filter(present("ts")),
            ["file_path", utc_date("ts").alias("day")],
            "events",
        )
        .groupBy(
            arrival_day.alias("arrival_day"),
            datediff(arrival_day, "day").alias("days_late"),
        )
        .agg(F.sum("events").alias("events"))
    )


def _json_type(col_name: str) -> Column:
    variant_type = substring_index(schema_of_variant(col(col_name)), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = create_map(*(lit(name) for pair in json_types.items() for name in pair))
    return coalesce(try_element_at(type_map, variant_type), lit("number"))
