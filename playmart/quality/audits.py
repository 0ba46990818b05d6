"""Audits of the staging tables, run before downstream tables are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from playmart.functions.columns import present, sum_where
from playmart.functions.text import parse_year
from playmart.operators.constraints import (
    Rule,
    count_violations,
    width_rules,
    year_rule,
)
from playmart.operators.joins import lookup, union_labelled
from playmart.operators.keys import find_invalid_keys
from playmart.operators.ranking import count_by
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.session import create_local_df

# Maps each data type to the widest type in its family, for lossless comparison.
_WIDENED_TYPES = {
    "string": "string",
    "int": "bigint",
    "bigint": "bigint",
    "float": "double",
    "double": "double",
}


def constraint_audit(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the rows violating each length, NOT NULL and integer-year constraint.

    The fact table is audited without building it, by weighting each play by its match count.
    """
    match_counts = count_by(star.matchable_songs(catalogue), star.MATCH_KEY, "matches")
    plays = lookup(star.extract_plays(events), match_counts, star.MATCH_KEY)
    # Only catalogue rows with both song_id and artist_id can match, so neither is ever null.
    not_null_rules = [
        Rule("required", name, ~present(name) if name in plays.columns else lit(False))
        for name in SONGPLAY.required
    ]
    song_rules = [*width_rules(STAGING_SONGS), year_rule()]
    return union_labelled(
        "table_name",
        {
            STAGING_EVENTS.name: count_violations(events, width_rules(STAGING_EVENTS)),
            STAGING_SONGS.name: count_violations(catalogue, song_rules),
            SONGPLAY.name: count_violations(plays, not_null_rules, col("matches")),
        },
    )


def primary_key_audit(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find null and duplicate primary keys in each dimension, before key constraints are applied.

    The user and time dimensions have one row per key by construction, so only events with a
    null key need to be checked for them.
    """
    songs = catalogue.filter(~year_rule().broken).withColumn("year", parse_year("year"))
    candidates = [
        (
            USERS,
            events.select(col("userid").alias("user_id")).filter(~present("user_id")),
        ),
        (SONGS, SONGS.conform(songs)),
        (ARTISTS, star.extract_artists(catalogue)),
        (TIME, star.distinct_play_times(events).filter(~present("start_time"))),
    ]
    return union_labelled(
        "table_name",
        {
            table.name: find_invalid_keys(df.distinct(), table.key)
            for table, df in candidates
        },
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns: null, distinct and empty counts, max length and range.

    The table is scanned once, unpivoted and counted by column and value. Partial aggregation
    means each value is shuffled once per task, however often it repeats.
    """
    column_types = {name: _WIDENED_TYPES[dtype] for name, dtype in df.dtypes}
    value_types = ("string", "bigint", "double")

    def build_value_struct(name: str) -> Column:
        values = (
            (col(name) if column_types[name] == t else lit(None)).cast(t)
            for t in value_types
        )
        return struct(
            lit(name).alias("column_name"), *map(Column.alias, values, value_types)
        )

    unpivoted = df.select(inline(array(*map(build_value_struct, column_types))))
    ddl = "column_name string, string string, bigint bigint, double double, n bigint"
    zero_counts = create_local_df(
        df.sparkSession, [(c, None, None, None, 0) for c in column_types], ddl
    )
    value_counts = count_by(unpivoted, unpivoted.columns, "n").unionByName(zero_counts)

    string_value = col("string")
    numeric_value = coalesce("double", col("bigint").cast("double"))
    is_null = string_value.isNull() & numeric_value.isNull()
    is_string = col("column_name").isin(
        [c for c, dtype in column_types.items() if dtype == "string"]
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        sum_where(is_null, "n").alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_string, sum_where(string_value == "", "n")).alias("empty_count"),
        F.max(octet_length(string_value)).alias("max_bytes"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
