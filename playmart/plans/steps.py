"""The individual steps of the core jobs, each runnable standalone on a dataset directory.

Use them to inspect intermediate results when debugging unexpected values in the star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, desc, monotonically_increasing_id

from playmart.functions import calendar
from playmart.functions.columns import present
from playmart.functions.events import is_play
from playmart.functions.text import parse_as, parse_year
from playmart.operators.constraints import year_rule
from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by, most_frequent
from playmart.operators.sampling import sample_rows
from playmart.operators.sequences import RunningSum, global_window
from playmart.plans import inspection, reports, staging, star
from playmart.plans.build import StarBuild
from playmart.plans.inputs import bucketed_scratch_warehouse, play_fact
from playmart.schemas import (
    ARTISTS,
    EVENT_PATHS,
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
)
from playmart.session import create_local_df
from playmart.sources.datasets import Dataset
from playmart.sources.json_records import (
    is_valid_record,
    parse_records,
    extract_json_paths,
)
from playmart.sources.warehouse import Warehouse


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived log lines into typed events using the ordered JSON paths."""
    parsed = parse_records(
        Dataset(spark, data_dir).log_lines, STAGING_EVENTS, EVENT_PATHS
    )
    return STAGING_EVENTS.conform(parsed.filter(is_valid_record()))


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived song files into typed rows by matching keys to column names."""
    parsed = parse_records(Dataset(spark, data_dir).song_files, STAGING_SONGS)
    return STAGING_SONGS.conform(parsed.filter(is_valid_record()))


def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unvalidated value at each JSON path from every well-formed log line."""
    paths = dict(zip(STAGING_EVENTS.columns, EVENT_PATHS))
    extracted = extract_json_paths(Dataset(spark, data_dir).log_lines, paths)
    # The parser does not preserve decimal formatting, so return these two columns as doubles.
    casts = {name: parse_as(name, "double") for name in ("length", "registration")}
    return (
        extracted.filter("is_object")
        .select("file_path", "line_no", *paths)
        .withColumns(casts)
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, stage a batch, and list every column with its table's size."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for table in WAREHOUSE_TABLES:
        warehouse.create(table)
    staging.stage_typed_batch(warehouse, dataset.events, dataset.catalogue)
    return inspection.describe(warehouse)


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a batch, then drop each of the seven warehouse tables if it exists."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging.stage_typed_batch(warehouse, dataset.events, dataset.catalogue)
    results = []
    for table in WAREHOUSE_TABLES:
        name = warehouse.name_of(table)
        row_count = (
            warehouse.read(table).count() if spark.catalog.tableExists(name) else None
        )
        warehouse.drop(table)
        results.append((table.name, row_count, spark.catalog.tableExists(name)))
    return create_local_df(
        spark, results, "table_name string, rows_dropped bigint, remains boolean"
    )


def append_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to the artist dimension without merging, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for catalogue in (dataset.catalogue, dataset.new_catalogue):
        warehouse.append(ARTISTS, star.artists(catalogue).rows)
    return warehouse.read(ARTISTS)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches of plays to the fact table, and count its rows and distinct keys."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for events in (dataset.events, dataset.new_events):
        warehouse.append(SONGPLAY, star.songplay(events, dataset.catalogue).rows)
    return inspection.key_counts(warehouse, [SONGPLAY])


def column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce staging length and fact NOT NULL constraints; count stored and quarantined rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for table in STAGING_TABLES:
        warehouse.create(table, enforce_widths=True)
    staging.stage_typed_batch(warehouse, dataset.events, dataset.catalogue)
    StarBuild.from_staging(warehouse).run([SONGPLAY])
    return inspection.stored_and_quarantined_counts(
        warehouse, [*STAGING_TABLES, SONGPLAY]
    )


def bucketed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue to a table bucketed by title and read it back."""
    warehouse = bucketed_scratch_warehouse(spark)
    warehouse.append(STAGING_SONGS, Dataset(spark, data_dir).catalogue)
    return warehouse.read(STAGING_SONGS)


def sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events sorted by page so file statistics allow data skipping, then read the plays."""
    warehouse = bucketed_scratch_warehouse(spark)
    warehouse.append(STAGING_EVENTS, Dataset(spark, data_dir).events)
    return warehouse.read(STAGING_EVENTS).filter(is_play())


def broadcast_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per artist and most frequent name, broadcasting the lookup if it is small."""
    artists = star.extract_artists(Dataset(spark, data_dir).catalogue)
    artist_names = most_frequent(artists, ["artist_id"], ["name"])
    enriched_plays = lookup(play_fact(spark, data_dir), artist_names, ["artist_id"])
    return count_by(enriched_plays, ["artist_id", "name"], "plays")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue and read it back by table name with SQL."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_SONGS, Dataset(spark, data_dir).catalogue)
    return spark.sql(f"SELECT * FROM {warehouse.name_of(STAGING_SONGS)}")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play events with columns renamed to match the fact table."""
    return star.extract_plays(Dataset(spark, data_dir).events)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to play events by exact page value, excluding other spellings and nulls."""
    return Dataset(spark, data_dir).events.filter(is_play())


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to catalogue rows with non-null song and artist IDs. Empty strings are kept."""
    return Dataset(spark, data_dir).catalogue.filter(present("song_id", "artist_id"))


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to plays with the timestamp, user ID and full join key the fact table requires."""
    has_required_fields = present("ts", "userid", *star.MATCH_KEY)
    return Dataset(spark, data_dir).events.filter(is_play() & has_required_fields)


def named_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and plays by current subscription level, using a SQL CTE."""
    return spark.sql(
        """
        WITH per_user AS (SELECT user_id, count(*) AS plays FROM {songplay} GROUP BY user_id)
        SELECT level, count(*) AS users, sum(plays) AS plays
        FROM per_user JOIN {users} USING (user_id)
        GROUP BY level
        """,
        songplay=play_fact(spark, data_dir),
        users=star.users(Dataset(spark, data_dir).events).rows,
    )


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join plays to the catalogue on the composite key. Unmatched plays get null IDs."""
    dataset = Dataset(spark, data_dir)
    plays = star.extract_plays(dataset.events).select(
        "start_time", "user_id", *star.MATCH_KEY
    )
    return star.match_plays(plays, dataset.catalogue)


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user names to play counts, dropping users with no plays."""
    users = star.users(Dataset(spark, data_dir).events).rows
    user_names = users.select("user_id", "first_name", "last_name")
    return user_names.join(group_count(spark, data_dir), "user_id")


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per user."""
    return count_by(play_fact(spark, data_dir), ["user_id"], "cnt")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue's artist records on all columns, treating nulls as equal."""
    return star.extract_artists(Dataset(spark, data_dir).catalogue).distinct()


def row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's events from 1, ordered by timestamp descending with nulls first."""
    events = Dataset(spark, data_dir).events.select(
        col("userid").alias("user_id"), "ts"
    )
    # A unique tiebreaker lets even heavily duplicated rows be split across tasks.
    with_row_id = events.withColumn("row", monotonically_increasing_id())
    order_by = [bitwise_not("ts"), "row"]
    return global_window(
        with_row_id, ["user_id"], order_by, row_num=RunningSum(1)
    ).drop("row")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and timestamp per user ID, before the null ID is rejected."""
    return star.latest_user_states(Dataset(spark, data_dir).events)


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per user in descending order."""
    return group_count(spark, data_dir).orderBy(desc("cnt"), "user_id")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five user IDs by play count."""
    return reports.top_by_play_count(play_fact(spark, data_dir), "user_id")


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample ten events from the full log."""
    return sample_rows(Dataset(spark, data_dir).events, inspection.SAMPLE_SIZE)


def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's raw and parsed year, and whether the year fails validation."""
    return Dataset(spark, data_dir).catalogue.select(
        "song_id",
        col("year").alias("year_text"),
        parse_year("year").alias("year"),
        year_rule().broken.alias("rejected"),
    )


def widen_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's artist, with float coordinates losslessly widened to double."""
    return star.extract_artists(Dataset(spark, data_dir).catalogue)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each event timestamp to whole epoch seconds."""
    events = Dataset(spark, data_dir).events
    return events.select("ts", calendar.epoch_seconds("ts").alias("seconds"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event time to a timezone-naive UTC timestamp."""
    events = Dataset(spark, data_dir).events
    return events.select("ts", calendar.utc_timestamp("ts").alias("utc_time"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, day, ISO week, month, year and weekday of each event."""
    return (
        Dataset(spark, data_dir)
        .events.select("ts")
        .withColumns(calendar.calendar_parts("ts"))
    )
