"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from playmart.operators.joins import lookup
from playmart.operators.ranking import count_by
from playmart.plans import star
from playmart.plans.build import StarBuild
from playmart.registry import all_queries
from playmart.schemas import SONGPLAY, USERS
from playmart.sources.datasets import Dataset
from playmart.sources.warehouse import Warehouse
from playmart.streaming import jobs, runner
from tests.compare import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame was collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def data(spark, data_root, configure) -> Dataset:
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Dataset(spark, str(data_root / "sf0.001"))


def query(dataset: Dataset, name: str) -> DataFrame:
    return all_queries()[name](dataset.spark, dataset.folder)


def test_fact_table_uses_inner_join_with_filter_pushdown(data):
    plan = plan_of(star.songplay(data.events, data.catalogue).rows)
    assert "Inner" in plan and "LeftOuter" not in plan
    assert "EqualTo(page,NextSong)" in plan and "IsNotNull(song_id)" in plan


def test_fact_rejects_join_only_incomplete_plays(data, configure):
    configure(NO_BROADCAST)
    rejects_df = star.songplay(data.events, data.catalogue).rejects
    assert re.search(
        r"PushedFilters.*Or\(IsNull\(ts\),IsNull\(userid\)\)", plan_of(rejects_df)
    )
    all_matches_df = star.match_plays(star.extract_plays(data.events), data.catalogue)
    assert_same_rows(
        rejects_df.collect(), star.fact_rows(all_matches_df).rejects.collect()
    )


def test_stream_prunes_columns_and_pushes_down_filters(data, store):
    with runner.replay_events(data.events, batches=1) as events_df:
        streaming_query = jobs.start("trending", events_df, store)
        streaming_query.awaitTermination()
    plan = plan_of(streaming_query)
    assert "ReadSchema: struct<artist:string,page:string,song:string,ts:bigint>" in plan
    assert "EqualTo(page,NextSong)" in plan


def test_catalogue_is_broadcast_only_below_threshold(data, configure):
    assert "BroadcastHashJoin" in plan_of(query(data, "top_locations"))
    configure(NO_BROADCAST)
    assert "Broadcast" not in plan_of(query(data, "top_locations"))


def test_time_dimension_reads_two_columns_and_shuffles_once(data):
    plan = plan_of(star.time(data.events).rows)
    assert (
        "ReadSchema: struct<page:string,ts:bigint>" in plan
        and plan.count("Exchange") == 1
    )


def test_users_are_partially_aggregated_before_every_shuffle(data):
    shuffle_inputs = re.findall(
        r"Exchange.*\n(.*)", plan_of(star.users(data.events).rows)
    )
    assert shuffle_inputs and all("partial" in node.lower() for node in shuffle_inputs)


@pytest.mark.parametrize("name", ["top_locations", "random_sample"])
def test_top_k_avoids_global_sort(data, name):
    plan = plan_of(query(data, name))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["weekly_song_chart", "recent_plays", "relaxed_song_match"]
)
def test_top_k_per_group_applies_limit_before_shuffle(data, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(query(data, name)))


@pytest.mark.parametrize("name", ["load_json_paths", "load_json_auto"])
def test_json_is_parsed_once_without_python_udfs(data, name):
    plan = plan_of(query(data, name))
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_two_pass_next_row_lookup_reuses_one_scan(data):
    rates_df = query(data, "track_skip_rates")
    rates_df.collect()
    assert plan_of(rates_df).count("FileScan") == 1


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "30",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 150_000, numPartitions=6).withColumn("key", key)
    totals_df = (
        lookup(df, count_by(df, ["key"], "n"), ["key"]).groupBy("key").sum("id", "n")
    )
    totals_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)


def test_bucketed_plays_and_users_join_without_shuffle(spark, data, configure):
    warehouse = Warehouse.scratch(spark, buckets=4)
    StarBuild(warehouse, data.events, data.catalogue).run([SONGPLAY, USERS])
    configure(NO_BROADCAST)
    plays_df = count_by(warehouse.read_by_bucket(SONGPLAY), ["user_id"], "plays")
    assert "Exchange" not in plan_of(
        plays_df.join(warehouse.read_by_bucket(USERS), "user_id")
    )
