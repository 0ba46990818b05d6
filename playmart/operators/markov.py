"""Hitting probabilities for absorbing Markov chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.functions.columns import sum_where
from playmart.operators.joins import lookup
from playmart.session import materialize_with_metrics

TOLERANCE = 1e-13


def compute_hitting_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    """Compute the probability (``chance``) that a walk from each ``state`` reaches ``target``.

    ``transitions`` has ``state``, ``next_state`` (null terminates the walk) and ``share`` (the
    transition probability). Every walk must be able to terminate. Each self-join squares the
    transition matrix, so twenty joins cover a million steps. Iteration stops once the unabsorbed
    probability mass is at most ``TOLERANCE``. A state that cannot reach the target gets exactly 0.
    """
    state = col("state")
    at_target = col("next_state") == target
    cores = transitions.sparkSession.sparkContext.defaultParallelism
    walks = (
        transitions.filter(state != target)
        .select("state", "next_state", "share")
        .dropna()
    )
    while True:
        walks, metrics = materialize_with_metrics(
            walks, as_table=True, under_way=sum_where(~at_target, "share")
        )
        if metrics["under_way"] <= TOLERANCE:
            break
        active = (
            walks.filter(~at_target)
            .toDF("state", "via", "so_far")
            .repartition(cores, "state")
        )
        extended = lookup(active, walks.withColumnRenamed("state", "via"), ["via"])
        walks = (
            walks.filter(at_target)
            .union(extended.selectExpr("state", "next_state", "so_far * share"))
            .groupBy("state", "next_state")
            .agg(F.sum("share").alias("share"))
        )
    return (
        transitions.select("state", (state == target).cast("double").alias("chance"))
        .union(walks.filter(at_target).select("state", "share"))
        .groupBy("state")
        .agg(F.max("chance").alias("chance"))
    )
