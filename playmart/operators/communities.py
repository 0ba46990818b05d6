"""Community detection in weighted graphs by modularity optimization.

Implements the Louvain method (Blondel et al., "Fast Unfolding of Communities in Large Networks",
2008) with parallel moves: nodes move to the neighbouring community with the highest modularity
gain, each community is collapsed into one node, and the process repeats on the coarsened graph.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from playmart.operators.aggregates import with_group_total
from playmart.operators.graphs import symmetrize_edges
from playmart.operators.joins import lookup
from playmart.session import cached, materialize, materialize_with_metrics, spread

# If all nodes moved at once, neighbours would oscillate between each other's communities.
_MOVE_PROBABILITY_PERCENT = 90
# A sweep can lower modularity or skip the nodes that would raise it, so allow one without gain.
_MAX_IDLE_SWEEPS = 2


def louvain(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return the ``community`` of each ``node``, using node ids as community labels.

    ``edges`` has one row per undirected edge: ``source``, ``target`` and a positive ``weight``.
    Sweeps and coarsening levels continue while they improve modularity by at least ``min_gain``.
    There is no other iteration limit.
    """
    graph = materialize(symmetrize_edges(edges))
    labels, gain = _move_nodes(graph, min_gain)
    membership = labels
    while gain >= min_gain:
        graph = materialize(_coarsen(graph, labels), as_table=True)
        labels, gain = _move_nodes(graph, min_gain)
        membership = _relabel(membership, labels, "community")
    return membership


def _move_nodes(graph: DataFrame, min_gain: float) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities; return the best labels and modularity gain."""
    graph = graph.withColumnRenamed("source", "node")
    nodes, totals = materialize_with_metrics(
        graph.groupBy("node").agg(F.sum("weight").cast("double").alias("degree")),
        as_table=True,
        weight=F.sum("degree"),
    )
    # Partition and cache the edges once, so each sweep's join only shuffles the labels.
    edges = spread(graph.filter("node != target"), "target").sortWithinPartitions(
        "node"
    )
    with cached(edges):
        return _sweep(edges, nodes, totals["weight"], min_gain)


def _sweep(
    edges: DataFrame, nodes: DataFrame, total_weight: float, min_gain: float
) -> tuple[DataFrame, float]:
    nodes = nodes.withColumn("community", col("node"))
    scores = []
    idle_sweeps = 0
    while True:
        may_move = (
            pmod(xxhash64("node", lit(len(scores))), lit(100))
            < _MOVE_PROBABILITY_PERCENT
        )
        next_community = when(may_move, col("best")).otherwise(col("current"))
        updated_nodes, metrics = materialize_with_metrics(
            _best_communities(edges, nodes, total_weight).withColumn(
                "community", next_community
            ),
            as_table=True,
            modularity=F.sum("modularity"),
            restless=count_if(col("best") != col("current")),
        )
        score = metrics["modularity"] or 0.0
        best_score = max(scores, default=-math.inf)
        scores.append(score)
        if score > best_score:
            labels = updated_nodes.selectExpr("node", "current AS community")
        idle_sweeps = 0 if score >= best_score + min_gain else idle_sweeps + 1
        if idle_sweeps == _MAX_IDLE_SWEEPS or not metrics["restless"]:
            return labels, max(scores) - scores[0]
        nodes = updated_nodes.select("node", "degree", "community")


def _best_communities(
    edges: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's ``current`` community and the ``best`` one if no other node moved.

    ``modularity`` is the node's contribution to the current modularity, excluding self-loops. A
    node's candidates, one per neighbour, are shuffled once and then scored within the partition.
    """
    members = with_group_total(nodes, ["community"], "degree", "volume")
    labels = members.selectExpr("node AS target", "community", "volume")
    neighbour_communities = edges.join(labels.hint("shuffle_hash"), "target")
    current_communities = members.selectExpr("*", "0 AS weight", "community AS current")
    candidates = (
        neighbour_communities.unionByName(current_communities, allowMissingColumns=True)
        .repartition("node")
        .groupBy("node", "community")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("degree").alias("degree"),
            F.max("volume").alias("volume"),
            (count("current") > 0).alias("is_current"),
        )
        .withColumn("degree", F.max("degree").over(Window.partitionBy("node")))
    )
    degree = col("degree")
    is_current = col("is_current")
    volume_excluding_node = col("volume") - when(is_current, degree).otherwise(0.0)
    gain = col("weight") - degree * volume_excluding_node / lit(total_weight)
    # Two high-degree nodes joining the same low-volume community would be merged unintentionally.
    has_larger_volume = struct("volume", "community") > struct("degree", "node")
    return (
        candidates.filter(is_current | has_larger_volume)
        .groupBy("node", "degree")
        .agg(
            max_by("community", is_current).alias("current"),
            (F.max(when(is_current, gain)) / lit(total_weight)).alias("modularity"),
            max_by("community", struct(gain, is_current, "community")).alias("best"),
        )
    )


def _coarsen(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Collapse each community into one node. Intra-community edges become a self-loop."""
    community_edges = _relabel(_relabel(graph, labels, "source"), labels, "target")
    return community_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    labelled_df = lookup(df, labels.toDF(column, "_label"), [column])
    return labelled_df.withColumn(column, col("_label")).drop("_label")
