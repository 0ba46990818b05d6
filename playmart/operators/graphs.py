"""Graph algorithms implemented as iterative joins and aggregations.

A node's neighbours are never collected into one row or task. Every iteration ends in a
checkpoint, so query plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playmart.functions.columns import sum_where
from playmart.operators.joins import lookup
from playmart.session import cached, materialize, materialize_with_metrics, spread

EDGES_PER_TILE = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with ``source`` and ``target`` swapped."""
    directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    return edges.select(inline(directions), *edges.drop("source", "target").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node it can reach.

    Alternates large-star and small-star steps until every component is a star. The number of
    iterations grows with the logarithm of the longest path
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    source, target = col("source"), col("target")
    edges = materialize(edges.select("source", "target").filter(source != target))
    while True:
        neighbours = symmetrize_edges(edges)
        nodes, metrics = materialize_with_metrics(
            neighbours.groupBy("source").agg(
                least(source, F.min(target)).alias("smallest"),
                F.max(target).alias("largest"),
            ),
            unsettled=count_if((col("smallest") < source) & expr("smallest < largest")),
        )
        if not metrics["unsettled"]:
            return nodes.select(
                source.alias("node"), col("smallest").alias("component")
            )

        large_star = lookup(
            neighbours.filter(target > source), nodes, ["source"]
        ).select(target.alias("source"), col("smallest").alias("target"))
        min_neighbours = large_star.groupBy("source").agg(F.min(target).alias("lowest"))
        new_source = when(target == col("lowest"), source).otherwise(target)
        small_star = lookup(large_star, min_neighbours, ["source"]).select(
            new_source, "lowest"
        )
        edges = materialize(
            small_star.toDF("source", "target").distinct(), as_table=True
        )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_tile: int = EDGES_PER_TILE,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The score of a dangling node is
    redistributed uniformly. Edges are partitioned once and cached, so each iteration shuffles only
    scores. The edges of a high-degree node are split across several tiles to limit skew.
    """
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total"), ceil(count("*") / links_per_tile).alias("tiles")
    )
    is_dangling = isnull("tiles")
    nodes, counts = materialize_with_metrics(
        nodes.join(outgoing, "node", "left"),
        all=count("*"),
        dead_ends=count_if(is_dangling),
    )
    uniform = 1 / max(counts["all"], 1)
    transitions = lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        col("source").alias("node"),
        pmod(xxhash64("target"), "tiles").alias("tile"),
        "target",
        (col("weight") / col("total")).alias("share"),
    )
    scores = nodes.select("node", "tiles", lit(uniform).alias("score"))
    dangling_mass = counts["dead_ends"] * uniform
    with cached(spread(materialize(transitions), "node", "tile")) as partitioned:
        for _ in range(iterations):
            score = (1 - damping + damping * dangling_mass) * uniform + damping * col(
                "received"
            )
            scores, metrics = materialize_with_metrics(
                _propagate_scores(scores, partitioned, nodes).select(
                    "node", "tiles", score.alias("score")
                ),
                stranded=sum_where(is_dangling, "score"),
            )
            dangling_mass = metrics["stranded"]
    return scores.select("node", "score")


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Propagate scores along the edges and sum the contributions each node has ``received``."""
    tiled = scores.selectExpr(
        "node", "explode(sequence(0, tiles - 1)) AS tile", "score"
    )
    contribs = transitions.join(tiled, ["node", "tile"]).selectExpr(
        "target", "NULL", "share * score"
    )
    return (
        nodes.selectExpr("node", "tiles", "0D AS received")
        .union(contribs)
        .groupBy("node")
        .agg(F.max("tiles").alias("tiles"), F.sum("received").alias("received"))
    )
