"""Near-duplicate vector detection with cross-polytope locality-sensitive hashing (LSH).

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015. Each hash applies a
pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform) and takes the
nearest axis. Several hashes are combined into a bucket key. Multi-probe LSH also assigns a vector
to the next closest buckets in each table, so few tables are needed. Vectors that collide in any
bucket are compared exactly.

Identical vectors are deduplicated first. Large buckets are split into tiles of bounded size and
spread across tasks. A tile emits a count and one edge per vector rather than all pairs. Counting
every link is still quadratic in the size of a group of similar but non-identical vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.llm.execution import PersistFn, map_batches, map_partition, workspace
from playmart.llm.hashing import GOLDEN_RATIO_64, mix64
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup
from playmart.session import materialize

BLOCK_VECTORS = 512

_MIN_DIMENSIONS = 64
_AXES_PROBED = 3
_VALUES_PER_BATCH = 1 << 18
_TILE_KEYS = ("bucket", "label", "dimensions", "low", "high")


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """The LSH family. More ``rotations`` per table give smaller buckets but require more tables."""

    tables: int = 8
    rotations: int = 4
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's own bucket and its next closest buckets in every table."""
        rotated = self.rotate(vectors)
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., :_AXES_PROBED]
        values = np.take_along_axis(rotated, axes, axis=-1)
        costs = (np.abs(values[..., :1]) - np.abs(values)) ** 2
        hash_ids = np.arange(self.tables * self.rotations).reshape(
            self.tables, self.rotations, 1
        )
        hashes = mix64(
            ((hash_ids << 32) + 2 * axes + (values < 0) + 1).astype(np.uint64)
        )

        candidates = np.array(list(product(range(_AXES_PROBED), repeat=self.rotations)))
        rotation_ids = np.arange(self.rotations)
        best = np.argsort(costs[:, :, rotation_ids, candidates].sum(axis=-1), axis=-1)[
            ..., : self.probes
        ]
        probe_hashes = np.take_along_axis(
            hashes, candidates[best].swapaxes(-1, -2), axis=-1
        )
        return probe_hashes.sum(axis=2).reshape(len(vectors), -1).view(np.int64)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad each vector to a power-of-two length and apply every table's rotations."""
        size = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_DIMENSIONS)
        rng_states = (
            np.arange(3 * size * self.tables * self.rotations, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        signs = np.where(
            mix64(rng_states + np.uint64(self.seed)) >> 63, 1, -1
        ) / np.sqrt(size)
        rotated = np.zeros((size, 1, len(vectors)), np.float32)
        rotated[: vectors.shape[1], 0] = vectors.T
        for flips in signs.astype(np.float32).reshape(3, size, -1, 1):
            rotated = hadamard_transform(rotated * flips)
        return rotated.T.reshape(len(vectors), self.tables, self.rotations, size)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis in O(n log n)."""
    shape, num_blocks = values.shape, len(values)
    while num_blocks := num_blocks // 2:
        upper, lower = values.reshape(num_blocks, 2, -1).swapaxes(0, 1)
        values = np.stack([upper + lower, upper - lower], axis=1)
    return values.reshape(shape)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    family: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group rows of ``vec_id``, ``label`` and ``embedding`` into near-duplicate components.

    Rows with equal labels and dimensions are linked if their double-precision cosine similarity is
    at least ``min_cosine``. ``n_links`` counts the other directly linked rows, ``component_id`` is
    the smallest id in the connected component, and ``kept`` flags the row with that id.

    A row has no links if its id, label or vector is null, or the vector is empty, zero or has a
    null or non-finite element. Duplicate rows are all returned and linked to each other. Other
    columns are ignored. ``block_vectors`` bounds a task's memory and does not affect the result.
    """
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & exists(vector, lambda x: x != 0)
    )
    digest = concat_ws(
        "-", *(F.hex(xxhash64(lit(salt), "label", vector)) for salt in (1, 2))
    )
    keyed = vectors.select(
        "vec_id", "label", vector, when(is_valid, digest).alias("digest")
    )
    with workspace(vectors.sparkSession) as persist:
        distinct = keyed.dropna(subset="digest").groupBy("digest", "label", "embedding")
        distinct = persist(
            distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        edges = persist(
            _find_similarity_edges(distinct, min_cosine, family, block_vectors, persist)
        )
        components = connected_components(
            edges.selectExpr("node AS source", "root AS target")
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = distinct.select("digest", "node", "copies").join(
            link_counts, "node", "left"
        )
        nodes = nodes.join(components, "node", "left")

        component = coalesce("component", "node", "vec_id")
        groups = lookup(
            keyed.select("vec_id", "digest"), nodes, ["digest"], "left"
        ).select(
            "vec_id",
            expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(groups, as_table=True)


def _find_similarity_edges(
    distinct: DataFrame,
    min_cosine: float,
    family: CrossPolytopeLSH,
    block_vectors: int,
    persist: PersistFn,
) -> DataFrame:
    """Return the ``links`` count and local component ``root`` for each tile and ``node``."""
    node_type = distinct.schema["node"].dataType.simpleString()
    scope = xxhash64("label", F.size("embedding")).alias("scope")
    hashed = map_batches(
        distinct.select("node", scope, "embedding"),
        f"node {node_type}, buckets array<long>",
        partial(_hash_batches, family=family),
    )
    assignments = _assign_tiles(persist(hashed), block_vectors, persist)
    tiles = lookup(assignments, distinct, ["node"]).withColumn(
        "dimensions", F.size("embedding")
    )
    tiles = tiles.select(*_TILE_KEYS, "node", "block", "copies", "earlier", "embedding")
    return map_partition(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node"),
        f"node {node_type}, root {node_type}, links long",
        partial(_compare_tiles, min_cosine=min_cosine),
    )


def _assign_tiles(
    hashed: DataFrame, block_vectors: int, persist: PersistFn
) -> DataFrame:
    """Assign nodes to comparison tiles, keyed by ``bucket`` and the block pair ``low``, ``high``.

    A pair is counted only in its largest shared bucket, so each node lists its higher-ranked
    buckets in ``earlier``. Most members of a bucket have the same largest bucket and are already
    compared there. They go into separate blocks that are not compared with each other, and a
    bucket with no other members produces no tiles.
    """
    members = hashed.select("node", explode("buckets").alias("bucket"))
    collisions = lookup(
        members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    by_size = sort_array(collect_list(struct("count", "bucket")), asc=False)["bucket"]
    members = persist(collisions.groupBy("node").agg(by_size.alias("buckets")))
    members = members.select(
        "*", posexplode("buckets").alias("turn", "bucket")
    ).selectExpr(
        "node", "bucket", "buckets[0] AS home", "slice(buckets, 1, turn) AS earlier"
    )
    compared_group = when(col("home") != col("bucket"), struct("count", "home"))
    bucket_stats = members.groupBy("bucket", "home").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.sum("count").alias("size"), F.max(compared_group).alias("party")
    )
    num_compared = coalesce("party.count", lit(0))
    layouts = bucket_stats.select(
        "bucket",
        col("party.home").alias("party"),
        ceil((col("size") - num_compared) / block_vectors).alias("open"),
        ceil(num_compared / block_vectors).alias("closed"),
    )
    assignments = lookup(members, layouts.filter("open > 0"), ["bucket"]).selectExpr(
        "node",
        "bucket",
        "earlier",
        "if(home = party, open + pmod(hash(node), closed), pmod(hash(node), open)) AS block",
        "explode(sequence(0, if(home = party, open, open + closed) - 1)) AS facing",
    )
    block_pair = {"low": least("block", "facing"), "high": greatest("block", "facing")}
    return assignments.withColumns(block_pair).drop("facing")


def _hash_batches(
    batches: Iterator[pa.RecordBatch], family: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            same_dim = batch.filter(pa.array(dims == dim))
            values_per_row = (
                max(dim, _MIN_DIMENSIONS) * family.tables * family.rotations
            )
            step = max(_VALUES_PER_BATCH // values_per_row, 1)
            for chunk in (
                same_dim.slice(start, step) for start in range(0, len(same_dim), step)
            ):
                vectors = _l2_normalize(
                    chunk["embedding"].flatten().to_numpy().reshape(-1, dim)
                )
                buckets = family.buckets(vectors) ^ chunk["scope"].to_numpy()[:, None]
                yield pa.record_batch({"node": chunk["node"], "buckets": list(buckets)})


def _l2_normalize(vectors) -> np.ndarray:
    """Scale rows to unit length. Prescaling by a power of two avoids overflow without rounding."""
    vectors = np.asarray(vectors, np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_tiles(rows: Iterator[tuple], min_cosine: float) -> Iterator[tuple]:
    """Compare the vectors in each tile, either within one block of a bucket or between two."""
    for (*_, low, high), tile in groupby(rows, key=itemgetter(*range(len(_TILE_KEYS)))):
        nodes, blocks, copies, earlier_buckets, vectors = list(zip(*tile))[
            len(_TILE_KEYS) :
        ]
        unit_vectors = _l2_normalize(vectors)
        blocks = np.array(blocks)
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
        if not adjacency.any():
            continue
        adjacency = adjacency | adjacency.T
        count_mask = adjacency & ~_shares_earlier_bucket(earlier_buckets)
        if low < high:
            count_mask &= blocks[:, None] != blocks
        link_counts = count_mask @ np.array(copies)
        if link_counts.any():
            roots = _find_component_roots(adjacency)
            for member in np.flatnonzero(link_counts).tolist():
                yield nodes[member], nodes[roots[member]], link_counts[member]


def _shares_earlier_bucket(earlier_buckets: Sequence[list[int]]) -> np.ndarray:
    """Return a mask of pairs that share an earlier bucket, where their link is already counted."""
    row_indices = np.repeat(
        np.arange(len(earlier_buckets)), list(map(len, earlier_buckets))
    )
    buckets = np.fromiter(chain.from_iterable(earlier_buckets), np.int64)
    _, col_indices, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(earlier_buckets), len(bucket_sizes)), bool)
    membership[row_indices, col_indices] = True
    membership = membership[:, bucket_sizes > 1].astype(np.float32)
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component within the tile, or -1 if it is isolated."""
    roots = np.full(len(adjacency), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)).tolist():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
