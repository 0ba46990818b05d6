"""Near-duplicate document detection using MinHash LSH over word shingles.

1. Hash each shingle once, assign it to a bin by hash and keep the minimum hash per bin. An empty
   bin copies the first non-empty bin in its own random probe order (Shrivastava, "Optimal
   Densification for Fast and Accurate Minwise Hashing", 2017).
2. Deduplicate documents with identical shingle sets, split each signature into bands and hash
   each band to a bucket.
3. Compare each bucket member only with the bucket's smallest id. This gives a star graph of n - 1
   candidate edges, which are verified against the full shingle sets.
4. A star graph can miss edges between members that do not match its hub. If a bucket's members
   end up in different components, an exact prefix filter finds the remaining edges among them.

With the default 42 bands of 6 bins, two sets with Jaccard similarity 0.8 share no bucket with a
probability of about 3e-6, and far less at higher similarity. Buckets are never capped or collected
into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    max_by,
    struct,
    when,
)

from playmart.llm.execution import (
    PersistFn,
    as_utf8_bytes,
    with_python_columns,
    workspace,
)
from playmart.llm.hashing import GOLDEN_RATIO_64, hash_ngrams, mix64, hash_words
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup
from playmart.session import materialize

_BIN_BITS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Documents match when their Jaccard similarity is at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. The shingle set holds the
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Shingles
    are represented by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    bins_per_band: int = 6

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes) or 1))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature of a non-empty shingle set."""
        num_bins = self.bands * self.bins_per_band
        bins = ((shingles >> 32) * num_bins >> 32).astype(np.intp)
        nonempty_bins = np.flatnonzero(np.bincount(bins))
        source_bins = _densification_order(num_bins)[nonempty_bins].min(axis=0) % (
            1 << _BIN_BITS
        )
        return shingles[np.searchsorted(bins, source_bins)]

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return a text's shingle count, shingle set digest and LSH bucket for each band."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        signature = self.signature(shingles)
        salted_hashes = mix64(
            signature + np.arange(len(signature), dtype=np.uint64) * GOLDEN_RATIO_64
        )
        # Stride the bins across bands so that no band depends on a single hash range.
        buckets = salted_hashes.reshape(self.bins_per_band, self.bands).sum(axis=0)
        return len(shingles), xxhash.xxh3_128_digest(shingles), buckets.view(np.int64)


@cache
def _densification_order(bins: int) -> np.ndarray:
    """Build the probe order matrix used to fill empty bins.

    Entry [j, i] is the rank of bin j in bin i's probe order, with j packed into the low bits.
    Each bin probes itself first.
    """
    sort_keys = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    ranks = sort_keys.argsort(axis=0).argsort(axis=0)
    return (ranks << _BIN_BITS | np.arange(bins)[:, None]).astype(np.uint32)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that
    document. A text that is null or has no words has no shingles and matches nothing. A row with a
    null id also matches nothing; it has a null component and is kept. Rows that share an id are
    treated as copies of one document, and all are returned. Other columns are ignored.
    """
    texts = docs.select("doc_id", as_utf8_bytes("text").alias("text"))
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    with workspace(docs.sparkSession) as persist:
        sketches = with_python_columns(
            texts, col("text"), sketch_schema, lambda: similarity.sketch
        ).drop("text")
        matchable_digest = when(col("doc_id").isNotNull(), col("digest"))
        sketches = persist(sketches.withColumn("digest", matchable_digest))
        deduped = sketches.dropna(subset="digest").groupBy("digest")
        deduped = deduped.agg(
            F.min("doc_id").alias("node"), any_value("buckets").alias("buckets")
        )
        deduped = persist(deduped)
        bucket_members = deduped.select("node", explode("buckets").alias("bucket"))
        components = _find_components(
            bucket_members, texts.toDF("node", "text"), similarity, persist
        )

        assignments = lookup(sketches, deduped.drop("buckets"), ["digest"], "left")
        assignments = _with_component(assignments, components)
        component = coalesce("component", "doc_id")
        groups = assignments.select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(groups, as_table=True)


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping one row per group with all of its columns."""
    duplicates = (
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    deduped = docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
    return deduped.dropDuplicates(["doc_id", "text"])


def _find_components(
    bucket_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    persist: PersistFn,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a ``bucket`` with another."""
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    spokes = lookup(
        bucket_members, buckets.filter("hub < last").drop("last"), ["bucket"]
    )
    spokes = persist(spokes.filter("node != hub"))
    star_edges = persist(
        spokes.selectExpr("hub AS source", "node AS target").distinct()
    )

    def compute_shingles(text: bytes) -> tuple[np.ndarray]:
        return (similarity.shingles(text).view(np.int64),)

    candidate_nodes = star_edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    candidate_texts = lookup(
        texts, candidate_nodes.hint("shuffle_hash"), ["node"], "left_semi"
    )
    shingle_sets = with_python_columns(
        candidate_texts, col("text"), "shingles array<long>", lambda: compute_shingles
    )
    shingle_sets = persist(shingle_sets.drop("text"))
    star_components = connected_components(
        _verify_candidate_pairs(star_edges, shingle_sets, similarity.percent)
    )
    components = persist(
        _with_component(shingle_sets.select("node").distinct(), star_components)
    )

    spokes = lookup(spokes, components, ["node"])
    bucket_flags = spokes.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = lookup(spokes, bucket_flags.filter("mixed"), ["bucket"]).select(
        "node", "component"
    )
    unresolved = persist(unresolved.distinct())
    if not unresolved.count():
        return components
    pairs = _find_cross_component_candidates(
        lookup(shingle_sets, unresolved, ["node"]), similarity.percent, persist
    )
    cross_edges = _verify_candidate_pairs(
        persist(pairs), shingle_sets, similarity.percent
    )
    merged_components = connected_components(
        cross_edges.selectExpr("ours AS source", "theirs AS target")
    )
    relabeled = _with_component(components.toDF("member", "node"), merged_components)
    return relabeled.selectExpr("member AS node", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ``pairs`` whose ``source`` and ``target`` shingle sets meet the Jaccard threshold.

    Pairs grow with the corpus and are never broadcast; a shuffle hash join avoids sorting the sets.
    """
    joined = lookup(
        pairs.hint("shuffle_hash"), shingle_sets.toDF("source", "left"), ["source"]
    )
    joined = lookup(joined, shingle_sets.toDF("target", "right"), ["target"])
    overlap = F.size(array_intersect("left", "right"))
    return joined.filter(
        _meets_jaccard_threshold(
            overlap, F.size("left"), F.size("right"), threshold_pct
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, threshold_pct: int
) -> Column:
    """Check whether ``overlap`` is at least ``threshold_pct`` percent of the two sets' union."""
    return (100 + threshold_pct) * overlap.cast("long") >= threshold_pct * (
        left_size.cast("long") + right_size
    )


def _find_cross_component_candidates(
    shingle_sets: DataFrame, threshold_pct: int, persist: PersistFn
) -> DataFrame:
    """Find candidate pairs across components by prefix filtering, with no false negatives.

    With shingles ordered from rare to common, the overlap of two sets is bounded by the shorter
    suffix starting at their first shared shingle, so only prefixes need to be joined (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Shingles unique to a component
    sort first and are never joined, which prunes documents that only share boilerplate.
    """
    postings = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle", "component").count().groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        count("*").alias("groups"), max_by("component", "count").alias("main")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("groups"), "shingle")
    size = col("size")
    remaining = col("remaining")
    prefixes = persist(
        lookup(postings, persist(shingle_stats.filter("groups > 1")), ["shingle"])
        .withColumn("remaining", dense_rank().over(frequency_window).cast("long"))
        .filter(100 * remaining >= threshold_pct * size.cast("long"))
        .withColumn("in_main", col("component") == col("main"))
    )
    # The smaller set of a pair needs a shorter prefix. A shingle's most frequent component may be
    # huge, so the join key includes in_main to keep that component from joining with itself.
    posting = struct("node", "component", "size", "remaining")
    short_prefixes = prefixes.filter(
        _meets_jaccard_threshold(remaining, size, size, threshold_pct)
    )
    short_prefixes = short_prefixes.select("shingle", "in_main", posting.alias("a"))
    in_main_key = explode(array_distinct(array(lit(False), ~col("in_main"))))
    long_prefixes = prefixes.select(
        "shingle", in_main_key.alias("in_main"), posting.alias("b")
    )
    max_overlap = least("a.remaining", "b.remaining")
    return (
        lookup(short_prefixes, long_prefixes, ["shingle", "in_main"])
        .filter("a.component != b.component AND (a.size, a.node) < (b.size, b.node)")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, col("a.size"), col("b.size"), threshold_pct
            )
        )
        .select("a.node", "b.node", "a.component", "b.component")
        .toDF("source", "target", "ours", "theirs")
        .distinct()
    )
