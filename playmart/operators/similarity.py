"""Set similarity search using MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup, tiled_join
from playmart.operators.ranking import count_by
from playmart.session import materialize, materialize_with_metrics, spread

# Assumed similarity of two unrelated sets that share only popular items.
BACKGROUND_SIMILARITY = 0.05
_BANDS_PER_PASS = 8
_OWNERS_PER_TILE = 256
_ITEMS_IN_ONE_TASK = 100_000
_PARITY_WORDS = 4


def choose_lsh_params(sets: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands, given the number of ``sets``.

    Bands get longer as the collection grows, so a set collides with about one unrelated set per
    band and there are far fewer candidates than pairs. There are enough bands to find a pair
    exactly at the ``threshold`` with probability ``recall``.
    """
    band_size = max(
        3, math.ceil(math.log(max(sets, 1)) / -math.log(BACKGROUND_SIMILARITY))
    )
    if threshold >= 1:
        return band_size, 1
    return band_size, math.ceil(
        math.log1p(-recall) / math.log1p(-(threshold**band_size))
    )


def find_similar_sets(
    memberships: DataFrame,
    owner_col: str,
    item_cols: Sequence[str],
    threshold: float,
    min_size: int = 1,
    recall: float = 0.995,
) -> DataFrame:
    """Find owner pairs, ``a`` < ``b``, whose sets have Jaccard ``similarity`` >= ``threshold``.

    MinHash LSH generates the candidates (Broder, "On the Resemblance and Containment of Documents",
    1997), so a few pairs may be missed; ``shared`` and ``similarity`` are then computed exactly.
    Identical sets are deduplicated to one representative for the search. Sets are kept as one row
    per item throughout, so they can be of any size.
    """
    members = materialize(
        memberships.select(col(owner_col).alias("id"), *item_cols).distinct()
    )
    checksums = [
        bit_xor(xxhash64(lit(seed), *item_cols)).alias(f"sum_{seed}") for seed in (1, 2)
    ]
    hashed = members.withColumn("_hash", xxhash64(*item_cols))
    sets = hashed.groupBy("id").agg(
        count("*").alias("size"), *checksums, _parity_bitmap()
    )
    sets = materialize(sets.filter(col("size") >= min_size), as_table=True)
    fingerprint_cols = ["size", "sum_1", "sum_2"]
    distinct_sets, metrics = materialize_with_metrics(
        sets.groupBy(*fingerprint_cols).agg(
            F.min("id").alias("id"), count("*").alias("owners")
        ),
        as_table=True,
        sets=count("*"),
    )

    buckets = _lsh_buckets(
        hashed, distinct_sets, *choose_lsh_params(metrics["sets"], threshold, recall)
    )
    candidates = materialize(
        _find_candidate_pairs(buckets, sets, threshold), as_table=True
    )
    duplicates = distinct_sets.filter(col("owners") > 1).select(
        "id", "id", "size", lit(1.0)
    )
    pairs = _verified(candidates, members, item_cols).filter(
        col("similarity") >= threshold
    )
    owners = lookup(
        sets.withColumnRenamed("id", "owner"), distinct_sets, fingerprint_cols
    )
    return _expand_to_owner_pairs(pairs.union(duplicates), owners, distinct_sets)


def _tile_count() -> Column:
    return ceil(col("owners") / _OWNERS_PER_TILE).alias("tiles")


def _parity_bitmap() -> Column:
    """Aggregate a set into a fixed-size bitmap in which each item toggles one bit."""
    word_index = pmod(shiftright("_hash", 6), lit(_PARITY_WORDS))
    mask = expr("shiftleft(1L, int(_hash & 63))")
    words = (
        bit_xor(when(word_index == n, mask).otherwise(0)) for n in range(_PARITY_WORDS)
    )
    return array(*words).alias("parity")


def _lsh_buckets(
    hashed: DataFrame, sets: DataFrame, band_size: int, bands: int
) -> DataFrame:
    """Return one row per set and LSH band, with the ``band`` hash and the set's ``id``.

    A signature is larger than most sets, and every task holding part of a set would shuffle a full
    one. Items are therefore partitioned by set first, unless the set is too large for one task.
    """
    passes = lit(list(range(math.ceil(bands / _BANDS_PER_PASS))))
    minhashes = [
        F.min(xxhash64("_hash", "pass_no", lit(n)))
        for n in range(_BANDS_PER_PASS * band_size)
    ]
    band_keys = [
        xxhash64(*minhashes[n : n + band_size])
        for n in range(0, len(minhashes), band_size)
    ]

    def get_items(condition: Column) -> DataFrame:
        return lookup(
            hashed.select("id", "_hash"), sets.filter(condition), ["id"], "left_semi"
        )

    def hash_bands(items: DataFrame) -> DataFrame:
        by_pass = items.withColumn("pass_no", explode(passes)).groupBy("id", "pass_no")
        return by_pass.agg(array(*band_keys).alias("bands"))

    is_small = col("size") <= _ITEMS_IN_ONE_TASK
    signatures = hash_bands(spread(materialize(get_items(is_small)), "id")).union(
        hash_bands(get_items(~is_small))
    )
    return materialize(signatures).select(explode("bands").alias("band"), "id")


def _find_candidate_pairs(
    buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs that share an LSH bucket and could reach the threshold.

    The Hamming distance between parity bitmaps is a lower bound on the size of the sets' symmetric
    difference. This prunes most chance collisions, which grow quadratically with the number of
    sets, without dropping any true match.
    """
    shared_bands = count_by(buckets, ["band"], "owners").filter(col("owners") > 1)
    buckets = lookup(buckets, shared_bands.select("band", _tile_count()), ["band"])
    buckets = lookup(buckets, sets.select("id", "size", "parity"), ["id"])
    buckets = materialize(buckets, as_table=True)
    small = buckets.toDF("band", "small", "tiles", "small_size", "small_parity")
    large = buckets.toDF("band", "large", "tiles", "large_size", "large_parity")
    hamming_distance = sum(
        bit_count(col("small_parity")[n].bitwiseXOR(col("large_parity")[n]))
        for n in range(_PARITY_WORDS)
    )
    total_size = col("small_size") + col("large_size")
    return (
        tiled_join(small, large, ["band"], "large")
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(col("small_size") / col("large_size") >= threshold)
        .filter(
            (total_size - hamming_distance) / (total_size + hamming_distance)
            >= threshold
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _verified(
    candidates: DataFrame, members: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Compute exact Jaccard similarity by looking up the smaller set's items in the larger set."""
    candidate_ids = candidates.select(
        explode(array("small", "large")).alias("id")
    ).distinct()
    members = lookup(
        members, materialize(candidate_ids, as_table=True), ["id"], "left_semi"
    )
    members = materialize(members, as_table=True)
    small_items = lookup(
        members.withColumnRenamed("id", "small"), candidates, ["small"]
    )
    shared_items = lookup(
        small_items,
        members.withColumnRenamed("id", "large"),
        ["large", *item_cols],
        "left_semi",
    )
    union_size = col("small_size") + col("large_size") - col("shared")
    return count_by(shared_items, candidates.columns, "shared").select(
        "small", "large", "shared", (col("shared") / union_size).alias("similarity")
    )


def _expand_to_owner_pairs(
    pairs: DataFrame, owners: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Expand each pair of representative sets into all pairs of their owners."""
    pairs = lookup(
        pairs, distinct_sets.select(col("id").alias("large"), _tile_count()), ["large"]
    )
    left = lookup(owners.selectExpr("id AS small", "owner AS x"), pairs, ["small"])
    right = owners.select("id", "owner", _tile_count()).toDF("large", "y", "tiles")
    left, right = (materialize(side, as_table=True) for side in (left, right))
    return (
        tiled_join(left, right, ["large"], "y")
        .filter("small != large OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "shared", "similarity")
    )
