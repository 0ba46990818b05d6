"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from playmart.functions.columns import all_of
from playmart.session import broadcast_limit, spread
from playmart.sources import files


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column that holds each DataFrame's key."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup_df`` of any size.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise AQE splits a hot
    key across tasks, but only if the join's two shuffles are not shared with an aggregation by
    that key before or after it. Joining on a hash of the key as well as the key gives the join its
    own partitioning, so the skew join optimization always applies.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    aliases = {name: f"_details_{name}" for name in on}
    key_pairs = [(col(name), col(alias)) for name, alias in aliases.items()]
    same_key = all_of(a.eqNullSafe(b) if nulls_match else a == b for a, b in key_pairs)
    # Equal numbers of different types hash differently, so cast to the key types of ``df`` first.
    lookup_keys = [col(aliases[name]).try_cast(df.schema[name].dataType) for name in on]
    same_hash = xxhash64(*on) == xxhash64(*lookup_keys)
    joined = df.join(lookup_df.withColumnsRenamed(aliases), same_hash & same_key, how)
    return joined.drop(*aliases.values())


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the total input file size of ``df`` exceeds the broadcast threshold."""
    spark = df.sparkSession
    threshold = broadcast_limit(spark)
    running_sizes = accumulate(
        files.size(spark, unquote(path)).bytes for path in df.inputFiles()
    )
    return any(size > threshold for size in running_sizes)


def hint_hash_join_if_large(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the input files of ``df`` are too large to broadcast.

    Spark would default to a sort-merge join, and sorting a wide event log causes an extra spill to
    disk. With a hash join, each task holds only its partition of ``df`` and streams the other side.
    """
    return df.hint("shuffle_hash") if exceeds_broadcast_threshold(df) else df


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], right_id: str
) -> DataFrame:
    """Run a salted inner join for many-to-many keys whose output is much larger than their input.

    Spark cannot predict this fan-out from the input size, so both sides need a ``tiles`` column
    with the number of salt buckets for each key. Each right row is hashed to one tile, and each
    left row is replicated to all of them.
    Both should be stored tables, as ``left`` is read twice and a small ``right`` is broadcast.
    """
    join_keys = [*on, "_tile"]
    replicated = left.withColumn("_tile", explode(sequence(lit(0), col("tiles") - 1)))
    salted = right.withColumn("_tile", pmod(xxhash64(right_id), "tiles")).drop("tiles")
    return spread(replicated, *join_keys).join(salted, join_keys).drop("_tile")
