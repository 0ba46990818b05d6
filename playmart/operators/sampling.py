"""Random sampling by row and by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, rand, xxhash64

from playmart.operators.ranking import top_k

_HASH_BUCKETS = 2**32


def sample_rows(df: DataFrame, size: int, seed: int | None = None) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, with a 1-based ``position``.

    The sample is uniform and takes a single scan, with no shuffle or sort of the full table.
    """
    return top_k(df.withColumn("_lot", rand(seed)), ["_lot"], size).drop("_lot")


def sample_by_key(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a random ``fraction`` of the keys.

    Selection depends only on the key and the seed, so it is consistent across tables and runs.
    """
    bucket = pmod(xxhash64(lit(seed), key_col), lit(_HASH_BUCKETS))
    return df.filter(bucket < int(fraction * _HASH_BUCKETS))
