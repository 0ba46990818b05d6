"""Frequent itemset mining with exact support counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    struct,
)

from playmart.operators.joins import lookup, tiled_join
from playmart.operators.keys import with_surrogate_key
from playmart.operators.ranking import count_by, top_k_per_group
from playmart.session import materialize

ITEMS_PER_TILE = 128


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket: Sequence[str],
    item_col: str,
    min_support: int,
    max_size: int,
    tile_size: int = ITEMS_PER_TILE,
) -> list[DataFrame]:
    """Find the itemsets of size 1 to ``max_size`` that occur in at least ``min_support`` baskets.

    ``basket_items`` has one row per basket and item, without nulls, and is read several times.
    The n-th result has the items ``item_1`` to ``item_n`` in ascending order and their ``support``.

    Itemsets are extended one item at a time, and only if frequent (Zaki, "Scalable Algorithms for
    Association Mining", 2000). Two optimizations handle any number of long baskets (those with
    more than ``tile_size`` items) without missing an itemset:

    * Their support is counted with bitmaps rather than by enumeration: each item has one bit per
      long basket, packed into 64-bit words, and an itemset's long baskets are the bitwise AND of
      its items' bitmaps. A frequent itemset that occurs in no short basket is generated from the
      shortest long basket containing it, so a long basket only combines items that also occur in
      ``min_support - 1`` longer ones.
    * A basket's remaining items are split across tasks in tiles of about ``tile_size`` items.
    """
    basket_items = basket_items.select(*basket, col(item_col).alias("item_1"))
    long_baskets = count_by(basket_items, basket, "items").filter(
        col("items") > tile_size
    )
    long_baskets = materialize(
        with_surrogate_key(long_baskets, "long_no"), as_table=True
    )
    tagged_items = lookup(basket_items, long_baskets, basket, "left")
    frequent_items = materialize(
        tagged_items.groupBy("item_1")
        .agg(count("*").alias("support"), count("long_no").alias("in_long"))
        .filter(col("support") >= min_support),
        as_table=True,
    )
    tagged_items = lookup(tagged_items, frequent_items.drop("support"), ["item_1"])
    long_basket_items = tagged_items.filter(isnotnull("long_no"))
    masks = long_basket_items.groupBy("item_1", shiftright("long_no", 6).alias("word"))
    masks = materialize(
        masks.agg(expr("bit_or(1L << int(long_no % 64)) AS bits")), as_table=True
    )

    longest_baskets = top_k_per_group(
        long_basket_items, ["item_1"], [desc("items"), "long_no"], min_support - 1
    )
    occurrences = lookup(
        tagged_items, longest_baskets, [*basket, "item_1"], "left_anti"
    ).select(
        *basket,
        "item_1",
        struct("in_long", col("item_1").alias("item")).alias("rarest"),
        isnull("long_no").alias("short"),
        coalesce(ceil(col("items") / tile_size), lit(1)).alias("tiles"),
    )
    itemsets = [frequent_items.drop("in_long")]
    for size in range(2, max_size + 1):
        item_cols = [f"item_{n}" for n in range(1, size + 1)]
        candidates = _grow(materialize(occurrences, as_table=True), basket, item_cols)
        itemsets.append(
            materialize(_filter_by_support(candidates, masks, item_cols, min_support))
        )
        occurrences = lookup(candidates, itemsets[-1], item_cols, "left_semi")
    return itemsets


def _grow(found: DataFrame, basket: Sequence[str], items: Sequence[str]) -> DataFrame:
    """Generate candidates by self-joining a basket's frequent itemsets on all but the last item."""
    *prefix_cols, last_col, new_col = items
    join_keys = [*basket, *prefix_cols]
    right_df = found.select(
        *join_keys, "tiles", col(last_col).alias(new_col), col("rarest").alias("other")
    )
    return (
        tiled_join(found, right_df, join_keys, new_col)
        .filter(col(last_col) < col(new_col))
        .select(
            *basket, *items, least("rarest", "other").alias("rarest"), "short", "tiles"
        )
    )


def _filter_by_support(
    candidates: DataFrame, masks: DataFrame, items: Sequence[str], min_support: int
) -> DataFrame:
    """Return the candidate itemsets that meet ``min_support``.

    Short baskets are counted directly. Long baskets are counted by intersecting the item bitmaps,
    starting with the rarest item.
    """
    itemsets = candidates.groupBy(*items, "rarest").agg(
        count_if("short").alias("support")
    )
    itemsets = materialize(
        itemsets.filter(col("support") + col("rarest.in_long") >= min_support)
    )
    overlap = itemsets.filter("rarest.in_long > 0").select(*items, "rarest.item")
    overlap = lookup(overlap, masks.toDF("item", "word", "bits"), ["item"])
    for item_col in items:
        overlap = lookup(
            overlap, masks.toDF(item_col, "word", "own"), [item_col, "word"]
        )
        overlap = (
            overlap.withColumn("bits", expr("bits & own"))
            .drop("own")
            .filter("bits != 0")
        )
    return (
        itemsets.drop("rarest")
        .union(overlap.select(*items, bit_count("bits")))
        .groupBy(*items)
        .agg(F.sum("support").alias("support"))
        .filter(col("support") >= min_support)
    )
