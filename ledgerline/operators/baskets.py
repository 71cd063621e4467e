"""Exact co-occurrence counts for item pairs that share at least two baskets.

With a full self-join, one very large basket could dominate the job with pairs that occur nowhere
else. This module uses an overlap join with a prefix filter instead (Chaudhuri, Ganti and Kaushik,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006):

- Each item's largest basket is held out. A recurring pair still co-occurs in another basket.
- Only those candidate pairs are checked against the one held-out basket they could share.
- The remaining pairs of a large basket are split into tiles, so no single task processes them all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.joins import join_lookup
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sharing import add_optimizer_barrier

ITEMS_PER_TILE_SIDE = 256


def find_frequent_pairs(
    basket_items: DataFrame, tile_side: int = ITEMS_PER_TILE_SIDE
) -> DataFrame:
    """Find pairs `item_a` < `item_b` in two or more baskets, given distinct `(basket, item)` rows.

    `shared` counts baskets with both items; `baskets_a` and `baskets_b` count baskets per item.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = add_optimizer_barrier(
        join_lookup(basket_items, basket_sizes, ["basket"])
    )
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    item_stats = materialize(item_stats.filter("baskets > 1"), "items")

    candidates = join_lookup(
        with_sizes.filter("size > 1"), item_stats, ["item"], "inner"
    )
    pairs = _count_cooccurrences(
        candidates.filter("basket != largest.basket"), tile_side
    )
    for side in ("a", "b"):
        side_stats = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        pairs = join_lookup(pairs, side_stats, [f"item_{side}"])

    held_out_baskets = item_stats.select("largest.basket").distinct()
    held_out_items = join_lookup(
        basket_items, held_out_baskets, ["basket"], "left_semi"
    )
    return (
        _add_held_out_cooccurrence(pairs, held_out_items)
        .filter("shared > 1")
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _count_cooccurrences(candidates: DataFrame, tile_side: int) -> DataFrame:
    """Count shared baskets per pair using a self-join that maps each pair to one tile `x <= y`."""
    num_buckets = F.ceil(F.col("size") / tile_side)
    bucket = F.pmod(F.xxhash64("item"), num_buckets)
    tile_y = F.explode(F.sequence(bucket, num_buckets - 1)).alias("y")
    tile_x = F.explode(F.sequence(F.lit(0).cast("long"), bucket)).alias("x")
    left = candidates.select(
        "basket", bucket.alias("x"), tile_y, F.col("item").alias("one")
    )
    right = candidates.select(
        "basket", tile_x, bucket.alias("y"), F.col("item").alias("other")
    )
    # Force a sort-merge join: a broadcast join would keep all tiles of a basket in one task.
    return (
        left.join(right.hint("merge"), ["basket", "x", "y"])
        .filter("x < y OR one < other")
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _add_held_out_cooccurrence(
    pairs: DataFrame, held_out_items: DataFrame
) -> DataFrame:
    """Increment `shared` if both items are in the smaller held-out basket (the only candidate)."""
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    probes = pairs.withColumns(
        {
            "basket": F.least("largest_a", "largest_b")["basket"],
            "item": F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )
    joined = join_lookup(
        probes, held_out_items.withColumn("found", F.lit(1)), ["basket", "item"]
    )
    return joined.withColumn("shared", F.col("shared") + F.zeroifnull("found"))
