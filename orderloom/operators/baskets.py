"""Exact frequent item pair mining that avoids generating pairs from the largest baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import skew_join, top_per_key
from orderloom.sources.scratch import materialize

TILE_ITEMS = 256


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find the item pairs that co-occur in at least ``min_baskets`` baskets.

    Expects ``basket`` and ``item`` columns. Returns one row per pair (``item_a < item_b``) with the
    shared basket count, each item's basket count, and the lift.

    Uses prefix filtering. After infrequent items are dropped, each item's ``min_baskets - 1`` largest
    baskets are *deferred*. A frequent pair must co-occur in at least one basket that is deferred for
    neither item, so only those baskets generate candidates. Deferred baskets are only probed to
    complete the counts. A basket that contains nearly every item therefore generates no candidates.
    """
    basket_items = materialize(df.select("basket", "item").distinct(), "baskets")
    entries = materialize(
        _filter_frequent_entries(basket_items, min_baskets), "frequent-items"
    )
    deferred = materialize(_select_largest_baskets(entries, min_baskets), "deferred")

    prefix_entries = entries.join(
        deferred.select("item", "last_proposing"), "item"
    ).filter("place <= last_proposing")
    probes = _build_deferred_probes(
        _count_cooccurrences(prefix_entries, tile_items), deferred
    )
    total_baskets = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    return (
        probes.join(
            entries.select("basket", "item", F.lit(True).alias("found")),
            ["basket", "item"],
            "left",
        )
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg((F.max("meetings") + F.count("found")).alias("shared"))
        .filter(F.col("shared") >= min_baskets)
        .withColumn(
            "lift",
            F.col("shared")
            * total_baskets
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
        )
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b", "lift")
    )


def _filter_frequent_entries(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Filter to frequent items, adding item ``support``, basket ``size`` and the basket sort key ``place``."""
    item_support = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_baskets)
    )
    frequent_entries = skew_join(basket_items, item_support, "item")
    basket_sizes = frequent_entries.groupBy("basket").agg(F.count("*").alias("size"))
    return skew_join(frequent_entries, basket_sizes, "basket").withColumn(
        "place", F.struct("size", "basket")
    )


def _select_largest_baskets(entries: DataFrame, count: int) -> DataFrame:
    """Return each item's ``count - 1`` largest baskets as ``deferred``, with the sort key of the next largest."""
    return (
        top_per_key(entries, ["item"], [F.desc("size"), F.desc("basket")], count)
        .groupBy("item", "support")
        .agg(
            F.collect_list(F.when(F.col("row_num") < count, F.col("basket"))).alias(
                "deferred"
            ),
            F.min("place").alias("last_proposing"),
        )
    )


def _count_cooccurrences(entries: DataFrame, tile_items: int) -> DataFrame:
    """Count co-occurrences per item pair, splitting a large basket's self-join into independent square tiles."""
    tiled = entries.select(
        "basket", "item", F.ceil(F.col("size") / tile_items).alias("tiles")
    ).select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), F.col("tiles")).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias(
            "other"
        ),
    )
    left = tiled.selectExpr(
        "basket", "own AS tile_a", "other AS tile_b", "item AS item_a"
    )
    right = tiled.selectExpr(
        "basket", "other AS tile_a", "own AS tile_b", "item AS item_b"
    )
    # Force a sort-merge join: a broadcast join would leave all of a basket's tiles in the task that read it.
    return (
        left.join(right.hint("merge"), ["basket", "tile_a", "tile_b"])
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("meetings"))
    )


def _build_deferred_probes(candidates: DataFrame, deferred: DataFrame) -> DataFrame:
    """Build the (``basket``, ``item``) lookups needed to complete each candidate pair's count.

    Any shared basket not yet counted is in the deferred list of the item whose prefix ends first.
    """
    deferred_a, deferred_b = (
        deferred.selectExpr(f"item AS item_{side}", f"struct(*) AS {side}")
        for side in "ab"
    )
    return (
        candidates.join(deferred_a, "item_a")
        .join(deferred_b, "item_b")
        .withColumn(
            "a_stops_first", F.col("a.last_proposing") <= F.col("b.last_proposing")
        )
        .selectExpr(
            *candidates.columns,
            "a.support AS baskets_a",
            "b.support AS baskets_b",
            "explode_outer(IF(a_stops_first, a.deferred, b.deferred)) AS basket",
            "IF(a_stops_first, item_b, item_a) AS item",
        )
    )
