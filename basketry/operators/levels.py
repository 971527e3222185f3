"""Intermediate results of level-wise mining as DataFrames: the negative border, intersections and pruned baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.candidates import generate_pruned_candidates
from basketry.operators.containment import ItemsetMatcher
from basketry.operators.index import summarize_index
from basketry.operators.joins import lookup_join
from basketry.operators.lookup import map_items
from basketry.operators.mining import mine
from basketry.operators.support import ItemsetCounter
from basketry.operators.vertical import PARENTS


def find_negative_border(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return (itemset, support_count, support) for infrequent sets of 2+ items whose proper subsets are all frequent."""
    frequent = mine(Baskets(baskets), Threshold(min_support)).itemsets
    infrequent = lookup_join(
        generate_pruned_candidates(frequent), frequent, ["itemset"], "anti"
    )
    counts = ItemsetCounter(infrequent).count(baskets)
    support_sql = f"try_divide(support_count, {counts.measures['baskets']}L) AS support"
    return counts.frame.where("size(itemset) > 0").selectExpr("*", support_sql)


def triple_intersections(
    baskets: DataFrame, basket_id: str, min_support: float
) -> DataFrame:
    """Return the vertical miner's level-3 intersections for every triple whose pairs are all frequent.

    Output columns: itemset; left_count and right_count, the support counts of its parents; support_count and id_xor,
    the count and ID checksum of the baskets containing both parents; and is_frequent.
    """
    threshold = Threshold(min_support)
    result = mine(Baskets(baskets), threshold, max_length=2)
    pairs = result.itemsets.where("size(itemset) = 2")
    triples = generate_pruned_candidates(pairs).selectExpr("itemset", *PARENTS)
    for side in ("left", "right"):
        parent_counts = pairs.select(
            f"itemset AS {side}_parent", f"support_count AS {side}_count"
        )
        triples = lookup_join(triples, parent_counts, [f"{side}_parent"])
    matcher = ItemsetMatcher(triples.select("itemset", "left_count", "right_count"))
    intersections = summarize_index(
        matcher.match(baskets.select(basket_id, "items")), basket_id, "set_id"
    )
    return matcher.sets.frame.join(
        intersections.hint("merge"), "set_id", "left"
    ).selectExpr(
        "itemset",
        "left_count",
        "right_count",
        "coalesce(basket_count, 0) AS support_count",
        "coalesce(id_xor, 0) AS id_xor",
        f"coalesce(basket_count, 0) >= {threshold.count(result.baskets.count)} AS is_frequent",
    )


def trim_baskets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Remove infrequent items from canonical baskets, sort the rest by descending frequency, and add removed_count.

    Baskets left with fewer than two items are dropped.
    """
    frequent = Baskets(baskets).shortlist(Threshold(min_support))
    sort_keys = frequent.select("item", "struct(-mentions AS rarity, item) AS value")
    trimmed = map_items(
        baskets.selectExpr("*", "size(items) AS _size"), sort_keys, min_size=2
    )
    return trimmed.selectExpr(
        "* EXCEPT (items, _size)",
        "items.item AS items",
        "_size - size(items) AS removed_count",
    )


def shrink_baskets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return canonical baskets with the last_level at which they are retained and their ``items`` at that level.

    At level k, a basket keeps only items in frequent k-itemsets and is retained if more than k remain. An item appears
    at every level up to its *depth*, the length of its longest frequent itemset. One lookup therefore covers all levels:
    with items sorted by descending depth, a basket is retained at level k if the item at 0-based index k has depth >= k.
    """
    frequent = mine(Baskets(baskets), Threshold(min_support)).itemsets
    exploded = frequent.spread(frequent.rows).selectExpr(
        "size(itemset) AS depth", "explode(itemset) AS item"
    )
    item_depths = exploded.groupBy("item").agg(
        expr("struct(max(depth) AS depth, item) AS value")
    )
    return (
        map_items(
            baskets, frequent.bounding(item_depths, factor=2).tightened(), min_size=2
        )
        .selectExpr(
            "*",
            "size(filter(reverse(items.depth), (depth, place) -> depth >= place)) - 1 AS last_level",
        )
        .selectExpr(
            "* EXCEPT (items)",
            "sort_array(filter(items, held -> held.depth >= last_level).item) AS items",
        )
    )
