"""Rank items and itemsets by frequency."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, size

from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.joins import with_rank
from basketry.operators.mining import mine
from basketry.operators.packed import NO_LEVELS, PackedBaskets, collect_candidates
from basketry.sources.scratch import Materialized, store

_THRESHOLD_STEP = 4


def rank_items(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return (item, support_count, support, item_rank) for frequent items in canonical baskets; ties sort by item."""
    frequent = Baskets(baskets).shortlist(Threshold(min_support))
    item_counts = frequent.select(
        "item",
        "mentions AS support_count",
        "try_divide(mentions, basket_count) AS support",
    )
    return with_rank(
        item_counts.spread(item_counts.rows),
        [desc("support_count"), "item"],
        "item_rank",
    )


def mine_top_itemsets(baskets: DataFrame, limit: int) -> DataFrame:
    """Return (itemset_rank, itemset, support_count, support) for the ``limit`` most frequent sets of 2+ items.

    Ties are broken by length, then by items, both ascending. A subset therefore always ranks before its supersets,
    so only itemsets built from the top pairs need to be counted, regardless of the number of ties.
    """
    if limit < 1:
        raise ValueError(f"the number of itemsets must be at least 1, not {limit}")

    def select_top(counts: DataFrame) -> DataFrame:
        non_singletons = counts.where("size(itemset) > 1")
        return non_singletons.orderBy(
            desc("support_count"), size("itemset"), "itemset"
        ).limit(limit)

    source = Baskets(baskets)
    trial_min_count = _get_count_at_rank(source.tally, limit + 1)
    while True:
        frequent = mine(
            source, Threshold.at_least(trial_min_count), max_length=2
        ).itemsets
        top_pairs = store(select_top(frequent.frame), lowest="min(support_count)")
        if top_pairs.rows == limit or trial_min_count <= 1:
            break
        trial_min_count //= _THRESHOLD_STEP

    min_count = top_pairs.measures["lowest"] if top_pairs.rows == limit else 1
    # A k-itemset can rank only if all 2^k - k - 1 of its subsets with 2+ items do, which bounds the length.
    max_length = next(
        length for length in count(2) if 2 ** (length + 1) - length - 2 > limit
    )
    result = NO_LEVELS
    if collected := collect_candidates(top_pairs):
        vocabulary, seeds = collected
        result = PackedBaskets(source, vocabulary).search(
            seeds, select_top, min_count, max_length
        )
    top_itemsets = result.itemsets
    if not result.complete:
        top_itemsets = select_top(
            mine(
                source, Threshold.at_least(min_count), max_length=max_length
            ).itemsets.frame
        )
    return top_itemsets.selectExpr(
        "row_number() OVER (ORDER BY support_count DESC, size(itemset), itemset) AS itemset_rank",
        "itemset",
        "support_count",
        f"try_divide(support_count, {source.count}L) AS support",
    )


def _get_count_at_rank(item_counts: Materialized, rank: int) -> int:
    top_counts = (
        item_counts.frame.where("item IS NOT NULL")
        .select("mentions")
        .orderBy(desc("mentions"))
        .take(rank)
    )
    return top_counts[-1].mentions if top_counts else 1
