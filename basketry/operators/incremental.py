"""Incrementally update frequent itemsets for a new batch, using at most one counting pass over the history.

An itemset below the old threshold can only reach the new one if its count in the batch makes up the difference
between the two (Cheung, Han, Ng and Wong, 1996). So only the batch is mined, at that difference, and only the
candidates that are not already known are counted in the history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.joins import lookup_join
from basketry.operators.mining import mine
from basketry.operators.packed import mine_packed
from basketry.operators.support import ItemsetCounter
from basketry.sources.scratch import store


def mine_itemset_counts(baskets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return (itemset, support_count) for the frequent itemsets, plus the empty itemset with the total basket count."""
    mined = mine(Baskets(baskets), threshold)
    total_df = baskets.sparkSession.range(0, 1, 1, 1).selectExpr(
        "array()", f"{mined.baskets.count}L"
    )
    return mined.itemsets.frame.select("itemset", "support_count").union(total_df)


def compute_itemset_changes(
    itemset_counts: DataFrame,
    history: DataFrame,
    batch: DataFrame,
    threshold: Threshold,
) -> DataFrame:
    """Return (itemset, change, old_count, support_count) for itemsets that are frequent before or after ``batch``.

    ``itemset_counts`` must be the result of ``mine_itemset_counts`` on ``history`` at the same threshold. ``change``
    is ``added``, ``removed`` or ``stayed``. The empty itemset is always ``stayed``.
    """
    known = store(itemset_counts, baskets="max(support_count)")
    new_baskets = Baskets(batch)
    old_min_count = max(threshold.count(known.measures["baskets"]), 1)
    min_count = threshold.count(known.measures["baskets"] + new_baskets.count)

    levels = mine_packed(
        new_baskets,
        new_baskets.shortlist(Threshold.at_least(min_count - old_min_count + 1)),
        math.inf,
    )
    candidates = levels.itemsets
    if not levels.complete:
        # In a tiny batch every subset of a long basket is a candidate, so a full recompute is cheaper.
        all_baskets = Baskets(history.select("items").union(batch.select("items")))
        candidates = mine(all_baskets, threshold).itemsets.frame
    new_candidates = store(
        lookup_join(candidates.select("itemset"), known, ["itemset"], "anti")
    )

    old_counts = known.frame.selectExpr(
        "itemset", "support_count AS old_count", "true AS was_frequent"
    )
    if new_candidates.rows:
        history_counts = (
            ItemsetCounter(new_candidates.frame)
            .count(history)
            .frame.where("size(itemset) > 0")
        )
        old_counts = old_counts.union(
            history_counts.selectExpr("itemset", "support_count", "false")
        )
    batch_counts = (
        ItemsetCounter(old_counts)
        .count(batch)
        .select("itemset", "support_count AS gain")
    )
    is_frequent = f"old_count + gain >= {min_count} OR size(itemset) = 0"
    return (
        lookup_join(old_counts, batch_counts, ["itemset"])
        .where(f"was_frequent OR {is_frequent}")
        .selectExpr(
            "itemset",
            f"CASE WHEN NOT was_frequent THEN 'added' WHEN {is_frequent} THEN 'stayed' ELSE 'removed' END AS change",
            "old_count",
            "old_count + gain AS support_count",
        )
    )
