"""Basket completion: predict a basket's missing items from long-format rows (``key``, item)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr

from basketry.functions.subsets import leave_one_out_subsets
from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets, collect_baskets
from basketry.operators.joins import lookup_join, with_rank
from basketry.operators.mining import mine
from basketry.operators.suggestions import recommend
from basketry.sources.scratch import Materialized, store

_MIN_EXAMPLES = 3


def learn_item_rules(
    df: DataFrame,
    key: str,
    min_support: float,
    min_confidence: float,
    max_length: float = math.inf,
) -> DataFrame:
    """Learn single-consequent rules (antecedent, item, confidence) that meet the support and confidence thresholds.

    A rule is pruned if a parent rule (one antecedent item fewer) has at least the same confidence. Pruning does not
    affect the recommendations.
    """
    mined = mine(
        Baskets(df, key=[key]),
        Threshold(min_support, _MIN_EXAMPLES),
        max_length=max_length,
    )
    rules = store(
        mined.item_rules(min_confidence).select("antecedent", "item", "confidence")
    )
    subsets = rules.spread(rules.rows).withColumn(
        "part", explode(leave_one_out_subsets("antecedent"))
    )
    parent_rules = rules.select("antecedent AS part", "item", "confidence AS to_beat")
    grouped = lookup_join(subsets, parent_rules, ["part", "item"], "left").groupBy(
        *rules.frame.columns
    )
    return (
        grouped.agg(expr("coalesce(max(to_beat), 0) AS to_beat"))
        .where("confidence > to_beat")
        .drop("to_beat")
    )


def rank_by_popularity(df: DataFrame, key: str) -> DataFrame:
    """Return (item, popularity), ranked from 1 by descending basket count with ties broken by ascending item."""
    basket_counts = df.groupBy("item").agg(expr(f"count(DISTINCT {key}) AS baskets"))
    return with_rank(basket_counts, [desc("baskets"), "item"], "popularity").drop(
        "baskets"
    )


def hold_out_last_item(df: DataFrame, key: str, position_column: str) -> DataFrame:
    """Hold out each basket's last item by ``position_column``.

    Returns (``key``, hidden, item), pairing the held-out item with each of the basket's other distinct items.
    """
    held_out = store(
        df.groupBy(key).agg(
            expr(f"max(struct({position_column}, item)).item AS hidden")
        )
    )
    return (
        lookup_join(df.select(key, "item"), held_out, [key])
        .where("item != hidden")
        .distinct()
    )


def complete(
    observed_df: DataFrame, key: str, rules: DataFrame, top_k: int
) -> DataFrame:
    """Return (``key``, hidden, suggestions) with up to ``top_k`` new items, ranked by their best rule's confidence."""
    baskets = collect_baskets(observed_df, [key, "hidden"])
    suggestions_expr = expr(
        "sort_array(collect_list(struct(item_rank, item))).item AS suggestions"
    )
    suggestions = (
        recommend(baskets, key, rules, top_k).groupBy(key).agg(suggestions_expr)
    )
    completed = baskets.join(suggestions.hint("merge"), key, "left")
    return completed.selectExpr(
        key, "hidden", "coalesce(suggestions, array()) AS suggestions"
    )


def popularity_hits(
    observed_df: DataFrame, key: str, popularity: Materialized, top_k: int
) -> DataFrame:
    """Return (``key``, hit): whether ``hidden`` is among the ``top_k`` most popular items not seen in the basket."""
    ranked = lookup_join(observed_df, popularity, ["item"], "left")
    ranked = lookup_join(
        ranked,
        popularity.select("item AS hidden", "popularity AS wanted"),
        ["hidden"],
        "left",
    )
    hit_expr = f"coalesce(max(wanted) - count_if(popularity < wanted) <= {top_k}, false) AS hit"
    return ranked.groupBy(key).agg(expr(hit_expr))
