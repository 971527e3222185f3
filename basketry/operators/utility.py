"""High-utility itemset mining: find itemsets with a high total value, regardless of support (Liu and Qu, 2012).

Utility is not anti-monotone, so pruning uses an upper bound instead: an itemset's utility plus its remaining utility
(the value of all later items in its baskets). Each level scans the materialized baskets and extends only the itemsets
whose upper bound meets the threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.joins import lookup_join
from basketry.sources.scratch import Materialized, store

_SUM_TYPE = "decimal(38)"


def mine_high_utility_itemsets(
    df: DataFrame, key: str, min_share: Fraction | float
) -> DataFrame:
    """Mine high-utility itemsets from long-format rows (``key``, item, value).

    Values are integers; rows with a null item or a null or negative value are ignored. An itemset's utility is the sum
    of its items' values over the baskets that contain it. It must be positive and at least ``min_share`` of the total
    value, compared using exact arithmetic. Returns the columns itemset, utility, utility_share and support_count.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"the share must lie above 0 and at most at 1, not {min_share}"
        )
    item_values = (
        df.where("item IS NOT NULL AND value >= 0")
        .groupBy(key, "item")
        .agg(expr("sum(value) AS value"))
    )
    grouped = item_values.groupBy(key).agg(
        expr("sort_array(collect_list(struct(item, value))) AS members")
    )
    remaining_utility = "aggregate(slice(members.value, place + 2, size(members)), 0L, (total, value) -> total + value)"
    suffix_expr = f"transform(members, (own, place) -> struct(own.item, own.value, {remaining_utility} AS later)) AS rest"
    baskets = store(
        grouped.selectExpr(suffix_expr),
        total=f"sum((rest[0].value + rest[0].later)::{_SUM_TYPE})",
        pairs="sum(pow(size(rest), 2))",
    )
    total_utility = baskets.measures["total"]
    min_utility = f"{max(1, math.ceil(Fraction(min_share) * total_utility))}BD"

    levels: list[Materialized] = []
    projected = baskets.spread(baskets.measures["pairs"]).selectExpr(
        "array() AS itemset", "0L AS utility", "rest"
    )
    while not levels or levels[-1].measures["promising"]:
        if levels:
            projected = lookup_join(
                projected,
                levels[-1].where("is_promising").select("itemset"),
                ["itemset"],
                "semi",
            )
        projected = projected.selectExpr(
            "*", "posexplode(rest) AS (place, next)"
        ).selectExpr(
            "concat(itemset, array(next.item)) AS itemset",
            "utility + next.value AS utility",
            "next.later",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
        candidates = projected.groupBy("itemset").agg(
            expr(f"sum(utility::{_SUM_TYPE}) AS worth"),
            expr(
                f"sum(if(later > 0, utility + later, 0)::{_SUM_TYPE}) >= {min_utility} AS is_promising"
            ),
            expr("count(*) AS support_count"),
        )
        levels.append(
            store(
                candidates.where(f"is_promising OR worth >= {min_utility}"),
                promising="count_if(is_promising)",
            )
        )
    itemsets = reduce(DataFrame.union, (level.frame for level in levels)).where(
        f"worth >= {min_utility}"
    )
    share_expr = f"try_divide(double(worth), {total_utility}D) AS utility_share"
    return itemsets.selectExpr(
        "itemset", "bigint(worth) AS utility", share_expr, "support_count"
    )
