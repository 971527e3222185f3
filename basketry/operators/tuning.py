"""Profile baskets and evaluate candidate thresholds to size a mining run in advance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, size, when

from basketry.functions.literals import string_literal
from basketry.functions.thresholds import Threshold, validate_min_confidence
from basketry.operators import pairs
from basketry.operators.baskets import Baskets
from basketry.operators.joins import lookup_join, pairs_within_groups
from basketry.operators.mining import mine
from basketry.sources.scratch import store

# HyperLogLog with 2^15 registers has a standard error of 0.6%.
_REGISTER_BITS = 15
_QUANTILE_ACCURACY = 10_000


def compute_support_thresholds(
    baskets: DataFrame, by: Sequence[str], min_supports: Sequence[str]
) -> DataFrame:
    """Compute the minimum count and number of frequent items per group of canonical baskets and minimum support.

    Returns the columns ``by``, min_support, basket_count, min_count and frequent_items. ``min_supports`` are numeric
    strings, copied unchanged into the min_support column.
    """
    min_count_exprs = [
        Threshold(float(support)).sql("basket_count") for support in min_supports
    ]
    grouped = Baskets(baskets, by=by)
    result_structs = ", ".join(
        f"struct({string_literal(support)} AS min_support, basket_count, {min_count_expr} AS min_count,"
        f" count_if(item IS NOT NULL AND mentions >= {min_count_expr}) AS frequent_items)"
        for support, min_count_expr in zip(min_supports, min_count_exprs, strict=True)
    )
    return (
        lookup_join(grouped.tally.spread(grouped.tally.rows), grouped.group_sizes, by)
        .groupBy(*by, "basket_count")
        .agg(F.expr(f"array({result_structs}) AS outcomes"))
        .selectExpr(*by, "inline(outcomes)")
    )


def sweep_thresholds(
    baskets: DataFrame, min_supports: Sequence[str], min_confidences: Sequence[str]
) -> DataFrame:
    """Count the itemsets and rules for every combination of minimum support and minimum confidence.

    Returns the columns min_support, min_confidence, min_count, itemset_count, max_length and rule_count. Thresholds
    are numeric strings. Mining runs once at the lowest thresholds, since that result is a superset of all the others.
    """
    support_thresholds = {
        support: Threshold(float(support)) for support in min_supports
    }
    confidence_thresholds = {
        confidence: validate_min_confidence(float(confidence))
        for confidence in min_confidences
    }
    source = Baskets(baskets)
    min_counts = {
        support: threshold.count(source.count)
        for support, threshold in support_thresholds.items()
    }
    mined = mine(source, Threshold.at_least(min(min_counts.values())))
    itemsets = mined.itemsets.frame.selectExpr(
        "support_count", "size(itemset) AS length"
    )
    rules = mined.splits(min(confidence_thresholds.values())).selectExpr(
        "support_count", "confidence"
    )
    result_structs = ", ".join(
        f"struct({string_literal(support)} AS min_support, {string_literal(confidence)} AS min_confidence,"
        f" {min_count}L AS min_count, count_if(support_count >= {min_count} AND length > 0) AS itemset_count,"
        f" coalesce(max(if(support_count >= {min_count}, length, 0)), 0) AS max_length,"
        f" count_if(support_count >= {min_count} AND confidence >= {min_confidence!r}D) AS rule_count)"
        for (support, min_count), (confidence, min_confidence) in product(
            min_counts.items(), confidence_thresholds.items()
        )
    )
    itemsets_and_rules = itemsets.unionByName(rules, allowMissingColumns=True)
    return itemsets_and_rules.selectExpr(
        f"array({result_structs}) AS outcomes"
    ).selectExpr("inline(outcomes)")


def profile_baskets(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute size and cardinality statistics for the non-empty baskets in each group.

    Returns the columns ``by``, basket_count, max_size, distinct_items, distinct_pairs, median_size and p99_size.
    basket_count and max_size are exact; the other metrics are sketch estimates, typically within 1%. Every pair is
    added to the sketch, and pair generation for long baskets is distributed across tasks.
    """
    hashed = baskets.selectExpr(
        *by, "array_distinct(transform(items, item -> xxhash64(item))) AS hashes"
    )
    size_expr = "if(place = 0, size, null)"
    profile = store(
        hashed.selectExpr("*", "size(hashes) AS size")
        .selectExpr(*by, "size", "posexplode_outer(hashes) AS (place, item)")
        .groupBy(*by)
        .agg(
            F.expr(f"count({size_expr}) AS basket_count"),
            F.expr(f"max({size_expr}) AS max_size"),
            F.expr(f"{_distinct('item')} AS distinct_items"),
            F.expr(
                f"percentile_approx({size_expr}, array(0.5, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .where("basket_count > 0"),
        longest="max(max_size)",
    )
    item_pairs = pairs.expand_pairs(hashed, "hashes")
    if profile.measures["longest"] > pairs.LONG_BASKET:
        is_long = size("hashes") > pairs.LONG_BASKET
        long_baskets = hashed.where(is_long).withColumn(
            "_basket", monotonically_increasing_id()
        )
        tiled_pairs = pairs_within_groups(
            store(long_baskets.selectExpr(*by, "_basket", "explode(hashes) AS member")),
            [*by, "_basket"],
        )
        short_baskets = hashed.withColumn("hashes", when(~is_long, col("hashes")))
        item_pairs = pairs.expand_pairs(short_baskets, "hashes").unionByName(
            tiled_pairs.drop("_basket")
        )
    pair_counts = item_pairs.groupBy(*by).agg(
        F.expr(f"{_distinct('first ^ second')} AS distinct_pairs")
    )
    return profile.frame.join(pair_counts.hint("merge"), list(by), "left").selectExpr(
        "* EXCEPT (quantiles, distinct_pairs)",
        "coalesce(distinct_pairs, 0) AS distinct_pairs",
        "quantiles[0] AS median_size",
        "quantiles[1] AS p99_size",
    )


def _distinct(expr: str) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_REGISTER_BITS}))"
