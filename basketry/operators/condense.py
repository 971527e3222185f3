"""Condensed mining results: closed itemsets, non-redundant rules and taxonomy ancestor pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, expr

from basketry.functions.subsets import leave_one_out_subsets
from basketry.functions.thresholds import validate_min_confidence
from basketry.operators.joins import lookup_join
from basketry.operators.mining import MiningResult
from basketry.operators.rules import (
    RULE_COLUMNS,
    derive_mined_rules,
    store_itemsets,
    explode_subsets,
)
from basketry.sources.scratch import Materialized, store

# Rounding can put two rules of equal confidence on opposite sides of a threshold. This far exceeds that error.
_ROUNDING_TOLERANCE = 1e-12


def find_closed_itemsets(mined: MiningResult) -> DataFrame:
    """Return the frequent itemsets that have no proper superset with the same support count.

    ``is_maximal`` flags those with no frequent superset. Support is anti-monotone, so only supersets with one more
    item need to be checked.
    """
    by, itemsets = mined.baskets.by, mined.itemsets
    subsets = explode(concat(array("itemset"), leave_one_out_subsets("itemset"))).alias(
        "subset"
    )
    return (
        itemsets.spread(itemsets.rows * itemsets.measures["longest"])
        .select("*", subsets)
        .selectExpr(
            *by,
            "subset AS itemset",
            "support_count",
            "support",
            "size(subset) < size(itemset) AS from_above",
        )
        .groupBy(*by, "itemset")
        .agg(
            expr("max(support_count) AS support_count"),
            expr("max(support) AS support"),
            expr("max(if(from_above, support_count, 0)) AS superset_count"),
        )
        .where("size(itemset) > 0 AND superset_count < support_count")
        .selectExpr("* EXCEPT (superset_count)", "superset_count = 0 AS is_maximal")
    )


def find_non_redundant_rules(mined: MiningResult, min_confidence: float) -> DataFrame:
    """Return the rules where no proper subset of the antecedent predicts the consequent with equal or higher confidence.

    Confidences are compared as exact ratios of counts. Cheap filters run first: an antecedent must have lower support
    than each of its subsets, and higher confidence than those with one item fewer. All subsets are enumerated only
    for the remaining rules.
    """
    threshold = validate_min_confidence(min_confidence)
    by = mined.baskets.by
    derived = derive_mined_rules(
        mined.itemsets,
        _find_free_itemsets(mined),
        max(threshold - _ROUNDING_TOLERANCE, 0),
        by,
    )
    with_ids = derived.selectExpr(
        *by, *RULE_COLUMNS, "antecedent_count", "monotonically_increasing_id() AS rule"
    )
    rules = store(with_ids, longest="max(size(antecedent))")
    candidates = rules.spread(rules.rows * rules.measures["longest"]).where(
        f"confidence >= {threshold!r}D"
    )
    if rules.measures["longest"] > 1:
        candidates = _drop_dominated_rules(
            candidates,
            candidates.withColumn("part", explode(leave_one_out_subsets("antecedent"))),
            rules,
            by,
        )
    if rules.measures["longest"] > 2:
        remaining = store(candidates, parts="sum(pow(2, size(antecedent)))")
        candidates = remaining.spread(remaining.measures["parts"])
        candidates = _drop_dominated_rules(
            candidates,
            explode_subsets(
                candidates.where("size(antecedent) > 2"), "antecedent", "part"
            ),
            rules,
            by,
        )
    return candidates.selectExpr(*by, *RULE_COLUMNS)


def drop_itemsets_with_ancestors(
    mined: MiningResult, taxonomy: DataFrame
) -> MiningResult:
    """Drop itemsets that contain both a taxonomy ``item`` and its ``ancestor``."""
    join_keys = [*mined.baskets.by, "itemset"]
    itemsets = mined.itemsets
    itemsets_df = itemsets.spread(itemsets.rows * itemsets.measures["longest"])
    exploded = itemsets_df.selectExpr(*join_keys, "explode(itemset) AS item")
    redundant = lookup_join(exploded, store(taxonomy), ["item"]).where(
        "array_contains(itemset, ancestor)"
    )
    return replace(
        mined,
        itemsets=store_itemsets(
            itemsets_df.join(redundant.hint("merge"), join_keys, "anti")
        ),
    )


def _find_free_itemsets(mined: MiningResult) -> Materialized:
    """Return the frequent itemsets with lower support than each of their non-empty proper subsets."""
    by, itemsets = mined.baskets.by, mined.itemsets
    subsets = itemsets.spread(itemsets.rows * itemsets.measures["longest"])
    subsets = subsets.withColumn("part", explode(leave_one_out_subsets("itemset")))
    subset_counts = itemsets.select(
        *by, "itemset AS part", "support_count AS part_count"
    )
    flagged = lookup_join(subsets, subset_counts, [*by, "part"], "left").groupBy(
        *itemsets.frame.columns
    )
    flagged = flagged.agg(expr("any(part_count <=> support_count) AS has_equal"))
    return itemsets.bounding(flagged.where("NOT has_equal").drop("has_equal"))


def _drop_dominated_rules(
    candidates: DataFrame, subsets: DataFrame, rules: Materialized, by: Sequence[str]
) -> DataFrame:
    """Drop candidates where one of the antecedent's ``subsets`` predicts the consequent with equal or higher confidence."""
    subset_rules = rules.select(
        *by,
        "antecedent AS part",
        "consequent",
        "support_count AS part_hits",
        "antecedent_count AS part_count",
    )
    dominated = lookup_join(subsets, subset_rules, [*by, "part", "consequent"]).where(
        "part_hits::decimal(19) * antecedent_count >= support_count::decimal(19) * part_count"
    )
    return candidates.join(
        dominated.select("rule").distinct().hint("merge"), "rule", "anti"
    )
