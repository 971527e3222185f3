"""Classify baskets with class association rules, assigning the label of the strongest matching rule."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, size

from basketry.functions.subsets import leave_one_out_subsets
from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.containment import ItemsetMatcher
from basketry.operators.joins import lookup_join
from basketry.operators.mining import mine
from basketry.operators.support import ItemsetCounter
from basketry.sources.scratch import store

_MIN_EXAMPLES = 4


def learn_class_rules(
    training_df: DataFrame,
    min_support: float = 0.25,
    max_length: float = math.inf,
    min_gain: float = 0.02,
) -> DataFrame:
    """Learn rules (antecedent, label, confidence, strength) from baskets with ``items`` and ``label`` columns.

    Support is computed per class, so minority classes also get rules. Strength is the Laplace-smoothed confidence,
    which discounts rules with few examples. A rule is kept if it is more than ``min_gain`` stronger than every parent
    rule (same label, one item fewer). A default rule with an empty antecedent predicts the most frequent label.
    """
    training = store(training_df.select("items", "label"))
    mined = mine(
        Baskets(training.frame, by=["label"]),
        Threshold(min_support, _MIN_EXAMPLES),
        max_length=max_length,
    )
    totals = (
        ItemsetCounter(mined.itemsets.frame)
        .count(training.frame)
        .select("itemset", "support_count AS total")
    )
    rule_exprs = (
        "label",
        "support_count / total AS confidence",
        "(support_count + 1) / (total + 2) AS strength",
    )
    itemset_counts = lookup_join(mined.itemsets.frame, totals, ["itemset"])
    rules = store(itemset_counts.selectExpr("itemset AS antecedent", *rule_exprs))

    subsets = rules.spread(rules.rows).withColumn(
        "part", explode(leave_one_out_subsets("antecedent"))
    )
    parent_rules = rules.select(
        "antecedent AS part", "label", "strength AS part_strength"
    )
    pruned_rules = (
        lookup_join(subsets, parent_rules, ["part", "label"], "left")
        .groupBy(*rules.frame.columns)
        .agg(expr("coalesce(max(part_strength), 0) AS to_beat"))
        .where(f"strength > to_beat + {min_gain!r}D")
        .drop("to_beat")
    )
    labels = training.frame.groupBy("label").agg(
        expr("count(*) AS support_count"), expr(f"{training.rows}L AS total")
    )
    majority_class = labels.orderBy(desc("support_count"), "label").limit(1)
    return pruned_rules.union(
        majority_class.selectExpr("array() AS antecedent", *rule_exprs)
    )


def classify(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each basket's key columns with the antecedent, label and confidence of its best matching rule.

    All columns except ``items`` form the key, which must uniquely identify a basket. If there are no rules, the
    antecedent is empty and label and confidence are null.
    """
    key_columns = [name for name in baskets.columns if name != "items"]
    precedence = [desc("strength"), size("antecedent"), "antecedent", "label"]
    matcher = ItemsetMatcher(rules, "antecedent", order=precedence)
    if matcher.sets.rows:
        best_matches = (
            matcher.match(baskets)
            .groupBy(*key_columns)
            .agg(expr("min(set_id) AS set_id"))
        )
    else:
        best_matches = baskets.selectExpr(*key_columns, "bigint(null) AS set_id")
    predictions = lookup_join(best_matches, matcher.sets, ["set_id"], "left")
    return predictions.selectExpr(
        *key_columns,
        "coalesce(antecedent, array()) AS antecedent",
        "label",
        "confidence",
    )
