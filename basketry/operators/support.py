"""Compute the support of given itemsets and rules in a set of baskets, whether or not they are frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr

from basketry.functions.subsets import explode_if_min_size
from basketry.functions.thresholds import validate_min_confidence
from basketry.operators.baskets import Baskets
from basketry.operators.containment import ItemsetMatcher
from basketry.operators.joins import lookup_join
from basketry.operators.packed import PackedBaskets, collect_candidates
from basketry.sources.scratch import Materialized, store


class ItemsetCounter:
    """Reusable support counter for sorted ``itemset`` values. Uses bitmaps for small candidate sets, otherwise a join."""

    def __init__(self, itemsets: DataFrame) -> None:
        empty_itemset = itemsets.sparkSession.range(0, 1, 1, 1).selectExpr(
            "array() AS itemset"
        )
        candidates = store(itemsets.select("itemset").union(empty_itemset).distinct())
        self._listed = collect_candidates(candidates)
        self._matcher = None if self._listed else ItemsetMatcher(candidates.frame)

    def count(self, baskets: DataFrame) -> Materialized:
        """Return itemset and support_count for each distinct itemset, in a single scan of the baskets' ``items``.

        The empty itemset is always included. Its count is the number of non-empty baskets, also in ``measures["baskets"]``.
        """
        if self._listed:
            vocabulary, candidates = self._listed
            counts = PackedBaskets(Baskets(baskets), vocabulary).count(candidates)
        else:
            non_empty_baskets = baskets.select(
                explode_if_min_size(array_compact("items"), 1).alias("items")
            )
            match_counts = (
                self._matcher.match(non_empty_baskets)
                .groupBy("set_id")
                .agg(expr("count(*) AS support_count"))
            )
            counts = self._matcher.sets.frame.join(
                match_counts.hint("merge"), "set_id", "left"
            ).fillna({"support_count": 0})
        return store(
            counts.selectExpr("itemset", "support_count"), baskets="max(support_count)"
        )


def with_support(baskets: DataFrame, entries: DataFrame) -> DataFrame:
    """Add support_count and support to rows with a canonical ``itemset``. Support is null if there are no baskets."""
    counts = ItemsetCounter(entries).count(baskets)
    support = expr(
        f"try_divide(support_count, {counts.measures['baskets']}L) AS support"
    )
    return lookup_join(entries, counts, ["itemset"]).select(
        *entries.columns, "support_count", support
    )


def measure_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add antecedent_count, support_count and basket_count to rows with a canonical antecedent and consequent."""
    rules = rules.selectExpr(
        "*", "sort_array(array_union(antecedent, consequent)) AS itemset"
    )
    counts = ItemsetCounter(
        rules.selectExpr("explode(array(antecedent, itemset)) AS itemset")
    ).count(baskets)
    antecedents = counts.select(
        "itemset AS antecedent", "support_count AS antecedent_count"
    )
    rules_with_counts = lookup_join(
        lookup_join(rules, antecedents, ["antecedent"]), counts, ["itemset"]
    )
    return rules_with_counts.selectExpr(
        "* EXCEPT (itemset)", f"{counts.measures['baskets']}L AS basket_count"
    )


def evaluate_on_holdout(
    rules: DataFrame, holdout_baskets: DataFrame, min_confidence: float
) -> DataFrame:
    """Compute counts and confidence for mined rules on a holdout set. ``holds`` flags those meeting ``min_confidence``."""
    threshold = validate_min_confidence(min_confidence)
    stored_rules = store(rules.select("antecedent", "consequent", "confidence"))
    return measure_rules(
        holdout_baskets, stored_rules.spread(stored_rules.rows)
    ).selectExpr(
        "antecedent",
        "consequent",
        "confidence",
        "antecedent_count AS later_antecedent_count",
        "support_count AS later_support_count",
        "try_divide(support_count, antecedent_count) AS later_confidence",
        f"coalesce(try_divide(support_count, antecedent_count) >= {threshold!r}D, false) AS holds",
    )
