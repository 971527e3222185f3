"""Filter association rules by statistical significance (Webb, 2007 and 2008)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, log, log1p, size, when

from basketry.operators.joins import lookup_join
from basketry.operators.measures import with_itemset_count
from basketry.operators.mining import MiningResult
from basketry.operators.rules import RULE_COLUMNS
from basketry.sources.scratch import store

# Covers any underestimate of a log probability from Stirling's approximation and rounding, up to a trillion baskets.
_LOG_MARGIN = 0.1


def filter_significant_rules(
    mining_result: MiningResult, min_confidence: float, risk: float
) -> DataFrame:
    """Return the rules in which every antecedent item significantly increases the confidence.

    Each item is tested on the baskets containing the rest of the antecedent, using an upper bound on Fisher's exact
    test that is valid for counts of any size. A rule's ``log10_p`` is that of its least significant item. ``risk`` is
    the family-wise error rate, divided among all possible rules, frequent or not: equally across groups, then half to
    two-item rules, a quarter to three-item rules, and so on.
    """
    if not 0 < risk < 0.5:
        raise ValueError(f"the risk must lie between 0 and 0.5, not {risk}")
    by = mining_result.baskets.by
    item_counts = mining_result.baskets.tally
    tests = (
        mining_result.baskets.with_basket_count(mining_result.splits(min_confidence))
        .selectExpr("*", "explode(antecedent) AS tested")
        .selectExpr(
            "*",
            "array_remove(antecedent, tested) AS rest",
            "array_remove(itemset, tested) AS rest_itemset",
        )
    )
    tests = with_itemset_count(
        with_itemset_count(tests, mining_result, "rest", "rest_count"),
        mining_result,
        "rest_itemset",
        "y",
    )
    contingency_counts = {
        "n": "coalesce(rest_count, basket_count)",
        "x": "antecedent_count",
        "y": "y",
        "z": "support_count",
    }
    tests = tests.withColumns(
        {name: expr(f"double({count})") for name, count in contingency_counts.items()}
    )
    rules = tests.groupBy(*by, *RULE_COLUMNS).agg(
        F.max(log_hypergeometric_tail_bound(*map(col, contingency_counts))).alias(
            "log_p"
        )
    )

    if by:
        vocabulary_sizes = store(
            item_counts.frame.groupBy(*by).agg(expr("count(item) AS item_count"))
        )
        rules = lookup_join(rules, vocabulary_sizes, by)
        num_groups = max(vocabulary_sizes.rows, 1)
    else:
        rules = rules.withColumn("item_count", lit(item_counts.rows - 1))
        num_groups = 1
    rule_length = size("antecedent") + size("consequent")
    log_rule_count = _log_choose(col("item_count"), rule_length) + log(
        F.pow(2, rule_length) - 2
    )
    significant_rules = rules.where(
        col("log_p")
        <= math.log(risk / num_groups)
        - (rule_length - 1) * math.log(2)
        - log_rule_count
    )
    return significant_rules.select(
        *by, *RULE_COLUMNS, (col("log_p") / math.log(10)).alias("log10_p")
    )


def log_hypergeometric_tail_bound(n: Column, x: Column, y: Column, z: Column) -> Column:
    """Return an upper bound on the log probability that x baskets sampled from n include at least z of y given baskets.

    The ratio of successive tail terms decreases, so the geometric series with the first ratio bounds the tail.
    """
    log_first_term = _log_choose(y, z) + _log_choose(n - y, x - z) - _log_choose(n, x)
    ratio = (x - z) * (y - z) / ((z + 1) * (n - x - y + z + 1))
    return least(
        when(ratio < 1, log_first_term - log1p(-ratio) + _LOG_MARGIN), lit(0.0)
    )


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _log_factorial(n: Column) -> Column:
    stirling = (n + 0.5) * log(n) - n + math.log(math.tau) / 2 + 1 / (12.0 * n)
    return when(n > 1, stirling).otherwise(0.0)
