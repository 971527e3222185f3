"""Interest measures for association rules, and comparisons of mining results across groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.joins import lookup_join
from basketry.operators.mining import MiningResult
from basketry.operators.support import ItemsetCounter

# Of n baskets, x contain the antecedent, y the consequent and z both. The numerator is 0 under independence.
# Decimal arithmetic avoids overflow and catastrophic cancellation with products of large counts.
_LEVERAGE_NUMERATOR = "double(z::decimal(19) * n - x::decimal(19) * y)"


def compute_interest_measures(
    result: MiningResult, min_confidence: float = 0
) -> DataFrame:
    """Return (``by``, antecedent, consequent, support_count, confidence, lift, leverage, conviction) for each rule.

    Under independence, lift is 1, leverage is 0 and conviction is 1. Conviction is null when confidence is 1.
    """
    rules = result.splits(min_confidence).selectExpr(
        "*", "antecedent_count AS x", "support_count AS z"
    )
    rule_counts = result.baskets.with_basket_count(
        with_itemset_count(rules, result, "consequent", "y")
    )
    return rule_counts.withColumnRenamed("basket_count", "n").selectExpr(
        *result.baskets.by,
        "antecedent",
        "consequent",
        "support_count",
        "z / x AS confidence",
        "double(z) * n / (double(x) * y) AS lift",
        f"{_LEVERAGE_NUMERATOR} / (double(n) * n) AS leverage",
        "try_divide(double(x) * (n - y), double(n) * (x - z)) AS conviction",
    )


def contrast_groups(result: MiningResult) -> DataFrame:
    """Return each group's itemsets with other_count (their count in all other groups) and growth (the support ratio).

    Baskets must be in array form and each must belong to a group. Growth is null for itemsets found in no other group.
    """
    baskets = result.baskets
    totals = (
        ItemsetCounter(result.itemsets.frame)
        .count(baskets.frame)
        .select("itemset", "support_count AS total")
    )
    itemset_counts = baskets.with_basket_count(
        lookup_join(result.itemsets.frame, totals, ["itemset"])
    )
    return itemset_counts.selectExpr(
        *result.itemsets.frame.columns,
        "total - support_count AS other_count",
        f"try_divide(support, try_divide(total - support_count, {baskets.count}L - basket_count)) AS growth",
    )


def compute_monthly_drift(result: MiningResult, min_confidence: float) -> DataFrame:
    """Compute month-over-month rule changes for baskets grouped by the first day of their month.

    Output columns: the month, antecedent, consequent, change (new, kept or gone), confidence and previous_confidence.
    A month is compared with the previous month only if both have baskets.
    """
    (month_column,) = result.baskets.by
    next_month_sql = f"add_months({month_column}, 1)"
    nonempty_months = result.baskets.group_sizes.where("basket_count > 0")
    stacked_rules = result.rules(min_confidence).selectExpr(
        "antecedent",
        "consequent",
        f"stack(2, {month_column}, confidence, null, {next_month_sql}, null, confidence) AS ({month_column}, now, earlier)",
    )
    drift = stacked_rules.groupBy(month_column, "antecedent", "consequent")
    drift = drift.agg(expr("max(now) AS now"), expr("max(earlier) AS earlier"))
    for month_sql in (month_column, next_month_sql):
        drift = lookup_join(
            drift,
            nonempty_months.select(f"{month_sql} AS {month_column}"),
            [month_column],
            "semi",
        )
    return drift.selectExpr(
        month_column,
        "antecedent",
        "consequent",
        "CASE WHEN earlier IS NULL THEN 'new' WHEN now IS NULL THEN 'gone' ELSE 'kept' END AS change",
        "now AS confidence",
        "earlier AS previous_confidence",
    )


def with_itemset_count(
    rows: DataFrame, result: MiningResult, itemset_column: str, count_column: str
) -> DataFrame:
    """Add the support count of the frequent itemset in ``itemset_column``, or null for the empty itemset."""
    counts = result.itemsets.select(
        *result.baskets.by,
        f"itemset AS {itemset_column}",
        f"support_count AS {count_column}",
    )
    return lookup_join(rows, counts, [*result.baskets.by, itemset_column], "left")
