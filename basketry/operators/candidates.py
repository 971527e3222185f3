"""Apriori candidate generation: extend known itemsets by one item and prune those that cannot be frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.joins import lookup_join, pairs_within_groups
from basketry.sources.scratch import Materialized


def extend_itemsets(itemsets: Materialized) -> DataFrame:
    """Return (itemset, missing_subsets) for the union of each pair of itemsets that differ only in their last item.

    ``itemsets`` must hold distinct, sorted, non-empty ``itemset`` values of any length. ``missing_subsets`` counts the
    leave-one-out subsets absent from ``itemsets``. A candidate with a missing subset cannot be frequent.
    """
    by_prefix = itemsets.select(
        "slice(itemset, 1, size(itemset) - 1) AS prefix",
        "element_at(itemset, -1) AS member",
    )
    subsets = (
        pairs_within_groups(by_prefix, ["prefix"])
        .selectExpr("prefix", "concat(prefix, array(first, second)) AS itemset")
        .selectExpr(
            "itemset",
            "explode_outer(transform(prefix, item -> array_remove(itemset, item))) AS subset",
        )
    )
    return (
        lookup_join(
            subsets,
            itemsets.select("itemset AS subset", "true AS is_known"),
            ["subset"],
            "left",
        )
        .groupBy("itemset")
        .agg(expr("int(count(subset) - count(is_known)) AS missing_subsets"))
    )


def generate_pruned_candidates(itemsets: Materialized) -> DataFrame:
    """Return the candidates whose leave-one-out subsets are all in ``itemsets``."""
    return extend_itemsets(itemsets).where("missing_subsets = 0").select("itemset")
