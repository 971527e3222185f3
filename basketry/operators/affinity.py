"""Group directly or transitively associated items as connected components of the item affinity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.components import find_connected_components
from basketry.operators.joins import lookup_join
from basketry.operators.mining import MiningResult
from basketry.operators.pairs import symmetric_pairs_sql
from basketry.sources.scratch import store


def find_affinity_edges(mined: MiningResult, one_in: int) -> DataFrame:
    """Return the frequent pairs (first, second) with confidence of at least ``1 / one_in`` in both directions."""
    pairs = mined.itemsets.frame.where("size(itemset) = 2")
    pairs = pairs.selectExpr(
        "itemset[0] AS first", "get(itemset, 1) AS second", "support_count"
    )
    for side in ("first", "second"):
        counts = mined.itemsets.where("size(itemset) = 1").select(
            f"itemset[0] AS {side}", "support_count AS own_count"
        )
        pairs = (
            lookup_join(pairs, counts, [side])
            .where(f"{one_in} * support_count >= own_count")
            .drop("own_count")
        )
    return pairs.select("first", "second")


def find_connected_groups(edges: DataFrame) -> DataFrame:
    """Assign items to connected components, given distinct edges (first, second).

    Returns item, group_label (the component's smallest item), group_size and link_count (the item's degree).
    """
    stored_edges = store(edges)
    components = find_connected_components(stored_edges)
    members = components.spread(components.rows)
    groups = members.groupBy("root").agg(
        expr("min(item) AS group_label"), expr("count(*) AS group_size")
    )
    symmetric_edges = stored_edges.spread(stored_edges.rows).selectExpr(
        symmetric_pairs_sql("item", "other")
    )
    degrees = symmetric_edges.groupBy("item").agg(expr("count(*) AS link_count"))
    labelled = lookup_join(members, components.bounding(groups), ["root"])
    return labelled.join(degrees.hint("merge"), "item").drop("root")
