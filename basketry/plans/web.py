"""Queries over web visits (visit_lines), where common click paths produce long itemsets, and listing tags (tag_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.thresholds import Threshold
from basketry.operators.affinity import find_connected_groups, find_affinity_edges
from basketry.operators.baskets import Baskets
from basketry.operators.condense import find_non_redundant_rules
from basketry.operators.levels import shrink_baskets
from basketry.operators.mining import mine
from basketry.plans import duckdb_sql as sql
from basketry.plans.inputs import read_canonical_baskets, read_text_baskets


def shrink_baskets_by_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last itemset length at which each visit survives pruning at 5% support, and its remaining pages."""
    return shrink_baskets(read_canonical_baskets(spark, sf_dir, "visit_lines"), 0.05)


SHRINK_BASKETS_BY_LEVEL_SQL = f"""{sql.mining_ctes_sql(sql.VISITS, 0.05)},
    levels AS (SELECT DISTINCT len(itemset)::INT AS last_level, unnest(itemset) AS item FROM itemsets)
    SELECT line_id, last_level, list(item ORDER BY item) AS items
    FROM (SELECT line_id, unnest(items) AS item FROM baskets) JOIN levels USING (item)
    GROUP BY line_id, last_level HAVING count(*) > last_level
    QUALIFY last_level = max(last_level) OVER (PARTITION BY line_id)"""


def non_redundant_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules between pages, dropping those where a proper subset of the antecedent gives equal or higher confidence."""
    return find_non_redundant_rules(
        mine(Baskets(read_text_baskets(spark, sf_dir, "visit_lines")), Threshold(0.05)),
        0.7,
    )


NON_REDUNDANT_RULES_SQL = f"""{sql.mining_ctes_sql(sql.VISITS, 0.05, 0.7)}
    SELECT {sql.RULE_FIGURES} FROM rules r ANTI JOIN all_rules simpler
    ON simpler.consequent = r.consequent AND len(simpler.antecedent) < len(r.antecedent)
       AND list_has_all(r.antecedent, simpler.antecedent)
       AND simpler.support_count * r.antecedent_count >= r.support_count * simpler.antecedent_count"""


def item_affinity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of tags. Edges are pairs in at least 20 listings with confidence >= 0.2 both ways."""
    mining_result = mine(
        Baskets(read_text_baskets(spark, sf_dir, "tag_lines")),
        Threshold(20),
        max_length=2,
    )
    return find_connected_groups(find_affinity_edges(mining_result, one_in=5))


ITEM_AFFINITY_GROUPS_SQL = f"""{sql.mining_ctes_sql(sql.TAGS, 20)},
    links AS (SELECT antecedent[1] AS item, consequent[1] AS other FROM all_rules WHERE len(itemset) = 2
              QUALIFY 5 * support_count >= max(antecedent_count) OVER (PARTITION BY itemset)),
    reached AS (SELECT item, item AS label FROM links UNION SELECT other, label FROM reached JOIN links USING (item))
    SELECT item, min(label) AS group_label, count(*) OVER (PARTITION BY min(label)) AS group_size, link_count
    FROM reached JOIN (SELECT item, count(*) AS link_count FROM links GROUP BY item) USING (item)
    GROUP BY item, link_count"""
