"""Queries over the externally mined itemsets and support metrics in supplied_itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketry.functions.items import normalize_items
from basketry.functions.rendering import RULE_FORMAT
from basketry.functions.subsets import explode_if_min_size
from basketry.operators.candidates import extend_itemsets
from basketry.operators.joins import with_rank
from basketry.operators.rules import RULE_COLUMNS
from basketry.operators.supplied import (
    association_rules,
    audit_supplied_itemsets,
    derive_supplied_rules,
)
from basketry.plans import duckdb_sql as sql
from basketry.sources.scratch import new_scratch_path, store
from basketry.sources.tables import read_repartitioned

_ENTRIES_SQL = f"""
    WITH entries AS (SELECT * REPLACE ({sql.normalize_items_sql("itemset")} AS itemset) FROM supplied_itemsets
                     WHERE support_count IS NOT NULL AND isfinite(support)),
    known AS (SELECT itemset AS antecedent, arg_max(support, entry_id) AS looked_up FROM entries GROUP BY itemset),
    splits AS (FROM ({sql.splits("entries")}) LEFT JOIN known USING (antecedent))"""


def rules_from_supplied_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive rules with at least 80% confidence from each entry, using the latest support of each antecedent."""
    return derive_supplied_rules(
        read_repartitioned(spark, sf_dir, "supplied_itemsets"), 0.8
    )


RULES_FROM_SUPPLIED_ITEMSETS_SQL = f"""{_ENTRIES_SQL}
    SELECT entry_id, antecedent, consequent, support / looked_up AS confidence, support_count, support
    FROM splits WHERE looked_up > 0 AND confidence >= 0.8::DOUBLE"""


def ordered_rules_from_itemset_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive rules with at least 70% confidence, numbered in sort order. Itemsets with conflicting entries are rejected."""
    itemsets_df = read_repartitioned(spark, sf_dir, "supplied_itemsets").select(
        "itemset", "support_count", "support"
    )
    rules = store(
        association_rules(
            itemsets_df, 0.7, rejects=new_scratch_path(spark, "contradictory-itemsets")
        )
    )
    ranked_df = with_rank(
        rules.spread(rules.rows), list(map(expr, RULE_FORMAT.order)), "rule_no"
    )
    return ranked_df.select("rule_no", *RULE_COLUMNS)


ORDERED_RULES_FROM_ITEMSET_TABLE_SQL = f"""
    WITH entries AS (SELECT {sql.normalize_items_sql("itemset")} AS members, support_count, support FROM supplied_itemsets
                     WHERE support_count IS NOT NULL AND isfinite(support)),
    agreed AS (SELECT members AS itemset, min(support_count) AS support_count, min(support) AS support
               FROM (SELECT DISTINCT * FROM entries) WHERE len(members) > 0 GROUP BY members HAVING count(*) = 1),
    rules AS (SELECT splits.*, splits.support / agreed.support AS confidence
              FROM ({sql.splits("agreed")}) splits JOIN agreed ON antecedent = agreed.itemset WHERE agreed.support > 0)
    SELECT row_number() OVER (ORDER BY len(itemset), antecedent, consequent) AS rule_no, {sql.RULE_FIGURES}
    FROM rules WHERE confidence >= 0.7::DOUBLE"""


def supplied_itemset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each entry's antecedents whose support is missing, non-positive or lower than the entry's own."""
    return audit_supplied_itemsets(
        read_repartitioned(spark, sf_dir, "supplied_itemsets")
    )


SUPPLIED_ITEMSET_AUDIT_SQL = f"""{_ENTRIES_SQL}
    SELECT entry_id, itemset, count(*) AS split_count, count(*) - count(looked_up) AS missing_count,
           count(*) FILTER (looked_up <= 0) AS unusable_count,
           count(*) FILTER (looked_up > 0 AND looked_up < support) AS inconsistent_count
    FROM splits GROUP BY entry_id, itemset"""


def candidate_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate next-level Apriori candidates from the supplied itemsets, marking those with no missing subset as kept."""
    itemset_col = explode_if_min_size(normalize_items("itemset"), 2).alias("itemset")
    distinct_itemsets = store(
        read_repartitioned(spark, sf_dir, "supplied_itemsets")
        .select(itemset_col)
        .distinct()
    )
    return extend_itemsets(distinct_itemsets).selectExpr(
        "itemset AS candidate", "missing_subsets", "missing_subsets = 0 AS kept"
    )


CANDIDATE_ITEMSETS_SQL = f"""
    WITH known AS (SELECT DISTINCT {sql.normalize_items_sql("itemset")} AS members FROM supplied_itemsets),
    joined AS (SELECT list_append(a.members, b.members[-1]) AS candidate
               FROM known a JOIN known b ON a.members[:-2] = b.members[:-2] AND a.members[-1] < b.members[-1]
               WHERE len(a.members) > 1),
    subsets AS (SELECT candidate, unnest([[item FOR item IN candidate IF item <> gone] FOR gone IN candidate]) AS subset
                FROM joined)
    SELECT candidate, (count(*) - count(members))::INT AS missing_subsets, missing_subsets = 0 AS kept
    FROM subsets LEFT JOIN known ON subset = members GROUP BY candidate"""
