"""Queries that evaluate and apply rules on the retail baskets in basket_lines and merge them with curated rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.thresholds import Threshold
from basketry.jobs.maintain import RuleTable
from basketry.operators.baskets import Baskets
from basketry.operators.closure import infer_implied_items
from basketry.operators.mining import mine
from basketry.operators.rule_book import evaluate_rule_book, get_confident_item_rules
from basketry.operators.significance import filter_significant_rules
from basketry.operators.suggestions import recommend
from basketry.operators.support import evaluate_on_holdout
from basketry.plans import duckdb_sql as sql
from basketry.plans.inputs import read_text_baskets
from basketry.sources.scratch import new_scratch_path
from basketry.sources.tables import read_table

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.7


def rule_holdout_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules from the first three deliveries and evaluate them on the later ones as a holdout set."""
    baskets_df = read_text_baskets(spark, sf_dir)
    rules_df = mine(
        Baskets(baskets_df.where("drop_no <= 3")), Threshold(MIN_SUPPORT)
    ).rules(MIN_CONFIDENCE)
    return evaluate_on_holdout(
        rules_df, baskets_df.where("drop_no > 3"), MIN_CONFIDENCE
    )


RULE_HOLDOUT_CHECK_SQL = f"""{sql.mining_ctes_sql(f"{sql.LINES} WHERE drop_no <= 3", MIN_SUPPORT, MIN_CONFIDENCE)},
    later AS (SELECT antecedent, consequent, list_has_all(items, consequent) AS hit
              {sql.containment_join_sql(f"{sql.LINES} WHERE drop_no > 3", "FROM rules", "antecedent")})
    SELECT antecedent, consequent, confidence, count(hit) AS later_antecedent_count,
           count(*) FILTER (hit) AS later_support_count,
           later_support_count / nullif(later_antecedent_count, 0) AS later_confidence,
           coalesce(later_confidence >= {MIN_CONFIDENCE}::DOUBLE, false) AS holds
    FROM rules LEFT JOIN later USING (antecedent, consequent) GROUP BY antecedent, consequent, confidence"""


def significant_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rules in which every antecedent item gives a statistically significant increase in confidence."""
    mining_result = mine(
        Baskets(read_text_baskets(spark, sf_dir)), Threshold(MIN_SUPPORT)
    )
    return filter_significant_rules(mining_result, MIN_CONFIDENCE, risk=0.01)


def basket_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend up to three items not already in each basket, ranked by the confidence of the mined rules."""
    baskets_df = read_text_baskets(spark, sf_dir)
    item_rules = mine(Baskets(baskets_df), Threshold(MIN_SUPPORT)).item_rules(
        MIN_CONFIDENCE
    )
    return recommend(baskets_df, "line_id", item_rules, 3)


BASKET_RECOMMENDATIONS_SQL = f"""{sql.mining_ctes_sql(sql.LINES, MIN_SUPPORT, MIN_CONFIDENCE)},
    scores AS (SELECT line_id, consequent[1] AS item, max(confidence) AS score
               {sql.containment_join_sql(sql.LINES, "FROM rules WHERE len(consequent) = 1", "antecedent")}
               WHERE NOT list_has_all(items, consequent) GROUP BY ALL)
    SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, item)::INT AS item_rank, item, score
    FROM scores QUALIFY item_rank <= 3"""


def rule_book_recheck(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each curated rule on the current baskets. The status is holds, fails, unseen or invalid."""
    return evaluate_rule_book(
        read_table(spark, sf_dir, "rule_book"),
        read_text_baskets(spark, sf_dir),
        MIN_CONFIDENCE,
    )


RULE_BOOK_RECHECK_SQL = f"""
    WITH valid AS (
        FROM ({sql.RULE_BOOK})
        WHERE len(antecedent) > 0 AND len(consequent) > 0 AND NOT list_has_any(antecedent, consequent)),
    met AS (SELECT rule_id, list_has_all(items, consequent) AS hit
            {sql.containment_join_sql(sql.LINES, "FROM valid", "antecedent")}),
    counted AS (SELECT rule_id, count(hit) AS antecedent_count, count(*) FILTER (hit) AS support_count,
                       (SELECT count(*) FROM ({sql.LINES}) WHERE len(items) > 0) AS n
                FROM valid LEFT JOIN met USING (rule_id) GROUP BY rule_id),
    measured AS (SELECT *, (support_count / n) / (nullif(antecedent_count, 0) / n) AS measure FROM counted)
    SELECT rule_id, CASE WHEN n IS NULL THEN 'invalid' WHEN measure IS NULL THEN 'unseen'
                         WHEN measure >= {MIN_CONFIDENCE}::DOUBLE THEN 'holds' ELSE 'fails' END AS status,
           antecedent_count, support_count, measure AS confidence
    FROM rule_book LEFT JOIN measured USING (rule_id)"""


def rule_book_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a table from the curated rules, upsert newly mined rules into it and return its contents."""
    table = RuleTable(spark, new_scratch_path(spark, "rule-table"))
    table.create(read_table(spark, sf_dir, "rule_book"))
    table.upsert(
        mine(Baskets(read_text_baskets(spark, sf_dir)), Threshold(MIN_SUPPORT)).rules(
            MIN_CONFIDENCE
        )
    )
    return table.rules()


RULE_BOOK_UPSERT_SQL = f"""{sql.mining_ctes_sql(sql.LINES, MIN_SUPPORT, MIN_CONFIDENCE)},
    book AS (FROM ({sql.RULE_BOOK}) WHERE len(antecedent) > 0 AND len(consequent) > 0
             QUALIFY rule_id = max(rule_id) OVER (PARTITION BY antecedent, consequent))
    SELECT antecedent, consequent, rule_id, coalesce(rules.confidence, book.confidence) AS confidence,
           CASE WHEN rule_id IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM book FULL JOIN rules USING (antecedent, consequent)"""


def basket_rule_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items implied for each basket, directly or transitively, by curated rules with confidence >= 80%."""
    item_rules = get_confident_item_rules(read_table(spark, sf_dir, "rule_book"), 0.8)
    return infer_implied_items(read_text_baskets(spark, sf_dir), "line_id", item_rules)
