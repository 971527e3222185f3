"""Analyses of products with numeric features and a class label (product_features). Each positive feature is an item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.thresholds import Threshold
from basketry.jobs.models import evaluate_classifier
from basketry.operators.baskets import Baskets
from basketry.operators.condense import find_closed_itemsets
from basketry.operators.features import LABEL_PREFIX, feature_baskets
from basketry.operators.measures import contrast_groups, compute_interest_measures
from basketry.operators.mining import mine
from basketry.operators.suggestions import find_rule_violations
from basketry.operators.tuning import sweep_thresholds
from basketry.plans import duckdb_sql as sql
from basketry.sources.scratch import checkpoint, new_scratch_path
from basketry.sources.tables import read_table

_LABELLED_SQL = sql.features(with_label=True)


def _load_products(
    spark: SparkSession, tables: str, with_label: bool = True
) -> DataFrame:
    """Load products as baskets (id, target, items), checkpointed to avoid slow rescans of a hundred sparse columns."""
    return checkpoint(
        feature_baskets(read_table(spark, tables, "product_features"), with_label)
    )


def class_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules that predict a class from features, at 5% minimum support and 70% minimum confidence."""
    rules = mine(Baskets(_load_products(spark, sf_dir)), Threshold(0.05)).item_rules(
        0.7
    )
    return rules.where(f"startswith(item, '{LABEL_PREFIX}')").selectExpr(
        "antecedent",
        f"substring(item, {len(LABEL_PREFIX) + 1}) AS target",
        "confidence",
        "support_count",
        "support",
    )


CLASS_RULES_SQL = f"""{sql.mining_ctes_sql(_LABELLED_SQL, 0.05, 0.7)}
    SELECT antecedent, consequent[1][8:] AS target, confidence, support_count, support
    FROM rules WHERE len(consequent) = 1 AND starts_with(consequent[1], 'target_')"""


def class_contrast_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent feature sets per class, with their growth rate (support ratio) against all other classes."""
    labelled = _load_products(spark, sf_dir, with_label=False).where("target != ''")
    return contrast_groups(
        mine(Baskets(labelled, by=["target"]), Threshold(0.45, floor=10))
    )


_CLASSES_SQL = f"FROM ({sql.features(with_label=False)}) WHERE target <> ''"
CLASS_CONTRAST_ITEMSETS_SQL = f"""{sql.mining_ctes_sql(_CLASSES_SQL, 0.45, by="target", floor=10)},
    elsewhere AS (SELECT grp, itemset, count(*) FILTER (target <> grp) AS other_count
                  {sql.containment_join_sql("SELECT target, items FROM baskets", "FROM itemsets")} GROUP BY grp, itemset)
    SELECT grp AS target, {sql.ITEMSET_COLUMNS}, other_count,
           support / (nullif(other_count, 0) / ((SELECT count(*) FROM baskets) - n)) AS growth
    FROM itemsets JOIN elsewhere USING (grp, itemset)"""


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the itemsets and rules for each of 16 combinations of minimum support and confidence."""
    return sweep_thresholds(
        _load_products(spark, sf_dir),
        ["0.05", "0.2", "0.3", "0.45"],
        ["0", "0.7", "0.75", "1"],
    )


THRESHOLD_SWEEP_SQL = f"""{sql.mining_ctes_sql(_LABELLED_SQL, 0.05)},
    settings AS (SELECT min_support, unnest(['0', '0.7', '0.75', '1']) AS min_confidence,
                        ceil(min_support::DOUBLE * (SELECT count(*) FROM baskets))::BIGINT AS min_count
                 FROM (SELECT unnest(['0.05', '0.2', '0.3', '0.45']) AS min_support))
    SELECT *, (SELECT count(*) FROM itemsets WHERE support_count >= min_count) AS itemset_count,
           (SELECT coalesce(max(len(itemset)), 0)::INT FROM itemsets WHERE support_count >= min_count) AS max_length,
           (SELECT count(*) FROM rules
            WHERE support_count >= min_count AND confidence >= min_confidence::DOUBLE) AS rule_count
    FROM settings"""


def rule_interest_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute lift, leverage and conviction for every rule with at least 20% support.

    These measures distinguish real associations from items that co-occur only because they are frequent.
    """
    return compute_interest_measures(
        mine(Baskets(_load_products(spark, sf_dir)), Threshold(0.2))
    )


RULE_INTEREST_MEASURES_SQL = f"""{sql.mining_ctes_sql(_LABELLED_SQL, 0.2)}
    SELECT antecedent, consequent, z AS support_count, z / x AS confidence, z * n / (x * y) AS lift,
           (z * n - x * y) / (n * n) AS leverage, x * (n - y) / nullif(n * (x - z), 0) AS conviction
    FROM (SELECT antecedent, consequent, n, antecedent_count AS x, support_count AS z FROM rules)
    JOIN (SELECT itemset AS consequent, support_count AS y FROM itemsets) USING (consequent)"""


def closed_and_maximal_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine closed itemsets at 20% minimum support and flag the maximal ones.

    The support counts of all other frequent itemsets can be derived from the closed ones.
    """
    return find_closed_itemsets(
        mine(Baskets(_load_products(spark, sf_dir)), Threshold(0.2))
    )


CLOSED_AND_MAXIMAL_ITEMSETS_SQL = f"""{sql.mining_ctes_sql(_LABELLED_SQL, 0.2)}
    SELECT own.itemset, own.support_count, own.support, count(larger.n) = 0 AS is_maximal
    FROM itemsets own LEFT JOIN itemsets larger
    ON len(larger.itemset) > len(own.itemset) AND list_has_all(larger.itemset, own.itemset)
    GROUP BY own.itemset, own.support_count, own.support
    HAVING coalesce(max(larger.support_count), 0) < own.support_count"""


def rule_exceptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that violate rules with at least 90% confidence, suggesting a missing feature or wrong label."""
    products = _load_products(spark, sf_dir)
    rules = mine(Baskets(products), Threshold(0.2)).item_rules(0.9)
    return find_rule_violations(products, "id", rules).withColumnRenamed(
        "item", "missing_item"
    )


RULE_EXCEPTIONS_SQL = f"""{sql.mining_ctes_sql(_LABELLED_SQL, 0.2, 0.9)}
    SELECT id, consequent[1] AS missing_item, count(*) AS rule_count, max(confidence) AS confidence
    {sql.containment_join_sql("FROM baskets", "FROM rules WHERE len(consequent) = 1", "antecedent")}
    WHERE NOT list_has_all(items, consequent) GROUP BY ALL"""


def class_rule_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train class rules on 80% of the products and classify the rest, returning the rule used for each prediction."""
    products = _load_products(spark, sf_dir, with_label=False).selectExpr(
        "id", "items", "nullif(target, '') AS label"
    )
    train_df = products.where("id % 5 != 0 AND label IS NOT NULL")
    test_df = products.where("id % 5 = 0").withColumnRenamed("label", "true_label")
    predictions = evaluate_classifier(
        train_df, test_df, new_scratch_path(spark, "class-rules")
    ).predictions
    return predictions.selectExpr(
        "id", "label AS predicted_target", "antecedent", "confidence"
    )
