"""Operators for manually maintained, unnormalized rules: rule_id, antecedent, consequent and an estimated confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.functions.items import normalize_items
from basketry.functions.thresholds import validate_min_confidence
from basketry.operators.support import measure_rules

RULE_SIDES = ["antecedent", "consequent"]
_HAS_BOTH_SIDES = "size(antecedent) > 0 AND size(consequent) > 0"


def clean_rule_book(rule_book: DataFrame) -> DataFrame:
    """Normalize rules, drop those with an empty side, and deduplicate on both sides, keeping the highest rule_id."""
    return (
        _with_canonical_sides(rule_book)
        .where(_HAS_BOTH_SIDES)
        .groupBy(*RULE_SIDES)
        .agg(
            expr("max(rule_id) AS rule_id"),
            expr("max_by(confidence, rule_id) AS confidence"),
        )
    )


def get_confident_item_rules(rule_book: DataFrame, min_confidence: float) -> DataFrame:
    """Return rule_id, antecedent, confidence and item for each consequent item of the rules meeting ``min_confidence``."""
    return (
        _with_canonical_sides(
            rule_book.where(
                f"confidence BETWEEN {validate_min_confidence(min_confidence)!r}D AND 1D"
            )
        )
        .where("size(antecedent) > 0")
        .selectExpr(
            "rule_id", "antecedent", "confidence", "explode(consequent) AS item"
        )
    )


def upsert_rules(rule_book: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Upsert mined rules into a cleaned rule book. The ``action`` column marks each rule as inserted, updated or kept."""
    updates = mined_rules.selectExpr(*RULE_SIDES, "confidence AS mined")
    return rule_book.join(updates, RULE_SIDES, "full").selectExpr(
        *RULE_SIDES,
        "rule_id",
        "coalesce(mined, confidence) AS confidence",
        "CASE WHEN mined IS NULL THEN 'kept' WHEN rule_id IS NULL AND confidence IS NULL THEN 'inserted'"
        " ELSE 'updated' END AS action",
    )


def evaluate_rule_book(
    rule_book: DataFrame, baskets: DataFrame, min_confidence: float
) -> DataFrame:
    """Evaluate each rule on the baskets, returning rule_id, status, antecedent_count, support_count and confidence.

    The status is ``holds`` or ``fails`` based on the observed confidence, or ``unseen`` if no basket contains the
    antecedent. Rules with an empty side or overlapping sides are marked ``invalid`` and are not evaluated.
    """
    threshold = validate_min_confidence(min_confidence)
    rules = _with_canonical_sides(rule_book.select("rule_id", *RULE_SIDES))
    is_valid = f"{_HAS_BOTH_SIDES} AND NOT arrays_overlap(antecedent, consequent)"
    confidence = "if(antecedent_count > 0, (support_count / basket_count) / (antecedent_count / basket_count), null)"
    evaluated_rules = measure_rules(baskets, rules.where(is_valid)).selectExpr(
        "rule_id",
        f"CASE WHEN antecedent_count = 0 THEN 'unseen' WHEN {confidence} >= {threshold!r}D THEN 'holds'"
        " ELSE 'fails' END AS status",
        "antecedent_count",
        "support_count",
        f"{confidence} AS confidence",
    )
    invalid_rules = rules.where(f"NOT ({is_valid})").selectExpr(
        "rule_id", "'invalid' AS status"
    )
    return evaluated_rules.unionByName(invalid_rules, allowMissingColumns=True)


def _with_canonical_sides(rule_book: DataFrame) -> DataFrame:
    return rule_book.withColumns({side: normalize_items(side) for side in RULE_SIDES})
