"""Process external itemset tables (itemset, support_count, support) that may be unsorted, incomplete or have duplicates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_distinct, col, expr, sort_array
from pyspark.sql.types import StringType

from basketry.functions.items import normalize_items
from basketry.functions.rendering import RULE_FORMAT
from basketry.functions.subsets import explode_if_min_size
from basketry.functions.thresholds import validate_min_confidence
from basketry.operators.rules import (
    RULE_COLUMNS,
    derive_rules,
    find_known_splits,
    store_itemsets,
)
from basketry.sources.scratch import MaterializedAggregate, Materialized

log = logging.getLogger(__name__)

_HAS_VALID_METRICS = "support_count IS NOT NULL AND abs(support) < double('Infinity')"


def association_rules(
    itemsets: DataFrame,
    min_confidence: float,
    *,
    by: Sequence[str] = (),
    strip: bool = True,
    ordered: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Return ``by``, antecedent, consequent, confidence, support_count and support for rules meeting ``min_confidence``.

    Accepts any table with itemset, support_count and support. Items may be unsorted, null or duplicated, and string
    items are trimmed unless ``strip`` is false. Rows without items or finite metrics are ignored. Duplicate itemsets
    count once if their metrics agree; otherwise they are excluded with a warning and, if ``rejects`` is given,
    written to a new directory at that path.

    Either side of a rule may contain multiple items. Splits whose antecedent is missing from the table or has no
    positive support are skipped. If ``ordered``, rules are sorted by group, length, antecedent and consequent.
    """
    validate_min_confidence(min_confidence)
    reconciled = store_itemsets(
        _reconcile_itemsets(itemsets, by, strip), set_aside="count_if(is_contradictory)"
    )
    if reconciled.measures["set_aside"]:
        log.warning(
            "%d itemsets are stated with differing figures and are set aside",
            reconciled.measures["set_aside"],
        )
    if rejects is not None:
        reconciled.frame.where("is_contradictory").select(
            *by, "itemset", "entry_count"
        ).write.parquet(rejects)
    valid_itemsets = MaterializedAggregate.of(reconciled).where("NOT is_contradictory")
    rules = derive_rules(valid_itemsets, valid_itemsets, min_confidence, by).select(
        *by, *RULE_COLUMNS
    )
    return RULE_FORMAT.in_order(rules, by) if ordered else rules


def derive_supplied_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive rules for each ``entry_id``, using the latest entry of each antecedent for its support."""
    validate_min_confidence(min_confidence)
    return derive_rules(
        *_get_entries_and_known_itemsets(itemsets), min_confidence
    ).selectExpr("entry_id", *RULE_COLUMNS)


def audit_supplied_itemsets(itemsets: DataFrame) -> DataFrame:
    """For each entry with two or more items, count the antecedents that would yield no rule or an invalid one.

    Of split_count antecedents, missing_count are not in the table, unusable_count have a support of 0 or less, and
    inconsistent_count have a lower support than the entry itself. Counts that overflow 64 bits are null.
    """
    entries, known_itemsets = _get_entries_and_known_itemsets(itemsets)
    known_splits = find_known_splits(entries, known_itemsets).groupBy("entry_id")
    known_splits = known_splits.agg(
        expr("count(*) AS known_count"),
        expr("count_if(antecedent_support <= 0) AS unusable_count"),
        expr(
            "count_if(antecedent_support > 0 AND antecedent_support < support) AS inconsistent_count"
        ),
    )
    split_count_sql = (
        "if(size(itemset) < 64, 2 * (shiftleft(1L, size(itemset) - 1) - 1), null)"
    )
    return (
        entries.frame.where("size(itemset) > 1")
        .join(known_splits.hint("merge"), "entry_id", "left")
        .selectExpr(
            "entry_id",
            "itemset",
            f"{split_count_sql} AS split_count",
            f"{split_count_sql} - coalesce(known_count, 0) AS missing_count",
            "coalesce(unusable_count, 0) AS unusable_count",
            "coalesce(inconsistent_count, 0) AS inconsistent_count",
        )
    )


def _reconcile_itemsets(
    itemsets: DataFrame, by: Sequence[str], strip: bool
) -> DataFrame:
    """Normalize and deduplicate itemsets, flagging those with conflicting metrics as ``is_contradictory``."""
    if strip and isinstance(
        itemsets.schema["itemset"].dataType.elementType, StringType
    ):
        canonical = normalize_items("itemset")
    else:
        canonical = sort_array(array_distinct(array_compact("itemset")))
    metrics = col("support_count").cast("bigint"), col("support").cast("double")
    valid_entries = itemsets.select(
        *by, explode_if_min_size(canonical, 1).alias("itemset"), *metrics
    ).where(_HAS_VALID_METRICS)
    return valid_entries.groupBy(*by, "itemset").agg(
        expr(
            "min(support_count) < max(support_count) OR min(support) < max(support) AS is_contradictory"
        ),
        expr("count(*) AS entry_count"),
        expr("min(support_count) AS support_count"),
        expr("min(support) AS support"),
    )


def _get_entries_and_known_itemsets(
    itemsets: DataFrame,
) -> tuple[Materialized, Materialized]:
    """Return the entries with finite metrics, and each itemset's metrics from its latest such entry."""
    valid_entries = itemsets.where(_HAS_VALID_METRICS)
    entries = store_itemsets(
        valid_entries.select(
            "entry_id",
            normalize_items("itemset").alias("itemset"),
            "support_count",
            "support",
        )
    )
    latest_metrics = [
        expr(f"max_by({metric}, entry_id) AS {metric}")
        for metric in ("support_count", "support")
    ]
    return entries, entries.bounding(
        entries.spread(entries.rows).groupBy("itemset").agg(*latest_metrics)
    )
