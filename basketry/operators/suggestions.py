"""Apply rules to baskets. Each rule has an antecedent, a single predicted ``item`` and a confidence.

The ``basket_id`` column must be unique.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, min_by
from pyspark.sql.types import AtomicType, StructType

from basketry.functions import blocks
from basketry.operators.containment import ItemsetMatcher, store_with_set_ids


class RuleRecommender:
    """Recommends items from rules with a ``rule_id``, indexed once for reuse across batches."""

    def __init__(self, rules: DataFrame) -> None:
        self._matcher = _matcher(rules, "rule_id")

    def suggest(self, baskets: DataFrame, basket_id: str) -> DataFrame:
        """Return ``basket_id``, item, rule_id and confidence for each missing item, using its highest-confidence rule."""
        missing_items = _find_missing_items(
            self._matcher, baskets, basket_id, "rule_id"
        )
        return missing_items.select(basket_id, "item", "rule_id", "confidence")


def find_rule_violations(
    baskets: DataFrame, basket_id: str, rules: DataFrame
) -> DataFrame:
    """Return ``basket_id``, item, rule_count and the highest confidence for each predicted item missing from a basket."""
    return _find_missing_items(_matcher(rules), baskets, basket_id)


def recommend(
    baskets: DataFrame, basket_id: str, rules: DataFrame, limit: int
) -> DataFrame:
    """Recommend up to ``limit`` missing items per basket, ranked by their best rule's confidence.

    Returns ``basket_id``, item_rank, item and score. Rule sets that fit in a task are evaluated map-side in descending
    order of confidence, so each task emits only the top items. Larger rule sets fall back to a join.
    """
    baskets = baskets.select(basket_id, "items")
    rules = rules.select("antecedent", "item", "confidence")
    ranked_rules = store_with_set_ids(
        rules.orderBy(desc("confidence"), "item"), "antecedent"
    )
    if (
        ranked_rules.rows
        and ranked_rules.broadcastable
        and isinstance(rules.schema["item"].dataType, AtomicType)
    ):
        (rule_batch,) = (
            ranked_rules.frame.toArrow().sort_by("set_id").combine_chunks().to_batches()
        )
        bitmaps = blocks.RuleBitmaps(rule_batch["antecedent"], rule_batch["item"])
        if len(bitmaps.vocabulary) <= blocks.BLOCK_ITEMS:
            recommend_fn = partial(
                _recommend_in_partition,
                bitmaps,
                rule_batch.select(["item", "confidence"]),
                basket_id,
                limit,
            )
            schema = StructType(
                [
                    baskets.schema[basket_id],
                    rules.schema["item"],
                    rules.schema["confidence"],
                ]
            )
            recommendations = baskets.mapInArrow(
                recommend_fn, schema.add("item_rank", "integer")
            )
            return recommendations.selectExpr(
                basket_id, "item_rank", "item", "confidence AS score"
            )
    rank_sql = f"row_number() OVER (PARTITION BY {basket_id} ORDER BY confidence DESC, item) AS item_rank"
    missing_items = _find_missing_items(
        _matcher(ranked_rules.frame), baskets, basket_id
    )
    return missing_items.selectExpr(
        basket_id, rank_sql, "item", "confidence AS score"
    ).where(f"item_rank <= {limit}")


def _recommend_in_partition(
    rules: blocks.RuleBitmaps,
    outcomes: pa.RecordBatch,
    basket_id: str,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in blocks.slice_batches(batches):
        rule_indices, row_indices, ranks = rules.first_unmet(rules.held(batch), limit)
        recommendations = outcomes.take(rule_indices).add_column(
            0, basket_id, batch[basket_id].take(row_indices)
        )
        yield recommendations.append_column("item_rank", pa.array(ranks, pa.int32()))


def _matcher(rules: DataFrame, *tie_breakers: str) -> ItemsetMatcher:
    rules = rules.select("antecedent", "item", "confidence", *tie_breakers)
    return ItemsetMatcher(
        rules,
        "antecedent",
        lacking="item",
        order=["item", desc("confidence"), *tie_breakers],
    )


def _find_missing_items(
    matcher: ItemsetMatcher, baskets: DataFrame, basket_id: str, *columns: str
) -> DataFrame:
    """Return ``basket_id``, item, rule_count, and the confidence and ``columns`` of each missing item's best rule.

    With bitmaps, an item's rules are contiguous in each basket's match list. With a join, they are partially
    aggregated before the shuffle.
    """
    baskets = baskets.select(basket_id, "items")
    best_rule_columns = ["confidence", *columns]
    if not matcher.bitmaps:
        best_rule_aggs = (
            min_by(name, "set_id").alias(name) for name in best_rule_columns
        )
        return (
            matcher.match(baskets)
            .groupBy(basket_id, "item")
            .agg(expr("count(*) AS rule_count"), *best_rule_aggs)
        )
    is_run_start = "place = 0 OR matches[place].item != matches[place - 1].item"
    rule_count_sql = (
        "bigint(coalesce(get(starts, run + 1), size(matches)) - start) AS rule_count"
    )
    return (
        matcher.match_lists(baskets, ["item", *best_rule_columns])
        .selectExpr(
            "*",
            f"filter(sequence(0, size(matches) - 1), place -> {is_run_start}) AS starts",
        )
        .selectExpr(
            basket_id,
            f"transform(starts, (start, run) -> struct(matches[start] AS best, {rule_count_sql})) AS missing",
        )
        .selectExpr(basket_id, "inline(missing)")
        .select(
            basket_id,
            "best.item",
            "rule_count",
            *(f"best.{name}" for name in best_rule_columns),
        )
    )
