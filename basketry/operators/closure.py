"""Compute each basket's closure by forward chaining, where items added by one rule can trigger other rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from basketry.functions import blocks
from basketry.operators.containment import ItemsetMatcher
from basketry.sources.scratch import checkpoint, workspace


def infer_implied_items(
    baskets: DataFrame, basket_id: str, rules: DataFrame
) -> DataFrame:
    """Return (``basket_id``, item, added_round) for each item that the rules (antecedent, item) add to a basket.

    Each iteration applies all rules at once, until a fixed point is reached; added_round is the 1-based iteration.
    If the rules fit in a single task, the closure is computed map-side. Larger rule sets need a join per iteration.
    """
    matcher = ItemsetMatcher(
        rules.select("antecedent", "item"), "antecedent", lacking="item"
    )
    baskets = baskets.select(basket_id, "items")
    if not matcher.bitmaps:
        return _compute_closure_by_joins(baskets, basket_id, matcher)
    schema = StructType([baskets.schema[basket_id], rules.schema["item"]]).add(
        "added_round", "integer"
    )
    return baskets.mapInArrow(
        partial(_compute_closure_locally, matcher.bitmaps, basket_id), schema
    )


def _compute_closure_locally(
    rules: blocks.RuleBitmaps, basket_id: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rule_order = np.argsort(rules.outcomes)
    consequents, group_starts = np.unique(rules.outcomes[rule_order], return_index=True)
    for batch in blocks.slice_batches(batches):
        item_bitmaps = rules.held(batch)
        for iteration in count(1):
            added_bitmaps = np.bitwise_or.reduceat(
                rules.unmet(item_bitmaps)[rule_order], group_starts
            )
            if not added_bitmaps.any():
                break
            item_bitmaps[consequents] |= added_bitmaps
            item_idx, row_idx = blocks.find_set_bits(added_bitmaps)
            items = rules.vocabulary.take(consequents[item_idx])
            rounds = np.full(len(row_idx), iteration, np.int32)
            yield pa.record_batch(
                {
                    basket_id: batch[basket_id].take(row_idx),
                    "item": items,
                    "added_round": rounds,
                }
            )


def _compute_closure_by_joins(
    active_baskets: DataFrame, basket_id: str, rules: ItemsetMatcher
) -> DataFrame:
    """Compute the closure with iterative joins, reprocessing only baskets that gained items in the last iteration."""
    deltas = []
    with workspace(active_baskets.sparkSession) as scratch:
        for iteration in count(1):
            new_items = (
                rules.match(active_baskets)
                .groupBy(basket_id)
                .agg(expr("collect_set(item) AS added"))
            )
            updated = scratch.store(
                active_baskets.join(new_items.hint("merge"), basket_id)
            )
            deltas.append(
                updated.frame.selectExpr(
                    basket_id, "explode(added) AS item", f"{iteration} AS added_round"
                )
            )
            if not updated.rows:
                break
            active_baskets = updated.frame.selectExpr(
                basket_id, "concat(coalesce(items, array()), added) AS items"
            )
        return checkpoint(reduce(DataFrame.union, deltas))
