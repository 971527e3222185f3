"""Entry point for mining frequent itemsets and association rules with any of the three strategies."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketry.functions.rendering import ITEMSET_FORMAT, RULE_FORMAT
from basketry.functions.thresholds import Threshold, validate_min_confidence
from basketry.operators.baskets import Baskets
from basketry.operators.horizontal import mine_horizontally, mine_shrinking
from basketry.operators.packed import mine_packed
from basketry.operators.rules import (
    RULE_COLUMNS,
    derive_item_rules,
    derive_mined_rules,
    store_itemsets,
)
from basketry.operators.vertical import mine_vertically
from basketry.sources.scratch import Materialized

DEFAULT_STRATEGY = "horizontal"
STRATEGIES: dict[str, Callable[[Baskets, Materialized, float], DataFrame]] = {
    "horizontal": mine_horizontally,
    "shrinking": mine_shrinking,
    "vertical": mine_vertically,
}


@dataclass(frozen=True)
class MiningResult:
    """Materialized frequent ``itemsets`` and the ``baskets`` they were mined from."""

    itemsets: Materialized
    baskets: Baskets

    def splits(self, min_confidence: float) -> DataFrame:
        """Return the rules along with their source columns: itemset, antecedent_count and antecedent_support."""
        return derive_mined_rules(
            self.itemsets, self.itemsets, min_confidence, self.baskets.by
        )

    def rules(self, min_confidence: float) -> DataFrame:
        """Return the rules as (``by``, antecedent, consequent, confidence, support_count, support)."""
        return self.splits(min_confidence).selectExpr(*self.baskets.by, *RULE_COLUMNS)

    def item_rules(self, min_confidence: float) -> DataFrame:
        """Return the rules whose consequent is a single ``item``, without enumerating the other splits."""
        return derive_item_rules(self.itemsets, min_confidence, self.baskets.by)


def validate_strategy(strategy: str) -> str:
    """Return the lowercase strategy name, raising ``ValueError`` if it is unknown."""
    if strategy.lower() not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}"
        )
    return strategy.lower()


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    strategy: str = DEFAULT_STRATEGY,
    *,
    key: Sequence[str] = (),
    by: Sequence[str] = (),
    min_count: int = 1,
    strip: bool = True,
    ordered: bool = False,
) -> DataFrame:
    """Return (``by``, itemset, support_count, support) for all frequent itemsets of any length.

    Args:
        baskets: one row per basket with an ``items`` array, or, if ``key`` is given, one row per basket and
            ``item``. Null and duplicate items are ignored, and empty baskets are not counted.
        min_support: a fraction of the non-empty baskets if at most 1, otherwise an absolute basket count.
        strategy: ``horizontal``, ``shrinking`` or ``vertical`` (case-insensitive). All give the same result.
            ``vertical`` is fastest up to about a thousand frequent items, and ``horizontal`` beyond that.
        key: the columns that identify a basket in long-form input.
        by: the grouping columns. Each group is mined independently. Column names in ``by`` and ``key`` must be
            valid unquoted SQL identifiers.
        min_count: the minimum support count of a frequent itemset, regardless of group size.
        strip: whether to trim whitespace from string items and ignore empty ones. Can be disabled for clean input.
        ordered: whether to sort the result by group, length and items.
    """
    threshold = Threshold(min_support, min_count)
    itemsets = mine(
        (Baskets.from_raw if strip else Baskets)(baskets, key, by), threshold, strategy
    ).itemsets.frame
    return ITEMSET_FORMAT.in_order(itemsets, by) if ordered else itemsets


def mine_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    strategy: str = DEFAULT_STRATEGY,
    *,
    key: Sequence[str] = (),
    by: Sequence[str] = (),
    min_count: int = 1,
    strip: bool = True,
    ordered: bool = False,
) -> DataFrame:
    """Mine rules from baskets. Equivalent to ``frequent_itemsets`` followed by ``association_rules``."""
    threshold = Threshold(min_support, min_count)
    confidence = validate_min_confidence(min_confidence)
    rules = mine(
        (Baskets.from_raw if strip else Baskets)(baskets, key, by), threshold, strategy
    ).rules(confidence)
    return RULE_FORMAT.in_order(rules, by) if ordered else rules


def mine(
    baskets: Baskets,
    threshold: Threshold,
    strategy: str | None = None,
    max_length: float = math.inf,
) -> MiningResult:
    """Mine itemsets like ``frequent_itemsets``, but return a ``MiningResult`` for downstream analysis.

    If no strategy is given, use ``vertical`` while the candidates fit in a task, then switch to ``horizontal``.
    """
    miner = (
        _mine_hybrid if strategy is None else STRATEGIES[validate_strategy(strategy)]
    )
    itemsets = (
        miner(baskets, baskets.shortlist(threshold), max_length)
        if baskets.count
        else baskets.no_itemsets()
    )
    if max_length < math.inf:
        itemsets = itemsets.where(f"size(itemset) <= {max_length}")
    return MiningResult(store_itemsets(itemsets), baskets)


def _mine_hybrid(
    baskets: Baskets, shortlist: Materialized, max_length: float
) -> DataFrame:
    result = mine_packed(baskets, shortlist, max_length)
    return (
        result.itemsets
        if result.complete
        else mine_horizontally(baskets, shortlist, max_length, result)
    )
