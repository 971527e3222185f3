"""Estimate frequent itemsets from a random sample sized for a given error tolerance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.mining import mine
from basketry.sources.scratch import store

_FAILURE_PROBABILITY_PER_ITEMSET = 1e-12
_OVERSAMPLING_FACTOR = 1.1


def sample_size(error: float) -> int:
    """Return the basket count needed to estimate a support within ``error`` with high probability (Hoeffding bound)."""
    return math.ceil(math.log(2 / _FAILURE_PROBABILITY_PER_ITEMSET) / (2 * error**2))


def estimate_itemsets(
    baskets: DataFrame, min_support: float, error: float, seed: int = 0
) -> DataFrame:
    """Return itemset and estimated_support for itemsets whose relative support in a sample meets ``min_support``.

    The sample size is independent of the input size, and an input no larger than the sample is used in full. If too
    many sampled baskets are empty, sampling is retried with a larger fraction.
    """
    if not 0 < error < min_support <= 1:
        raise ValueError(
            f"need 0 < error < minimum support <= 1, not {error} and {min_support}"
        )
    required_size = sample_size(error)
    fraction = _OVERSAMPLING_FACTOR * required_size / max(baskets.count(), 1)
    while fraction < 1:
        sample = store(
            baskets.select("items").sample(fraction, seed),
            filled="count(array_max(items))",
        )
        if sample.measures["filled"] >= required_size:
            baskets = sample.frame
            break
        fraction *= (
            _OVERSAMPLING_FACTOR * required_size / max(sample.measures["filled"], 1)
        )
    frequent_itemsets = mine(Baskets(baskets), Threshold(min_support)).itemsets.frame
    return frequent_itemsets.selectExpr("itemset", "support AS estimated_support")
