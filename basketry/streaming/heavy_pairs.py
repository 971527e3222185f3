"""Approximate frequent item pairs over an unbounded stream using lossy counting (Manku and Motwani, 2002)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.mining import mine
from basketry.operators.support import ItemsetCounter
from basketry.sources.snapshots import SnapshotTable
from basketry.streaming.source import payload_items, start

# Each row holds a pair count, a pending basket (``waiting``), or the total number of summarized baskets. ``since`` is
# the number of baskets processed before the pair was added to the summary.
_SCHEMA = "item_a string, item_b string, estimated_count bigint, since bigint, waiting array<string>"
_BATCH_ERROR_FRACTION = 0.75


class HeavyHitterPairs:
    """A pair count summary that never overcounts, and undercounts by at most ``error`` times the basket count.

    The error budget is split between two pruning steps. Each batch contributes only pairs that meet a low support
    threshold within that batch, which prunes most items before pairs are counted. A pair is then evicted when its
    support since insertion falls below a lower threshold, which keeps the summary size logarithmic in stream length.

    Baskets are buffered until there are enough for the batch threshold to prune anything. Otherwise, a small batch
    would add every pair from a very large basket. Queries count the pending baskets exactly.
    """

    def __init__(self, spark: SparkSession, state_dir: str, error: float) -> None:
        if not 0 < error < 1:
            raise ValueError(f"the error must lie between 0 and 1, not {error}")
        self._folder = state_dir
        self._error = error
        self._table = SnapshotTable(spark, f"{state_dir}/summary", _SCHEMA)

    def start(
        self, stream: DataFrame, delimiter: str = ",", continuous: bool = False
    ) -> StreamingQuery:
        baskets = stream.select(payload_items(stream, delimiter))
        return start(baskets, self.update, f"{self._folder}/checkpoint", continuous)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the summary snapshot that precedes ``batch_id``."""
        summary = self._table.read(before=batch_id)
        threshold = Threshold(self._error * _BATCH_ERROR_FRACTION)
        baskets = Baskets(batch_df.select("items").union(_get_pending_baskets(summary)))
        if threshold.count(baskets.count) < 2:
            new_baskets = batch_df.where("size(items) > 0").selectExpr(
                "items AS waiting"
            )
            self._table.write(
                summary.unionByName(new_baskets, allowMissingColumns=True), batch_id
            )
            return
        previous_count = _basket_count(summary)
        mined = mine(baskets, threshold, max_length=2)
        pairs = mined.itemsets.frame.where("size(itemset) = 2")
        pairs = pairs.selectExpr(
            "itemset[0]", "itemset[1]", "support_count", f"{previous_count}L"
        )
        total_df = batch_df.sparkSession.range(0, 1, 1, 1).selectExpr(
            "null", "null", f"{baskets.count}L", "0L"
        )
        eviction_support = self._error * (1 - _BATCH_ERROR_FRACTION)
        merged = (
            summary.where("waiting IS NULL")
            .drop("waiting")
            .union(pairs)
            .union(total_df)
            .groupBy("item_a", "item_b")
            .agg(
                expr("sum(estimated_count) AS estimated_count"),
                expr("min(since) AS since"),
            )
            .where(
                f"estimated_count >= {eviction_support!r}D * ({previous_count + baskets.count}L - since)"
            )
        )
        self._table.write(merged, batch_id)

    def pairs(self, min_support: float) -> DataFrame:
        """Return frequent pairs as (item_a, item_b, estimated_count, basket_count).

        Includes every pair that meets ``min_support`` and none with support below ``min_support - error``.
        """
        if not self._error < min_support <= 1:
            raise ValueError(
                f"the support must lie above the error {self._error} and at most at 1, not {min_support}"
            )
        summary = self._table.read()
        pending = Baskets(_get_pending_baskets(summary))
        basket_count = _basket_count(summary) + pending.count
        min_count = math.ceil((min_support - self._error) * basket_count)
        counts = summary.where("item_a IS NOT NULL").selectExpr(
            "array(item_a, item_b) AS itemset", "estimated_count"
        )
        if pending.count:
            pending_itemsets = mine(
                pending, Threshold.at_least(min_count), max_length=2
            ).itemsets.frame
            counter = ItemsetCounter(
                counts.select("itemset").union(pending_itemsets.select("itemset"))
            )
            counts = counts.union(
                counter.count(pending.frame).frame.where("size(itemset) = 2")
            )
            counts = counts.groupBy("itemset").agg(
                expr("sum(estimated_count) AS estimated_count")
            )
        return counts.where(f"estimated_count >= {min_count}").selectExpr(
            "itemset[0] AS item_a",
            "itemset[1] AS item_b",
            "estimated_count",
            f"{basket_count}L AS basket_count",
        )


def _get_pending_baskets(summary: DataFrame) -> DataFrame:
    return summary.where("waiting IS NOT NULL").selectExpr("waiting AS items")


def _basket_count(summary: DataFrame) -> int:
    total_row = summary.where("item_a IS NULL AND waiting IS NULL").first()
    return total_row.estimated_count if total_row else 0
