"""Persisted rule and itemset tables, updated incrementally as new results and baskets arrive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import LongType

from basketry.functions.literals import array_literal
from basketry.functions.thresholds import Threshold
from basketry.operators.incremental import mine_itemset_counts, compute_itemset_changes
from basketry.operators.rule_book import clean_rule_book, upsert_rules
from basketry.sources.snapshots import SnapshotTable

_RULE_SCHEMA = "antecedent array<string>, consequent array<string>, rule_id bigint, confidence double, action string"
_ITEMSET_SCHEMA = "itemset array<string>, support_count bigint"
_CHANGE_SCHEMA = (
    "itemset array<string>, change string, old_count bigint, support_count bigint"
)


class RuleTable:
    """Rules keyed by antecedent and consequent, each with the ``action`` taken by the latest upsert."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, _RULE_SCHEMA)

    def create(self, initial_rules: DataFrame) -> None:
        """Initialize the table from manually maintained rules."""
        if self._table.latest() is not None:
            raise FileExistsError("the rule table already exists")
        self._table.write(
            clean_rule_book(initial_rules).selectExpr("*", "'inserted' AS action"), 0
        )

    def upsert(self, mined_rules: DataFrame) -> None:
        """Update the confidence of existing rules, insert new ones and keep the rest."""
        latest = self._table.latest()
        self._table.write(
            upsert_rules(self._table.read(), mined_rules),
            0 if latest is None else latest + 1,
        )

    def rules(self) -> DataFrame:
        return self._table.read()


class ItemsetTable:
    """Frequent itemsets across all applied deliveries (batches of baskets).

    Deliveries may arrive in any order, but the minimum support must not change. An update writes the changes, then
    the delivery IDs and finally the itemsets. Writing the new itemset version commits the update.
    """

    def __init__(self, spark: SparkSession, path: str, min_support: float) -> None:
        self._spark = spark
        self._threshold = Threshold(min_support)
        self._itemsets = SnapshotTable(spark, f"{path}/itemsets", _ITEMSET_SCHEMA)
        self._changes = SnapshotTable(spark, f"{path}/changes", _CHANGE_SCHEMA)
        self._deliveries = SnapshotTable(spark, f"{path}/deliveries", "number bigint")

    def create(self, history: DataFrame, delivery_ids: Iterable[int]) -> None:
        """Initialize the table from the baskets in ``history`` and record ``delivery_ids`` as applied."""
        if self._itemsets.latest() is not None:
            raise FileExistsError("the itemset table already exists")
        self._deliveries.write(self._numbers(delivery_ids), 0)
        self._itemsets.write(mine_itemset_counts(history, self._threshold), 0)

    def apply(self, delivery: DataFrame, delivery_id: int, history: DataFrame) -> bool:
        """Merge a delivery, or return False if already applied. ``history`` holds all previously merged baskets."""
        latest = self._itemsets.latest()
        if latest is None:
            raise FileNotFoundError("the itemset table has not been created")
        version = latest + 1
        applied_deliveries = self._deliveries.read(before=version)
        if not applied_deliveries.where(col("number") == delivery_id).isEmpty():
            return False
        self._changes.write(
            compute_itemset_changes(
                self._itemsets.read(), history, delivery, self._threshold
            ),
            version,
        )
        self._deliveries.write(
            applied_deliveries.union(self._numbers([delivery_id])).coalesce(1), version
        )
        current_itemsets = self._changes.read(before=version + 1).where(
            "change != 'removed'"
        )
        self._itemsets.write(
            current_itemsets.select("itemset", "support_count"), version
        )
        return True

    def itemsets(self) -> DataFrame:
        """Return the current frequent itemsets as (itemset, support_count) rows."""
        return self._itemsets.read().where("size(itemset) > 0")

    def changes(self) -> DataFrame:
        """Return the itemsets added, removed or retained by the latest delivery.

        Columns: itemset, change, old_count, support_count.
        """
        return self._changes.read(before=(self._itemsets.latest() or 0) + 1).where(
            "size(itemset) > 0"
        )

    def _numbers(self, ids: Iterable[int]) -> DataFrame:
        return self._spark.range(0, 1, 1, 1).select(
            explode(array_literal(list(ids), LongType())).alias("number")
        )
