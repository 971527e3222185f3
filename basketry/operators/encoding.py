"""Dictionary encoding of baskets for the join-based miners.

Each candidate item gets an integer code, in ascending order of frequency. Baskets keep only these codes, and
duplicate baskets are merged into one weighted row, so duplicates add no mining cost. When groups are mined
separately, each group's items get their own codes. The miners are therefore independent of groups and item types:
their input is sorted ``codes``, a ``weight`` and the applicable ``min_count``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType, LongType

from basketry.functions.literals import array_literal
from basketry.operators import lookup
from basketry.operators.baskets import Baskets
from basketry.operators.joins import lookup_join
from basketry.sources.scratch import Materialized, store


class Codebook(Protocol):
    item_count: int

    def encode(self, baskets: Baskets) -> DataFrame:
        """Encode baskets as (codes, weight, min_count)."""

    def decode(self, itemset_counts: DataFrame) -> DataFrame:
        """Decode (itemset, support_count) rows into the group columns, itemset, support_count and support."""


class InlineCodebook:
    """Codebook inlined in the query plan, for up to a few thousand items in one group. Codes are contiguous from 0."""

    def __init__(self, entries: Sequence[Row], item_type: DataType) -> None:
        self._entries = sorted(entries, key=lambda row: (row.mentions, row.item))
        self._item_type = item_type
        self.item_count = len(entries)

    def encode(self, baskets: Baskets) -> DataFrame:
        entries = [
            (row.item, row.item_hash, code) for code, row in enumerate(self._entries)
        ]
        encode_item = lookup.build_inline_lookup(entries, self._item_type, LongType())
        if baskets.key:
            encoded = baskets.frame.select(
                *baskets.key, encode_item(col("item")).alias("code")
            )
            encoded = encoded.groupBy(*baskets.key).agg(
                expr("collect_set(code) AS codes")
            )
        else:
            codes = array_distinct(array_compact(transform("items", encode_item)))
            encoded = baskets.frame.withColumn("codes", coalesce(codes, array()))
        min_count_expr = f"{self._entries[0].min_count}L AS min_count"
        return encoded.selectExpr(
            "sort_array(codes) AS codes", f"{baskets.weight} AS weight", min_count_expr
        )

    def decode(self, itemset_counts: DataFrame) -> DataFrame:
        items = array_literal([row.item for row in self._entries], self._item_type)
        return itemset_counts.withColumn("items", items).selectExpr(
            "sort_array(transform(itemset, code -> items[int(code)])) AS itemset",
            "support_count",
            f"support_count / {self._entries[0].basket_count}L AS support",
        )


class TableCodebook:
    """Codebook stored in a lookup table and applied with joins, for any number of items and groups.

    Identical item lists are deduplicated first by a 128-bit digest, which then serves as the basket key. If the table
    can be broadcast, that is the only shuffle: a basket's items are looked up and regrouped in the same task.
    """

    def __init__(self, shortlist: Materialized, by: Sequence[str]) -> None:
        self._by = list(by)
        sorted_items = shortlist.spread(shortlist.rows).orderBy("mentions", "item", *by)
        self._table = store(
            sorted_items.selectExpr(
                "* EXCEPT (mentions)", "monotonically_increasing_id() AS code"
            )
        )
        self.item_count = self._table.rows

    def encode(self, baskets: Baskets) -> DataFrame:
        key_cols = baskets.key or ["_digest_0", "_digest_1"]
        weight_expr = f"{baskets.weight} AS weight"
        df = baskets.frame if self._table.rows else baskets.frame.where("false")
        if baskets.key:
            basket_items = raw_items = df.selectExpr(
                *key_cols, *self._by, weight_expr, "item"
            )
        else:
            digests = (xxhash64(lit(name), "items").alias(name) for name in key_cols)
            deduped = df.selectExpr(*self._by, weight_expr, "items").groupBy(
                *digests, *self._by
            )
            deduped = deduped.agg(
                expr("sum(weight) AS weight"), expr("any_value(items) AS items")
            )
            basket_items = deduped.selectExpr(
                *key_cols, *self._by, "weight", "explode(items) AS item"
            )
            raw_items = df.selectExpr(*self._by, "explode_outer(items) AS item")
        return (
            lookup_join(
                basket_items, self._table, [*self._by, "item"], keys_from=raw_items
            )
            .groupBy(*key_cols, *self._by, "weight", "min_count")
            .agg(expr("sort_array(collect_set(code)) AS codes"))
            .selectExpr("codes", "weight", "min_count")
        )

    def decode(self, itemset_counts: DataFrame) -> DataFrame:
        exploded = itemset_counts.selectExpr(
            "itemset AS codes", "support_count", "explode_outer(itemset) AS code"
        )
        return (
            lookup_join(exploded, self._table, ["code"])
            .groupBy(*self._by, "codes", "support_count", "basket_count")
            .agg(expr("sort_array(collect_list(item)) AS itemset"))
            .selectExpr(
                *self._by,
                "itemset",
                "support_count",
                "support_count / basket_count AS support",
            )
        )


def build_codebook(baskets: Baskets, shortlist: Materialized) -> Codebook:
    item_type = shortlist.frame.schema["item"].dataType
    if not baskets.by and shortlist.broadcastable and lookup.can_inline(item_type):
        entries = lookup.collect_inline_rows(shortlist)
        if entries:
            return InlineCodebook(entries, item_type)
    return TableCodebook(shortlist, baskets.by)


def encode_itemsets(
    codebook: Codebook, itemsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Encode previously mined frequent itemsets, returning (itemset, support_count)."""
    encoded = codebook.encode(
        Baskets(
            itemsets.withColumnRenamed("itemset", "items"),
            by=by,
            copies="support_count",
        )
    )
    return encoded.selectExpr("codes AS itemset", "weight AS support_count")


def merge_duplicate_baskets(encoded: DataFrame) -> Materialized:
    """Deduplicate and materialize encoded baskets, summing their weights.

    Records the maximum basket length (``longest``) and the approximate total number of item ``pairs``.
    """
    deduped = encoded.groupBy("codes", "min_count").agg(expr("sum(weight) AS weight"))
    return store(
        deduped, longest="max(size(codes))", pairs="sum(pow(size(codes), 2) / 2)"
    )


def find_frequent_codes(baskets: Materialized) -> DataFrame:
    """Return (itemset, support_count) for the frequent 1-itemsets in the encoded baskets."""
    return (
        baskets.spread(baskets.rows)
        .selectExpr("min_count", "weight", "explode(codes) AS code")
        .groupBy("code", "min_count")
        .agg(expr("sum(weight) AS support_count"))
        .where("support_count >= min_count")
        .selectExpr("array(code) AS itemset", "support_count")
    )
