"""Basket input in array or long format, and first-pass item counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from basketry.functions.items import (
    clean_item,
    normalize_items,
    parse_items,
    strip_items,
)
from basketry.functions.subsets import explode_if_min_size
from basketry.functions.thresholds import Threshold
from basketry.operators.joins import lookup_join
from basketry.sources.scratch import Materialized, checkpoint, store


@dataclass(frozen=True)
class Baskets:
    """Baskets in array or long format. The ``by`` columns define groups that are mined separately.

    Without a ``key`` (array format), each row has an ``items`` array and represents one basket, or the number of
    identical baskets given by the ``copies`` column. With a ``key`` (long format), each row holds one ``item`` of the
    basket identified by the key columns. Null and duplicate items, empty baskets and rows with a null grouping key
    are ignored. Mining scans the DataFrame twice, so it must be deterministic.
    """

    frame: DataFrame
    key: Sequence[str] = ()
    by: Sequence[str] = ()
    copies: str | None = None

    @classmethod
    def from_raw(
        cls, df: DataFrame, key: Sequence[str] = (), by: Sequence[str] = ()
    ) -> Baskets:
        """Create baskets from raw input, trimming whitespace from string items and ignoring blank ones."""
        if key and isinstance(df.schema["item"].dataType, StringType):
            df = df.withColumn("item", clean_item("item"))
        elif not key and isinstance(
            df.schema["items"].dataType.elementType, StringType
        ):
            df = df.withColumn("items", strip_items("items"))
        return cls(df, key, by)

    @property
    def weight(self) -> str:
        """The SQL expression for the number of baskets that an array-format row represents."""
        return f"bigint({self.copies or 1})"

    @cached_property
    def tally(self) -> Materialized:
        """Item counts (``by``, item, mentions). Each group's null-item row holds its non-empty basket count.

        Duplicates within a basket are counted, so mentions is an upper bound on an item's support. That is enough
        to prune infrequent items, and avoids the shuffle needed to deduplicate long-format rows.
        """
        valid_df = self.frame.dropna(subset=list(self.by)) if self.by else self.frame
        item_counts = (
            self._tally_rows(valid_df) if self.key else self._tally_lists(valid_df)
        )
        return store(item_counts, baskets="sum(if(item IS NULL, mentions, 0))")

    @property
    def count(self) -> int:
        """The total number of non-empty baskets across all groups."""
        return self.tally.measures["baskets"]

    @cached_property
    def group_sizes(self) -> Materialized:
        """The number of non-empty baskets per group (``by``, basket_count)."""
        return (
            self.tally.where("item IS NULL")
            .select(*self.by, "mentions AS basket_count")
            .tightened()
        )

    def with_basket_count(self, df: DataFrame) -> DataFrame:
        """Add each group's basket_count to ``df``, which must contain the ``by`` columns."""
        if self.by:
            return lookup_join(df, self.group_sizes, self.by)
        return df.selectExpr("*", f"{self.count}L AS basket_count")

    def shortlist(self, threshold: Threshold) -> Materialized:
        """Return the candidate frequent items (``by``, item, mentions, basket_count, min_count)."""
        items = self.with_basket_count(self.tally.frame.where("item IS NOT NULL"))
        items = items.selectExpr("*", f"{threshold.sql('basket_count')} AS min_count")
        return self.tally.bounding(
            items.where("least(mentions, basket_count) >= min_count"), factor=2
        ).tightened()

    def no_itemsets(self) -> DataFrame:
        """Return an empty DataFrame with the mining result schema for these baskets."""
        empty_df = self.tally.frame.where("false")
        return empty_df.selectExpr(
            *self.by,
            "array(item) AS itemset",
            "mentions AS support_count",
            "0D AS support",
        )

    def _tally_rows(self, df: DataFrame) -> DataFrame:
        valid_df = df.where("item IS NOT NULL")
        count_expr = expr("count(*) AS mentions")
        basket_counts = (
            valid_df.selectExpr(*self.by, *self.key)
            .distinct()
            .groupBy(*self.by)
            .agg(count_expr)
        )
        return (
            valid_df.groupBy(*self.by, "item")
            .agg(count_expr)
            .unionByName(basket_counts, allowMissingColumns=True)
        )

    def _tally_lists(self, df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(
                *self.by,
                "items",
                f"if(array_max(items) IS NULL, 0, {self.weight}) AS weight",
            )
            .selectExpr(
                *self.by,
                "weight",
                "posexplode_outer(concat(array(null), items)) AS (place, item)",
            )
            .where("item IS NOT NULL OR coalesce(place, 0) = 0")
            .groupBy(*self.by, "item")
            .agg(expr("sum(weight) AS mentions"))
        )


def parse_baskets(
    lines: DataFrame, delimiter: str = ",", column: str = "value"
) -> DataFrame:
    """Replace a delimited text column with a normalised ``items`` array and drop lines with no items."""
    return lines.withColumn(
        "items", explode_if_min_size(parse_items(column, delimiter), 1)
    ).drop(column)


def clean_baskets(df: DataFrame, column: str = "items") -> DataFrame:
    """Normalise a column of item arrays and drop rows with no items."""
    return df.withColumn(column, explode_if_min_size(normalize_items(column), 1))


def collect_baskets(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate long-format rows (``key``, item) into (``key``, items) for output; the miners accept either format.

    Items are deduplicated before the shuffle, so a task holds no more than the resulting array for each basket,
    regardless of its row count.
    """
    return (
        df.where("item IS NOT NULL")
        .groupBy(*key)
        .agg(expr("sort_array(collect_set(item)) AS items"))
    )


def deduplicate_baskets(df: DataFrame, by: Sequence[str] = ()) -> Baskets:
    """Checkpoint each distinct sorted ``items`` array with its count. Use when baskets are expensive to recompute."""
    return Baskets(
        checkpoint(df.groupBy(*by, "items").agg(expr("count(*) AS copies"))),
        by=by,
        copies="copies",
    )
