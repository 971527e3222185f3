"""Count co-occurring item pairs while avoiding skew from long baskets.

Baskets of up to ``LONG_BASKET`` items are expanded into pairs and aggregated map-side, so only partial counts are
shuffled. Longer baskets are also counted exactly, but without full expansion: see ``_add_long_basket_counts``.
When rare items produce many pairs, those are counted after repartitioning by item: see ``_count_rare_pairs``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
)

from basketry.operators.joins import (
    fanout_join,
    lookup_join,
    pairs_within_groups,
    get_shuffle_partitions,
    with_row_id,
)
from basketry.operators.lookup import can_inline
from basketry.sources.scratch import (
    MaterializedAggregate,
    Materialized,
    checkpoint,
    store,
)

LONG_BASKET = 500
# The top 1,000 items yield under 500,000 distinct pairs per task, and no other item exceeds 0.1% of the rows.
COMMON_ITEMS = 1000
PAIRS_PER_TASK = 1_000_000
# With fewer pairs, the extra job to find the common items costs more than it saves.
WORTH_DEALING_PAIRS = 5_000_000


class PairCounter:
    """Count items and pairs in long-form rows (``key``, item), for thresholds too low to prune many items.

    Baskets are first split by size. Short ones are collected into arrays; long ones stay as one row per item. If most
    arrays are duplicates, which justifies a shuffle, they are deduplicated into weighted rows.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        members = rows.where("item IS NOT NULL").selectExpr(
            f"{key} AS basket", "item AS member"
        )
        long_baskets = store(
            members.groupBy("basket")
            .count()
            .where(f"count > {LONG_BASKET}")
            .select("basket")
        )
        self._long_members = None
        if long_baskets.rows:
            long_members = lookup_join(
                members, long_baskets, ["basket"], "semi"
            ).distinct()
            self._long_members = checkpoint(
                long_members.selectExpr("*", "1L AS weight")
            )
            members = lookup_join(members, long_baskets, ["basket"], "anti")
        short_baskets = members.groupBy("basket").agg(
            expr("sort_array(collect_set(member)) AS codes")
        )
        measures = {"baskets": "sum(weight)", "pairs": "sum(pow(size(codes), 2) / 2)"}
        stored = store(
            short_baskets.selectExpr("codes", "1L AS weight"),
            different="approx_count_distinct(codes)",
            **measures,
        )
        if 2 * stored.measures["different"] < stored.rows:
            stored = store(
                stored.frame.groupBy("codes").agg(expr("count(*) AS weight")),
                **measures,
            )
        self._short = MaterializedAggregate.of(stored)
        self.basket_count = self._short.measures["baskets"] + long_baskets.rows

    def items(self) -> DataFrame:
        """Return (item, item_count), the number of baskets containing each item."""
        members = self._short.frame.selectExpr("explode(codes) AS item", "weight")
        if self._long_members is not None:
            members = members.union(self._long_members.select("member", "weight"))
        return members.groupBy("item").agg(expr("sum(weight) AS item_count"))

    def pairs(self, min_count: int) -> DataFrame:
        """Return (first, second, support_count) for pairs in at least ``min_count`` baskets, with first < second."""
        min_count_sql = f"{min_count}L AS min_count"
        short_baskets = self._short.spread(self._short.measures["pairs"]).selectExpr(
            "*", min_count_sql
        )
        counts = self._short_pairs(short_baskets)
        if self._long_members is not None:
            counts = _add_long_basket_counts(
                counts, self._long_members.selectExpr("*", min_count_sql), ["min_count"]
            )
        return counts.where("support_count >= min_count").drop("min_count")

    def companions(self, min_count: int, limit: int | None = None) -> DataFrame:
        """Return each pair in both directions as a rule: (item, companion, support_count, confidence).

        If set, ``limit`` keeps each item's top companions by count and adds companion_rank; ties sort by companion.
        """
        directed_pairs = self.pairs(min_count).selectExpr(
            "support_count", symmetric_pairs_sql("item", "companion")
        )
        if limit is not None:
            rank = row_number().over(
                Window.partitionBy("item").orderBy(desc("support_count"), "companion")
            )
            directed_pairs = directed_pairs.withColumn("companion_rank", rank).where(
                f"companion_rank <= {limit}"
            )
        counts = lookup_join(directed_pairs, self._item_counts, ["item"])
        return counts.selectExpr(
            "* EXCEPT (item_count)", "support_count / item_count AS confidence"
        )

    @cached_property
    def _item_counts(self) -> Materialized:
        return store(self.items())

    def _short_pairs(self, baskets: DataFrame) -> DataFrame:
        """Return (min_count, first, second, support_count) for every pair in the short baskets."""
        num_pairs = self._short.measures["pairs"]
        if num_pairs <= WORTH_DEALING_PAIRS or not can_inline(
            baskets.schema["codes"].dataType.elementType
        ):
            return _sum_pair_weights(expand_pairs(baskets, "codes"), ["min_count"])
        common_items = [
            row.item
            for row in self._item_counts.frame.orderBy(desc("item_count"), "item").take(
                COMMON_ITEMS
            )
        ]
        baskets = baskets.withColumn(
            "common", F.filter("codes", lambda item: item.isin(common_items))
        )
        common_counts = _sum_pair_weights(
            expand_pairs(baskets, "common"), ["min_count"]
        )
        return common_counts.unionByName(
            _count_rare_pairs(
                baskets,
                max(get_shuffle_partitions(baskets), num_pairs // PAIRS_PER_TASK),
            )
        )


def pairs_of(baskets: Materialized) -> DataFrame:
    """Run ``count_frequent_code_pairs`` on materialized, deduplicated baskets."""
    return count_frequent_code_pairs(
        baskets.spread(baskets.measures["pairs"]), baskets.measures["longest"]
    )


def pairs_to_itemsets(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("array(first, second) AS itemset", "support_count")


def count_frequent_code_pairs(
    baskets: DataFrame, longest: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return (``keys``, min_count, first, second, support_count) for the code pairs that meet ``min_count``.

    ``baskets`` must have sorted ``codes``, ``weight`` and ``min_count``; ``longest`` is an upper bound on basket size.
    """
    keys = [*keys, "min_count"]
    if longest <= LONG_BASKET:
        return _sum_pair_weights(expand_pairs(baskets, "codes"), keys).where(
            "support_count >= min_count"
        )
    short_counts = _sum_pair_weights(
        expand_pairs(baskets.where(f"size(codes) <= {LONG_BASKET}"), "codes"), keys
    )
    long_baskets = with_row_id(baskets.where(f"size(codes) > {LONG_BASKET}"), "basket")
    members = long_baskets.selectExpr(
        *keys, "basket", "weight", "explode(codes) AS member"
    )
    return _add_long_basket_counts(short_counts, members, keys).where(
        "support_count >= min_count"
    )


def expand_pairs(rows: DataFrame, column: str) -> DataFrame:
    """Explode an array into pairs of each item (``first``) and each later item (``second``). For short arrays only."""
    other_columns = [name for name in rows.columns if name != column]
    exploded = rows.selectExpr("*", f"posexplode_outer({column}) AS (place, first)")
    return exploded.selectExpr(
        *other_columns,
        "first",
        f"explode(slice({column}, place + 2, size({column}))) AS second",
    )


def symmetric_pairs_sql(one: str, other: str) -> str:
    """Return a SQL generator expression that emits (first, second) in both orders, aliased as ``one`` and ``other``."""
    return f"stack(2, first, second, second, first) AS ({one}, {other})"


def _count_rare_pairs(baskets: DataFrame, num_partitions: int) -> DataFrame:
    """Count the pairs of ``codes`` with at least one item outside the basket's ``common`` array.

    These pairs rarely repeat within a task, so map-side aggregation would still shuffle nearly one row per occurrence.
    Instead, each rare item and its array of co-occurring items are repartitioned by item and fully counted in one task.
    """
    partners = (
        baskets.withColumn("rare", array_except("codes", "common"))
        .selectExpr("*", "posexplode_outer(rare) AS (place, first)")
        .selectExpr(
            "min_count",
            "weight",
            "first",
            "concat(slice(rare, place + 2, size(rare)), common) AS partners",
        )
        .where("first IS NOT NULL")
    )
    counts = _sum_pair_weights(
        partners.repartition(num_partitions, "first").withColumn(
            "second", explode("partners")
        ),
        ["min_count"],
    )
    return counts.withColumns(
        {"first": least("first", "second"), "second": greatest("first", "second")}
    )


def _add_long_basket_counts(
    short_counts: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Add counts from long baskets, given as one row per ``member``, for all potentially frequent pairs.

    A pair absent from the short baskets can be frequent only if both items are *core*, meaning frequent in the long
    baskets alone. Only core items are expanded into pairs. Every other candidate pair already occurs in a short
    basket and is counted by a join, so a few very large baskets cost no more than scanning them.
    """
    short_pairs = checkpoint(short_counts.withColumnRenamed("support_count", "weight"))
    core_flags = store(
        members.groupBy(*keys, "member").agg(expr("sum(weight) >= min_count AS core"))
    )
    flagged_members = store(lookup_join(members, core_flags, [*keys, "member"]))
    core_pairs = pairs_within_groups(
        flagged_members.where("core"), [*keys, "basket", "weight"]
    )

    directed_pairs = short_pairs.selectExpr(
        *keys, "first", "second", symmetric_pairs_sql("member", "other")
    )
    matches = fanout_join(
        directed_pairs, flagged_members.where("NOT core"), [*keys, "member"]
    )
    partners = flagged_members.select(
        *keys, "basket", "member AS other", "core AS other_core"
    )
    non_core_pairs = lookup_join(matches, partners, [*keys, "basket", "other"]).where(
        "other_core OR member < other"
    )
    return _sum_pair_weights(
        short_pairs.union(core_pairs.select(*short_pairs.columns)).union(
            non_core_pairs.select(*short_pairs.columns)
        ),
        keys,
    )


def _sum_pair_weights(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*keys, "first", "second").agg(
        expr("sum(weight) AS support_count")
    )
