"""Set containment joins: match baskets to the itemsets they contain without a cross join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size, struct
from pyspark.sql.types import ArrayType, AtomicType, StructType

from basketry.functions import blocks
from basketry.functions.subsets import contains_all
from basketry.operators.joins import fanout_join, lookup_join, with_row_id
from basketry.sources.scratch import Materialized, store

# Caps a batch at one to two million matches, even if every basket contains every set.
_WORDS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class AnchoredSets:
    """Any number of materialized ``sets``, each with at most ``longest`` distinct items and one as its ``anchor``.

    The anchor is the join key: a basket is checked for full containment only against sets anchored at one of its
    items. An empty set has a null anchor and matches every basket.
    """

    sets: Materialized
    column: str
    longest: int
    has_empty: bool = False

    @classmethod
    def of(cls, sets: Materialized, column: str) -> AnchoredSets:
        """Anchor each set from ``store_with_set_ids`` at its item that appears in the fewest sets."""
        sets_df = sets.spread(sets.measures["members"])
        exploded = sets_df.selectExpr("set_id", f"explode({column}) AS anchor")
        item_counts = store(exploded.groupBy("anchor").agg(expr("count(*) AS sharing")))
        anchors = lookup_join(exploded, item_counts, ["anchor"]).groupBy("set_id")
        anchors = anchors.agg(expr("min(struct(sharing, anchor)).anchor AS anchor"))
        anchored = store(sets_df.join(anchors.hint("merge"), "set_id", "left"))
        return cls(
            anchored, column, sets.measures["longest"], sets.measures["empty"] > 0
        )

    def match(
        self, baskets: DataFrame, items_col: str = "items", by: Sequence[str] = ()
    ) -> DataFrame:
        """Join each basket to every set it contains, using the ``by`` columns as additional join keys.

        Baskets must not contain duplicate items.
        """
        if self.sets.broadcastable:
            joined = self._meet(baskets, baskets.columns, items_col, by)
        else:
            # Shuffle only the basket id: shuffling the whole basket once per item is quadratic in its length.
            with_ids = with_row_id(baskets, "_basket")
            joined = self._meet(with_ids, ["_basket", *by], items_col, by).join(
                with_ids.drop(*by).hint("merge"), "_basket"
            )
        if self.longest > 1:
            joined = joined.where(contains_all(items_col, self.column, self.longest))
        return joined.drop("anchor", "_basket")

    def _meet(
        self,
        baskets: DataFrame,
        keep_cols: Sequence[str],
        items_col: str,
        by: Sequence[str],
    ) -> DataFrame:
        if not self.has_empty:
            probes = baskets.select(
                *keep_cols, expr(f"explode_outer({items_col}) AS anchor")
            )
            return fanout_join(probes, self.sets, ["anchor", *by])
        # Wrap the anchor in a struct to make the join null-safe.
        probes = baskets.select(
            *keep_cols,
            expr(f"explode_outer(concat({items_col}, array(null))) AS anchor"),
        )
        sets = self.sets.select("* EXCEPT (anchor)", "struct(anchor) AS anchor")
        return fanout_join(
            probes.withColumn("anchor", struct("anchor")), sets, ["anchor", *by]
        )


class ItemsetMatcher:
    """Reusable matcher that indexes the itemsets in ``column`` once and finds them in any baskets.

    If the rows are rules, ``lacking`` names the column of the item that a basket must not contain. Small inputs are
    sent to every task and matched using ``bitmaps``; larger ones are joined on an anchor item.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str = "itemset",
        lacking: str | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        self.sets = store_with_set_ids(rows.orderBy(*order) if order else rows, column)
        self.bitmaps: blocks.RuleBitmaps | None = None
        self._lacking = lacking
        is_small = (
            self.sets.broadcastable
            and 0 < self.sets.rows + self.sets.measures["members"] <= blocks.BLOCK_ITEMS
        )
        if is_small and isinstance(
            rows.schema[column].dataType.elementType, AtomicType
        ):
            arrow_sets = self.sets.frame.selectExpr(
                "*", f"{lacking or f'get({column}, -1)'} AS _lacking"
            ).toArrow()
            (arrow_sets,) = arrow_sets.sort_by("set_id").combine_chunks().to_batches()
            self._listed = arrow_sets.drop_columns("_lacking")
            self.bitmaps = blocks.RuleBitmaps(
                arrow_sets[column], arrow_sets["_lacking"]
            )
        else:
            self._anchored = AnchoredSets.of(self.sets, column)

    def match(self, baskets: DataFrame) -> DataFrame:
        """Return one row per match: the basket's columns except ``items``, plus the matched row and its ``set_id``."""
        if self.bitmaps:
            matched_ids = self.match_lists(baskets, ["set_id"]).selectExpr(
                "* EXCEPT (matches)", "inline(matches)"
            )
            return lookup_join(matched_ids, self.sets, ["set_id"])
        matches = self._anchored.match(
            baskets.withColumn("items", expr("array_distinct(array_compact(items))"))
        )
        if self._lacking:
            matches = matches.where(
                f"array_contains(items, {self._lacking}) IS NOT TRUE"
            )
        return matches.drop("items")

    def match_lists(self, baskets: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the matching baskets with ``items`` replaced by a ``matches`` array. Requires ``bitmaps``.

        The array holds the given ``columns`` of the matched rows in ``set_id`` order. It may be too large to shuffle.
        """
        bitmaps = self.bitmaps
        set_structs = self._listed.select(columns).to_struct_array()
        chunk_size = max(1, _WORDS_PER_BATCH // len(set_structs))

        def match_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in blocks.slice_batches(batches):
                words = bitmaps.unmet(bitmaps.held(batch))
                for start in range(0, words.shape[1], chunk_size):
                    set_indices, row_indices = blocks.find_set_bits(
                        words[:, start : start + chunk_size]
                    )
                    counts = np.bincount(row_indices)
                    matched_rows = np.flatnonzero(counts)
                    sets_by_basket = set_structs.take(
                        set_indices[
                            np.argsort(row_indices.astype(np.uint16), kind="stable")
                        ]
                    )
                    matches = pa.ListArray.from_arrays(
                        np.append(0, counts[matched_rows].cumsum()), sets_by_basket
                    )
                    passthrough_cols = (
                        name for name in batch.column_names if name != "items"
                    )
                    passthrough = {
                        name: batch[name].take(64 * start + matched_rows)
                        for name in passthrough_cols
                    }
                    yield pa.record_batch({**passthrough, "matches": matches})

        schema = StructType(
            [field for field in baskets.schema if field.name != "items"]
        )
        return baskets.mapInArrow(
            match_batches,
            schema.add("matches", ArrayType(self.sets.frame.select(*columns).schema)),
        )


def store_with_set_ids(rows: DataFrame, column: str) -> Materialized:
    """Materialize rows with an increasing ``set_id``.

    Records the maximum set size (``longest``), total item count (``members``) and number of empty sets (``empty``).
    """
    size_expr = f"size({column})"
    with_ids = rows.selectExpr("*", "monotonically_increasing_id() AS set_id")
    return store(
        with_ids,
        longest=f"max({size_expr})",
        members=f"sum({size_expr})",
        empty=f"count_if({size_expr} = 0)",
    )


def tag_baskets(
    baskets: DataFrame, basket_id: str, entries: DataFrame, entry_id: str
) -> DataFrame:
    """Return (``basket_id``, match_count, best_match, covered_items) for baskets containing any entry's ``itemset``.

    ``best_match`` is the id of the longest matched itemset, with ties broken by the smallest id. ``covered_items``
    is the number of distinct basket items that belong to at least one match.
    """
    distinct_itemsets = entries.groupBy("itemset").agg(
        expr("count(*) AS entries"), F.min(entry_id).alias("first_entry")
    )
    matcher = ItemsetMatcher(
        distinct_itemsets, order=[size("itemset").desc(), "first_entry"]
    )
    baskets = baskets.select(basket_id, "items")
    if not matcher.bitmaps:
        return _aggregate_matches(matcher.match(baskets), basket_id)
    return matcher.match_lists(
        baskets, ["entries", "first_entry", "itemset"]
    ).selectExpr(
        basket_id,
        "aggregate(matches.entries, 0L, (total, entries) -> total + entries) AS match_count",
        "matches[0].first_entry AS best_match",
        "size(array_distinct(flatten(matches.itemset))) AS covered_items",
    )


def _aggregate_matches(matches: DataFrame, basket_id: str) -> DataFrame:
    """Aggregate match rows into basket tags. Shuffles one row per covered item, regardless of the number of matches."""
    exploded = matches.selectExpr("*", "posexplode_outer(itemset) AS (place, member)")
    item_aggs = (
        "sum(if(place > 0, 0, entries)) AS found",
        "min_by(first_entry, set_id) AS entry",
        "min(set_id) AS best",
    )
    tag_aggs = (
        "sum(found) AS match_count",
        "min_by(entry, best) AS best_match",
        "int(count(member)) AS covered_items",
    )
    return (
        exploded.groupBy(basket_id, "member")
        .agg(*map(expr, item_aggs))
        .groupBy(basket_id)
        .agg(*map(expr, tag_aggs))
    )
