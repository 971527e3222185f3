"""The ``vertical`` miner, which computes itemset support by intersecting basket bitmaps.

While the candidates are small enough to broadcast, bitmaps stay local to the input partitions (see ``packed``).
Beyond that, candidates and bitmaps are both DataFrames and are joined at each level. Each bitmap is then stored as
one row per 64-bit word, so a very frequent item is distributed across many tasks, and a rare item needs at most one
row per basket that contains it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.baskets import Baskets
from basketry.operators.candidates import generate_pruned_candidates
from basketry.operators.encoding import (
    build_codebook,
    encode_itemsets,
    find_frequent_codes,
    merge_duplicate_baskets,
)
from basketry.operators.joins import fanout_join, with_row_id
from basketry.operators.packed import mine_packed
from basketry.operators.pairs import pairs_to_itemsets, pairs_of
from basketry.sources.scratch import Materialized, store, workspace

# A candidate's two parent itemsets: one drops its last item, the other its second-to-last item.
PARENTS = (
    "array_remove(itemset, element_at(itemset, -1)) AS left_parent",
    "array_remove(itemset, element_at(itemset, -2)) AS right_parent",
)
_WORD = ["block", "weight", "min_count"]


def mine_vertically(
    baskets: Baskets, shortlist: Materialized, max_length: float
) -> DataFrame:
    """Mine frequent itemsets by bitmap intersection.

    With many items most pairs never co-occur, so pairs are then counted directly from the baskets.
    """
    packed_result = mine_packed(baskets, shortlist, max_length)
    if packed_result.complete:
        return packed_result.itemsets
    codebook = build_codebook(baskets, shortlist)
    weighted_baskets = merge_duplicate_baskets(codebook.encode(baskets))
    if packed_result.length:
        seed_itemsets = encode_itemsets(
            codebook, packed_result.itemsets, baskets.by
        ).where("size(itemset) > 1")
    else:
        seed_itemsets = pairs_to_itemsets(pairs_of(weighted_baskets))
    itemsets = _extend_itemsets_by_joins(
        weighted_baskets, seed_itemsets, max(int(packed_result.length), 2), max_length
    )
    return codebook.decode(find_frequent_codes(weighted_baskets).union(itemsets))


def _extend_itemsets_by_joins(
    baskets: Materialized, seed_itemsets: DataFrame, length: int, max_length: float
) -> DataFrame:
    """Return ``seed_itemsets`` and all longer frequent itemsets, up to ``max_length``.

    ``seed_itemsets`` must contain every frequent itemset of two to ``length`` codes.
    """
    levels = [store(seed_itemsets.selectExpr("*", *PARENTS))]
    with workspace(seed_itemsets.sparkSession) as scratch:
        words = scratch.store(
            _intersect_parents(
                levels[0].where("size(itemset) = 2"), _build_item_bitmaps(baskets)
            )
        )
        for seed_length in range(3, length + 1):
            words = scratch.store(
                _intersect_parents(
                    levels[0].where(f"size(itemset) = {seed_length}"), words.frame
                )
            )
        # An itemset of k + 1 codes needs k + 1 frequent subsets of k codes.
        while levels[-1].rows > length and length < max_length:
            candidates = store(
                generate_pruned_candidates(levels[-1]).selectExpr("itemset", *PARENTS)
            )
            words = scratch.store(
                _intersect_parents(candidates, words.spread(words.rows))
            )
            levels.append(store(_count_frequent_itemsets(words.spread(words.rows))))
            length += 1
    return reduce(
        DataFrame.union,
        (level.frame.select("itemset", "support_count") for level in levels),
    )


def _build_item_bitmaps(baskets: Materialized) -> DataFrame:
    """Build a basket bitmap for each item.

    All baskets in a bitmap word must have the same weight, so they are sorted by weight to get adjacent ids.
    """
    return (
        with_row_id(
            baskets.frame.where("size(codes) > 2").sortWithinPartitions(
                "weight", "codes"
            ),
            "id",
        )
        .selectExpr(
            "id",
            "shiftright(id, 6) AS block",
            "weight",
            "min_count",
            "explode(codes) AS code",
        )
        .groupBy(*_WORD, "code")
        .agg(expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
        .selectExpr("array(code) AS itemset", *_WORD, "bits")
    )


def _intersect_parents(candidates: Materialized, words: DataFrame) -> DataFrame:
    left = words.selectExpr(*_WORD, "itemset AS left_parent", "bits AS left_bits")
    right = words.selectExpr(*_WORD, "itemset AS right_parent", "bits AS right_bits")
    return (
        fanout_join(left, candidates, ["left_parent"])
        .join(right.hint("merge"), [*_WORD, "right_parent"])
        .selectExpr("itemset", *_WORD, "left_bits & right_bits AS bits")
        .where("bits != 0")
    )


def _count_frequent_itemsets(words: DataFrame) -> DataFrame:
    return (
        words.groupBy("itemset", "min_count")
        .agg(expr("sum(bit_count(bits) * weight) AS support_count"))
        .where("support_count >= min_count")
        .drop("min_count")
    )
