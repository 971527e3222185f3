"""The ``horizontal`` and ``shrinking`` miners, which count support by scanning baskets.

Frequent itemsets that differ only in their last code form a *family* (a prefix equivalence class): a ``prefix`` and
its frequent ``extensions``. Every longer frequent itemset is a family's prefix plus some of its extensions, so for
each prefix that a basket contains, a scan only has to record which extensions it also contains.

A narrow family has at most 2^NARROW such patterns regardless of the number of baskets, and they give the counts of
all its longer itemsets in one pass. A wide family is expanded by one level, which splits it into narrower families.
Codes increase with frequency, so the most frequent items have the fewest extensions, and most inputs need two scans
of the encoded baskets regardless of itemset length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr

from basketry.functions.subsets import select_by_mask
from basketry.operators.baskets import Baskets
from basketry.operators.containment import AnchoredSets
from basketry.operators.encoding import (
    Codebook,
    InlineCodebook,
    build_codebook,
    encode_itemsets,
    find_frequent_codes,
    merge_duplicate_baskets,
)
from basketry.operators.joins import lookup_join, get_shuffle_partitions
from basketry.operators.lookup import map_items
from basketry.operators.packed import NO_LEVELS, LevelSearchResult
from basketry.operators.pairs import (
    pairs_to_itemsets,
    count_frequent_code_pairs,
    pairs_of,
)
from basketry.sources.scratch import Materialized, store

NARROW = 16

_FAMILY = ["depth", "set_id"]
_FEW_PATTERNS = 20_000
_BITS_PER_STEP = 4


def mine_horizontally(
    baskets: Baskets,
    shortlist: Materialized,
    max_length: float,
    known: LevelSearchResult = NO_LEVELS,
) -> DataFrame:
    """Mine frequent itemsets by rescanning the same encoded baskets. ``known`` levels are not recounted."""
    codebook = build_codebook(baskets, shortlist)
    if _is_one_family(codebook) and not known.length:
        return _mine_as_one_family(baskets, codebook)
    deduped = merge_duplicate_baskets(codebook.encode(baskets))
    frequent = find_frequent_codes(deduped)
    if max_length <= 2:
        return codebook.decode(frequent.union(pairs_to_itemsets(pairs_of(deduped))))
    if known.length:
        known_counts = encode_itemsets(codebook, known.itemsets, baskets.by)
        frequent = known_counts.where(f"size(itemset) < {known.length}")
        last_level = known_counts.where(f"size(itemset) = {known.length}").selectExpr(
            "*", "element_at(itemset, -1) AS second"
        )
        levels = [
            _build_families(last_level, prefix=f"slice(itemset, 1, {known.length - 1})")
        ]
    else:
        levels = [_build_pair_families(deduped)]
    while _needs_expansion(levels[-1], max_length):
        levels.append(_expand_wide_families(deduped, levels[-1]))
    families = Materialized(
        reduce(DataFrame.union, (level.frame for level in levels)),
        rows=sum(level.rows for level in levels),
        size=sum(level.size for level in levels),
        measures={
            name: max(level.measures[name] for level in levels)
            for name in levels[0].measures
        },
    )
    frequent = frequent.union(_explode_families(families))
    return codebook.decode(
        frequent.union(_mine_narrow_families(deduped, families))
        if families.measures["widest"] > 1
        else frequent
    )


def mine_shrinking(
    baskets: Baskets, shortlist: Materialized, max_length: float
) -> DataFrame:
    """Mine the same itemsets as ``mine_horizontally``, pruning inactive codes from the baskets between scans."""
    codebook = build_codebook(baskets, shortlist)
    if _is_one_family(codebook):
        return _mine_as_one_family(baskets, codebook)
    deduped = merge_duplicate_baskets(codebook.encode(baskets))
    num_codes = codebook.item_count
    families = _build_pair_families(deduped)
    itemset_dfs = [find_frequent_codes(deduped), _explode_families(families)]
    while families.measures["widest"] > 1:
        active_codes = _get_active_codes(families)
        if active_codes.rows < num_codes:
            pruned = map_items(
                deduped.spread(deduped.rows),
                active_codes,
                "codes",
                families.measures["depth"] + 2,
            )
            deduped = merge_duplicate_baskets(pruned)
            num_codes = active_codes.rows
        itemset_dfs.append(_mine_narrow_families(deduped, families))
        if not _needs_expansion(families, max_length):
            break
        families = _expand_wide_families(deduped, families)
        itemset_dfs.append(_explode_families(families))
    return codebook.decode(reduce(DataFrame.union, itemset_dfs))


def _needs_expansion(families: Materialized, max_length: float) -> bool:
    return (
        families.measures["widest"] > NARROW
        and families.measures["depth"] + 1 < max_length
    )


def _build_pair_families(baskets: Materialized) -> Materialized:
    return _build_families(pairs_of(baskets), prefix="array(first)")


def _expand_wide_families(
    baskets: Materialized, families: Materialized
) -> Materialized:
    """Expand the wide families by one level and return their child families."""
    wide = families.where(f"size(extensions) > {NARROW}")
    projected = _meet(baskets, wide).selectExpr(
        "set_id", "min_count", "weight", "array_intersect(codes, extensions) AS codes"
    )
    pairs = count_frequent_code_pairs(
        projected,
        min(families.measures["widest"], baskets.measures["longest"]),
        ["set_id"],
    )
    return _build_families(
        lookup_join(pairs, wide, ["set_id"]), prefix="concat(prefix, array(first))"
    )


def _mine_narrow_families(baskets: Materialized, families: Materialized) -> DataFrame:
    """Return all frequent itemsets that add two or more extensions to the prefix of a narrow family."""
    narrow = families.where(f"size(extensions) BETWEEN 2 AND {NARROW}")
    width = min(families.measures["widest"], NARROW)
    mask_expr = " + ".join(
        f"if(array_contains(codes, get(extensions, {bit})), {1 << bit}, 0)"
        for bit in range(width)
    )
    keys = [*_FAMILY, "min_count"]
    patterns = (
        _meet(baskets, narrow)
        .groupBy(*keys, expr(f"{mask_expr} AS held"))
        .agg(expr("sum(weight) AS weight"))
    )
    is_large = families.measures["patterns"] > _FEW_PATTERNS
    patterns = (
        patterns.repartition(get_shuffle_partitions(patterns), *_FAMILY)
        if is_large
        else patterns.coalesce(1)
    )
    frequent = _find_frequent_subsets(patterns, keys, width).where(
        "bit_count(held) > 1"
    )
    return lookup_join(frequent, narrow, _FAMILY).select(
        concat("prefix", select_by_mask("extensions", "held")).alias("itemset"),
        expr("weight AS support_count"),
    )


def _is_one_family(codebook: Codebook) -> bool:
    return isinstance(codebook, InlineCodebook) and codebook.item_count <= NARROW


def _mine_as_one_family(baskets: Baskets, codebook: Codebook) -> DataFrame:
    """Mine in a single scan, without materializing or pruning baskets, when all codes fit in one narrow family."""
    mask_expr = expr(
        "aggregate(codes, 0, (held, code) -> held + shiftleft(1, int(code))) AS held"
    )
    patterns = (
        codebook.encode(baskets)
        .groupBy("min_count", mask_expr)
        .agg(expr("sum(weight) AS weight"))
    )
    frequent = _find_frequent_subsets(
        patterns.coalesce(1), ["min_count"], codebook.item_count
    ).where("held > 0")
    itemset = select_by_mask(f"sequence(0L, {NARROW}L)", "held").alias("itemset")
    return codebook.decode(frequent.select(itemset, expr("weight AS support_count")))


def _find_frequent_subsets(
    patterns: DataFrame, keys: list[str], width: int
) -> DataFrame:
    """Return the frequent subsets of the ``held`` bitmasks, each with the total weight of the patterns containing it.

    Weights are propagated to subsets a few bits at a time. After each step, duplicate patterns are merged and those
    whose processed bits are infrequent are pruned, so the cost scales with the output rather than the longest basket.
    """
    for shift in range(0, width, _BITS_PER_STEP):
        if shift:
            window = Window.partitionBy(*keys, expr(f"held % {1 << shift}"))
            patterns = patterns.withColumn("reach", F.sum("weight").over(window)).where(
                "reach >= min_count"
            )
        bits = f"(shiftright(held, {shift}) % {1 << _BITS_PER_STEP})"
        patterns = (
            patterns.selectExpr("*", f"explode(sequence(0, {bits})) AS dropped")
            .where(f"dropped & {bits} = dropped")
            .groupBy(*keys, expr(f"held - shiftleft(dropped, {shift}) AS held"))
            .agg(expr("sum(weight) AS weight"))
        )
    return patterns.where("weight >= min_count")


def _meet(baskets: Materialized, families: Materialized) -> DataFrame:
    """Join baskets to the families whose prefix they contain, skipping those too short for two extensions."""
    eligible_baskets = baskets.where("size(codes) > 2").spread(
        baskets.measures["pairs"]
    )
    return AnchoredSets(families, "prefix", families.measures["depth"]).match(
        eligible_baskets, "codes"
    )


def _build_families(pairs: DataFrame, prefix: str) -> Materialized:
    """Group pairs by ``prefix`` and materialize one row per family.

    Rows stay small: a frequent code has few codes that are more frequent, and a rare code occurs in few baskets.
    """
    families = (
        pairs.groupBy(expr(f"{prefix} AS prefix"))
        .agg(expr("sort_array(collect_list(struct(second, support_count))) AS members"))
        .selectExpr(
            "prefix",
            "members.second AS extensions",
            "members.support_count AS counts",
            "prefix[0] AS anchor",
            "size(prefix) AS depth",
            "monotonically_increasing_id() AS set_id",
        )
    )
    pattern_count_expr = (
        f"sum(if(size(extensions) > {NARROW}, 0, pow(2, size(extensions))))"
    )
    return store(
        families,
        widest="max(size(extensions))",
        depth="max(depth)",
        patterns=pattern_count_expr,
    )


def _explode_families(families: Materialized) -> DataFrame:
    exploded = families.frame.selectExpr(
        "prefix", "inline(arrays_zip(extensions, counts)) AS (code, support_count)"
    )
    return exploded.selectExpr(
        "concat(prefix, array(code)) AS itemset", "support_count"
    )


def _get_active_codes(families: Materialized) -> Materialized:
    """Return an identity mapping (item, value) of the codes in families that can still be extended."""
    extendable = families.where("size(extensions) > 1").spread(
        families.rows * families.measures["widest"]
    )
    codes = extendable.selectExpr(
        "explode(concat(prefix, extensions)) AS item"
    ).distinct()
    return store(codes.selectExpr("item", "item AS value"))
