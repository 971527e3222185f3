"""Sequential pattern mining: find itemsets that the same customers buy in succession.

Patterns grow by one item at a time (GSP, Srikant and Agrawal). Candidates are generated by joins, each task counts
them on bitmaps of its own histories, and Spark sums the partial counts. Counting therefore does not shuffle the
histories, and very common items do not cause task skew.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketry.functions import timelines
from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets, collect_baskets
from basketry.operators.joins import fanout_join, lookup_join
from basketry.operators.mining import mine
from basketry.sources.scratch import Materialized, store

PORTION_BYTES = 16 << 20


def mine_frequent_sequences(
    rows: DataFrame, key: str, time_col: str, threshold: Threshold
) -> DataFrame:
    """Mine long-format rows (``key``, ``time_col``, item), returning pattern, support_count, support and confidence.

    A key's history holds its distinct items at each timestamp. A pattern is a list of two or more sorted itemsets of
    any size, and matches a history if they occur at strictly increasing timestamps. Confidence is the pattern's count
    divided by that of its prefix (the pattern without its last itemset). Rows with a null are ignored.

    Histories are filtered to frequent items first, so even a hot key's history is bounded by the number of timestamps.
    """
    rows = rows.select(
        col(key).alias("holder"), col(time_col).alias("moment"), "item"
    ).dropna()
    customer_baskets = Baskets(rows.select("holder", "item").distinct(), ["holder"])
    min_count = max(threshold.count(customer_baskets.count), 1)
    item_codes = store(
        customer_baskets.shortlist(threshold).frame.selectExpr(
            "item", "monotonically_increasing_id() AS code"
        )
    )
    patterns = _mine_frequent_patterns(_build_histories(rows, item_codes), min_count)

    sequences = patterns.frame.where("size(pattern) > 1")
    sequences = sequences.selectExpr(
        "*", "slice(pattern, 1, size(pattern) - 1) AS earlier"
    )
    with_prefix_counts = lookup_join(
        sequences,
        patterns.select("pattern AS earlier", "support_count AS earlier_count"),
        ["earlier"],
    )
    metrics = (
        f"support_count / {customer_baskets.count}L AS support",
        "support_count / earlier_count AS confidence",
    )
    return _decode_patterns(with_prefix_counts.drop("earlier"), item_codes).selectExpr(
        "pattern", "support_count", *metrics
    )


def _build_histories(rows: DataFrame, item_codes: Materialized) -> Materialized:
    """Build a time-ordered ``sequence`` of encoded itemsets for each key."""
    encoded = lookup_join(rows, item_codes, ["item"]).selectExpr(
        "holder", "moment", "code AS item"
    )
    ordered_itemsets = expr(
        "sort_array(collect_list(struct(moment, items))).items AS sequence"
    )
    histories = (
        collect_baskets(encoded, ["holder", "moment"])
        .groupBy("holder")
        .agg(ordered_itemsets)
        .drop("holder")
    )
    return store(histories, pairs="sum(pow(size(flatten(sequence)), 2))")


def _mine_frequent_patterns(histories: Materialized, min_count: int) -> Materialized:
    """Return pattern and support_count for patterns of one or more itemsets found in at least ``min_count`` histories."""
    partitioned_histories = histories.spread(histories.measures["pairs"])
    customer_baskets = Baskets(
        partitioned_histories.selectExpr("array_distinct(flatten(sequence)) AS items")
    )
    frequent_itemsets = mine(
        customer_baskets, Threshold.at_least(min_count), max_length=2
    ).itemsets.frame
    singletons = frequent_itemsets.where("size(itemset) = 1")
    pairs = frequent_itemsets.where("size(itemset) = 2")
    sequence_sql = "transform(itemset, code -> array(code))"
    pair_patterns = pairs.selectExpr(
        f"explode(array(array(itemset), {sequence_sql}, reverse({sequence_sql}))) AS pattern"
    )

    levels = [singletons.selectExpr("array(itemset) AS pattern", "support_count")]
    candidates = store(
        pair_patterns.union(singletons.selectExpr("array(itemset, itemset)"))
    )
    while candidates.rows:
        level = _filter_frequent_candidates(
            candidates, partitioned_histories, min_count
        )
        levels.append(level.frame)
        candidates = store(_generate_candidates(level))
    return store(reduce(DataFrame.union, levels))


def _filter_frequent_candidates(
    candidates: Materialized, histories: DataFrame, min_count: int
) -> Materialized:
    """Count all candidates and keep those that meet ``min_count``.

    Candidates are sent to every task, so they are split into chunks of bounded size, with one scan per chunk.
    """
    num_chunks = math.ceil(candidates.size / PORTION_BYTES)
    chunk_results = []
    for chunk_id in range(num_chunks):
        chunk = candidates.frame.where(
            f"pmod(xxhash64(pattern), {num_chunks}) = {chunk_id}"
        )
        patterns = (
            chunk.sortWithinPartitions("pattern").toArrow()["pattern"].combine_chunks()
        )
        partial_counts = histories.mapInArrow(
            partial(timelines.count, patterns), timelines.COUNT_SCHEMA
        )
        totals = partial_counts.groupBy("pattern").agg(
            expr("sum(support_count) AS support_count")
        )
        chunk_results.append(store(totals.where(f"support_count >= {min_count}")))
    return (
        chunk_results[0]
        if num_chunks == 1
        else store(reduce(DataFrame.union, (result.frame for result in chunk_results)))
    )


def _generate_candidates(level: Materialized) -> DataFrame:
    """Generate candidates one item longer than the patterns in ``level`` (the GSP join and prune steps).

    A candidate is kept if removing its first, last or second item each gives a pattern in ``level``.
    """
    first_item = "pattern[0][0]"
    last_item = "element_at(element_at(pattern, -1), -1)"
    heads = level.spread(level.rows).selectExpr(
        f"{_remove_code_sql('0', first_item)} AS overlap",
        f"array({first_item}) AS head",
        "size(pattern[0]) = 1 AS alone",
    )
    tails = level.frame.selectExpr(
        f"{_remove_code_sql('size(pattern) - 1', last_item)} AS overlap",
        "pattern AS tail",
    )
    merged_head_sql = "concat(array(concat(head, tail[0])), slice(tail, 2, size(tail)))"
    joined = fanout_join(heads, level.bounding(tails, factor=2), ["overlap"])
    joined = joined.selectExpr(
        f"if(alone, concat(array(head), tail), {merged_head_sql}) AS pattern"
    )
    subpatterns = joined.selectExpr(
        "pattern",
        f"{_remove_code_sql('int(size(pattern[0]) = 1)', 'flatten(pattern)[1]')} AS part",
    )
    return lookup_join(
        subpatterns, level.select("pattern AS part"), ["part"], "semi"
    ).select("pattern")


def _remove_code_sql(position: str, code: str) -> str:
    """Build SQL that removes ``code`` from the itemset at ``position`` in ``pattern``, dropping the itemset if empty."""
    removal_sql = f"transform(pattern, (codes, place) -> if(place = {position}, array_remove(codes, {code}), codes))"
    return f"filter({removal_sql}, codes -> size(codes) > 0)"


def _decode_patterns(patterns: DataFrame, item_codes: Materialized) -> DataFrame:
    """Replace the codes in each ``pattern`` with the original items, sorted within each itemset."""
    itemsets = patterns.selectExpr("*", "posexplode(pattern) AS (place, codes)")
    items = lookup_join(
        itemsets.selectExpr("*", "explode(codes) AS code"), item_codes, ["code"]
    )
    ordered_itemsets = expr(
        "sort_array(collect_list(struct(place, items))).items AS sets"
    )
    decoded = (
        collect_baskets(items, [*patterns.columns, "place"])
        .groupBy(*patterns.columns)
        .agg(ordered_itemsets)
    )
    return decoded.withColumn("pattern", col("sets")).drop("sets")
