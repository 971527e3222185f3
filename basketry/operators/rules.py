"""Generate association rules by splitting itemsets into antecedents and consequents and computing their confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, expr, lit, pmod

from basketry.functions.subsets import select_by_mask, proper_subset_masks
from basketry.functions.thresholds import validate_min_confidence
from basketry.operators.containment import AnchoredSets, store_with_set_ids
from basketry.operators.joins import lookup_join, get_shuffle_partitions
from basketry.sources.scratch import ROWS_PER_TASK, Materialized, store

RULE_COLUMNS = ("antecedent", "consequent", "confidence", "support_count", "support")
ENUMERATED_LENGTH = 16
WORTH_PRUNING_SPLITS = 2_000_000


def store_itemsets(itemsets: DataFrame, **measures: str) -> Materialized:
    """Materialize ``itemset`` rows, recording the maximum length (``longest``) and the number of ``splits`` to enumerate."""
    split_count_sql = (
        f"sum(if(size(itemset) > {ENUMERATED_LENGTH}, 0, pow(2, size(itemset))))"
    )
    return store(
        itemsets, longest="max(size(itemset))", splits=split_count_sql, **measures
    )


def derive_rules(
    entries: Materialized,
    known_itemsets: Materialized,
    min_confidence: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``find_known_splits`` that meet ``min_confidence``, adding consequent and confidence.

    Confidence is the ratio of the supports, not of the counts. The two can differ in the last floating-point bit,
    which matters for a rule exactly at the threshold: (4/6)/(5/6) is below 0.8.
    """
    return _with_consequent(
        _filter_by_confidence(
            find_known_splits(entries, known_itemsets.where("support > 0"), by),
            min_confidence,
        )
    )


def derive_mined_rules(
    itemsets: Materialized,
    known_itemsets: Materialized,
    min_confidence: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``derive_rules``, for a complete set of mined frequent itemsets, with antecedents from ``known_itemsets``.

    True support is anti-monotone, so an item can be in a consequent that meets the threshold only if it also does so
    as a single-item consequent. When there are enough splits to justify pruning, only subsets of such items are tried.
    """
    if min_confidence == 0 or itemsets.measures["splits"] <= max(
        WORTH_PRUNING_SPLITS, 16 * itemsets.rows
    ):
        return derive_rules(itemsets, known_itemsets, min_confidence, by)
    item_rules = derive_item_rules(itemsets, min_confidence, by).where(
        f"size(antecedent) < {ENUMERATED_LENGTH}"
    )
    full_itemset = expr("sort_array(array_append(antecedent, item)) AS itemset")
    consequent_items = item_rules.groupBy(
        *by, full_itemset, "support_count", "support"
    ).agg(expr("collect_list(item) AS movable"))
    consequent_items = store(consequent_items, splits="sum(pow(2, size(movable)))")
    candidate_splits = (
        consequent_items.spread(consequent_items.measures["splits"])
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(movable)) - 1)) AS _mask"
        )
        .withColumn(
            "antecedent", array_except("itemset", select_by_mask("movable", "_mask"))
        )
        .drop("movable", "_mask")
    )
    return _with_consequent(
        _filter_by_confidence(
            _join_antecedents(candidate_splits, itemsets, known_itemsets, by),
            min_confidence,
        )
    )


def derive_item_rules(
    itemsets: Materialized, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, antecedent, item, confidence, support_count and support for rules with a single-item consequent."""
    splits = (
        itemsets.where("size(itemset) > 1")
        .spread(itemsets.rows)
        .selectExpr("*", "explode(itemset) AS item")
        .selectExpr("*", "array_remove(itemset, item) AS antecedent")
    )
    rules = _filter_by_confidence(
        lookup_join(splits, _as_antecedents(itemsets, by), [*by, "antecedent"]),
        min_confidence,
    )
    return rules.selectExpr(
        *by, "antecedent", "item", "confidence", "support_count", "support"
    )


def find_known_splits(
    entries: Materialized, known_itemsets: Materialized, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each entry with each of its non-empty proper subsets found in ``known_itemsets``.

    The subset is added as antecedent, with antecedent_count and antecedent_support. Subsets of short itemsets are
    enumerated and looked up. Long itemsets have too many subsets for that, so they use a containment join, as baskets do.
    """
    short_entries = entries.where(f"size(itemset) <= {ENUMERATED_LENGTH}")
    if known_itemsets.broadcastable:
        candidate_splits = explode_subsets(
            short_entries.spread(entries.measures["splits"]), "itemset", "antecedent"
        )
        return _join_antecedents(candidate_splits, entries, known_itemsets, by)
    antecedents = _as_antecedents(known_itemsets, by)
    return _add_long_entry_splits(
        _join_splits_by_first_item(short_entries, antecedents, by),
        entries,
        antecedents,
        by,
    )


def _join_antecedents(
    candidate_splits: DataFrame,
    entries: Materialized,
    known_itemsets: Materialized,
    by: Sequence[str],
) -> DataFrame:
    """Join known antecedents to the ``candidate_splits`` of short entries and to all splits of long entries."""
    antecedents = _as_antecedents(known_itemsets, by)
    return _add_long_entry_splits(
        lookup_join(candidate_splits, antecedents, [*by, "antecedent"]),
        entries,
        antecedents,
        by,
    )


def _add_long_entry_splits(
    splits: DataFrame,
    entries: Materialized,
    antecedents: Materialized,
    by: Sequence[str],
) -> DataFrame:
    if entries.measures["longest"] <= ENUMERATED_LENGTH:
        return splits
    long_entries = entries.frame.where(f"size(itemset) > {ENUMERATED_LENGTH}")
    antecedent_sets = store_with_set_ids(
        antecedents.frame.where("size(antecedent) > 0"), "antecedent"
    )
    long_splits = (
        AnchoredSets.of(antecedent_sets, "antecedent")
        .match(long_entries, "itemset", by)
        .where("size(antecedent) < size(itemset)")
    )
    return splits.unionByName(long_splits.drop("set_id"))


def _join_splits_by_first_item(
    short_entries: Materialized, antecedents: Materialized, by: Sequence[str]
) -> DataFrame:
    """Join the splits of short entries to an antecedent table that is too large to broadcast.

    Antecedents are partitioned by their first item. Each entry is replicated to the partition of each of its items,
    where only the subsets starting with that item are enumerated. An entry of k items therefore shuffles k rows
    instead of 2^k - 2. Skewed partitions (over twice the target row count) are joined on the full antecedent instead.
    """
    join_keys = ["_task", *by, "antecedent"]
    split_count = short_entries.measures["splits"]
    num_partitions = max(
        get_shuffle_partitions(short_entries.frame),
        (split_count + antecedents.rows) // ROWS_PER_TASK,
    )

    def with_partition_id(rows: DataFrame, first_item_sql: str) -> DataFrame:
        return rows.withColumn(
            "_task", pmod(F.hash(*by, expr(first_item_sql)), lit(num_partitions))
        )

    def replicate_per_item(entries: DataFrame) -> DataFrame:
        exploded = entries.where("size(itemset) > 1").selectExpr(
            "*", "posexplode(itemset) AS (_place, _lead)"
        )
        return with_partition_id(exploded, "_lead").drop("_lead")

    def enumerate_splits(replicated: DataFrame) -> DataFrame:
        return explode_subsets(
            replicated, "itemset", "antecedent", start="_place"
        ).drop("_place")

    replicated = replicate_per_item(short_entries.frame)
    lookup = with_partition_id(antecedents.frame, "get(antecedent, 0)")
    skewed_partitions = _find_skewed_partitions(replicated, lookup)
    is_skewed = col("_task").isin(skewed_partitions)

    # The join preserves partitioning by ID, whereas hash-partitioned inputs would be reshuffled on all join keys.
    partitioned_entries, partitioned_lookup = (
        df.where(~is_skewed).repartitionById(num_partitions, "_task")
        for df in (replicated, lookup)
    )
    # Non-skewed partitions cannot contain hot keys, so skip key sampling.
    matched = lookup_join(
        enumerate_splits(partitioned_entries),
        antecedents.bounding(partitioned_lookup),
        join_keys,
        keys_from=lookup.limit(0),
    )
    if skewed_partitions:
        skewed_splits = enumerate_splits(
            replicate_per_item(short_entries.spread(split_count)).where(is_skewed)
        )
        matched = matched.unionByName(
            lookup_join(
                skewed_splits, antecedents.bounding(lookup.where(is_skewed)), join_keys
            )
        )
    return matched.drop("_task")


def _find_skewed_partitions(
    replicated_entries: DataFrame, antecedents: DataFrame
) -> list[int]:
    """Return the IDs of partitions whose splits and antecedents together would exceed twice ``ROWS_PER_TASK``."""
    split_counts = replicated_entries.selectExpr(
        "_task", "shiftleft(1L, size(itemset) - _place - 1) AS _rows"
    )
    partition_sizes = (
        split_counts.union(antecedents.selectExpr("_task", "1L"))
        .groupBy("_task")
        .agg(expr("sum(_rows) AS _rows"))
    )
    return [
        partition_id
        for partition_id, _ in partition_sizes.where(
            f"_rows > {2 * ROWS_PER_TASK}"
        ).collect()
    ]


def explode_subsets(
    rows: DataFrame, input_col: str, output_col: str, start: str | None = None
) -> DataFrame:
    """Explode a short array into its non-empty proper subsets, optionally only those beginning at position ``start``."""
    masked = rows.withColumn("_mask", explode(proper_subset_masks(input_col, start)))
    return masked.withColumn(output_col, select_by_mask(input_col, "_mask")).drop(
        "_mask"
    )


def _as_antecedents(itemsets: Materialized, by: Sequence[str]) -> Materialized:
    return itemsets.select(
        *by,
        "itemset AS antecedent",
        "support_count AS antecedent_count",
        "support AS antecedent_support",
    )


def _filter_by_confidence(splits: DataFrame, min_confidence: float) -> DataFrame:
    scored = splits.selectExpr(
        "*", "try_divide(support, antecedent_support) AS confidence"
    )
    return scored.where(f"confidence >= {validate_min_confidence(min_confidence)!r}D")


def _with_consequent(splits: DataFrame) -> DataFrame:
    return splits.selectExpr("*", "array_except(itemset, antecedent) AS consequent")
