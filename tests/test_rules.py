"""Tests for generating association rules from mined and user-supplied itemsets, and pruning the results."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from basketry import Baskets, Threshold, association_rules, mine, mine_rules
from basketry.functions.rendering import ITEMSET_FORMAT
from basketry.operators.candidates import extend_itemsets
from basketry.operators.condense import find_closed_itemsets, find_non_redundant_rules
from basketry.operators.significance import (
    filter_significant_rules,
    log_hypergeometric_tail_bound,
)
from basketry.operators.supplied import audit_supplied_itemsets, derive_supplied_rules
from basketry.sources.scratch import store
from tests import brute
from tests.compare import assert_rows, collect_rows, get_shuffle_row_counts

SUPPLIED_SCHEMA = f"entry_id bigint, {ITEMSET_FORMAT.schema}"


def test_association_rules_match_brute_force(frame, any_size):
    baskets = brute.random_baskets(5)
    rules_df = association_rules(
        frame(brute.itemsets(baskets, 0.05), ITEMSET_FORMAT.schema), 0.4
    )
    assert_rows(rules_df, brute.rules(baskets, 0.05, 0.4))


def test_itemsets_are_normalized_and_conflicts_are_quarantined(
    spark, frame, caplog, tmp_path
):
    rows = [
        (["b ", None, "a", "a"], 4, 0.4),
        (["a", "b"], 4, 0.4),
        (["a", "b"], 9, math.nan),
        (["a", ""], 5, 0.5),
        (["b"], 8, 0.8),
        (["c", "a"], 2, 0.2),
        (["c"], 2, 0.2),
        ([" c"], 3, 0.2),
        (None, 1, 0.1),
    ]
    itemsets_df = frame(rows, ITEMSET_FORMAT.schema)
    expected = [
        (("a",), ("b",), 0.8, 4, 0.4),
        (("a",), ("c",), 0.4, 2, 0.2),
        (("b",), ("a",), 0.5, 4, 0.4),
    ]
    assert (
        collect_rows(
            association_rules(
                itemsets_df, 0.1, ordered=True, rejects=f"{tmp_path}/rejects"
            )
        )
        == expected
    )
    assert "1 itemsets are stated with differing figures" in caplog.text
    assert_rows(spark.read.parquet(f"{tmp_path}/rejects"), [(["c"], 2)])
    numeric_df = frame(
        [([10, 9], 1, 0.5), ([9], 1, 0.5)],
        "itemset array<int>, support_count int, support float",
    )
    assert_rows(association_rules(numeric_df, 1), [([9], [10], 1.0, 1, 0.5)])


def test_itemsets_are_shuffled_per_item_not_per_split(frame, large, executed):
    itemsets = [
        list(items)
        for length in range(1, 8)
        for items in combinations("abcdefg", length)
    ]
    rules_df = association_rules(
        frame([(items, 1, 0.5) for items in itemsets], ITEMSET_FORMAT.schema), 1
    )
    assert len(set(collect_rows(rules_df))) == 3**7 - 2**8 + 1
    assert (
        len(itemsets)
        <= max(get_shuffle_row_counts(executed))
        <= sum(map(len, itemsets))
    )


def test_itemsets_are_not_repartitioned_when_parallelism_is_sufficient(
    spark, executed, monkeypatch
):
    monkeypatch.setattr("basketry.sources.scratch.ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (list(items), 1, 0.5)
        for length in range(1, 7)
        for items in combinations("abcdef", length)
    ]
    rules_df = association_rules(
        session.createDataFrame(rows, ITEMSET_FORMAT.schema), 1
    )
    assert len(set(collect_rows(rules_df))) == 3**6 - 2**7 + 1
    assert get_shuffle_row_counts(executed) == [len(rows)]


def test_skewed_prefix_item_is_spread_across_partitions(spark, large, monkeypatch):
    monkeypatch.setattr("basketry.operators.rules.ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    other_items = [f"item{index}" for index in range(300)]
    rows = [
        (["bag"], 2, 0.5),
        (["item7"], 1, 0.25),
        *((["bag", item], 1, 0.25) for item in other_items),
    ]
    rules_df = association_rules(
        session.createDataFrame(rows, ITEMSET_FORMAT.schema), 0.5
    )
    assert_rows(
        rules_df,
        [
            (["item7"], ["bag"], 1.0, 1, 0.25),
            *((["bag"], [item], 0.5, 1, 0.25) for item in other_items),
        ],
    )
    assert (
        rules_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .where("count > 200")
        .isEmpty()
    )


def test_invalid_rows_and_null_group_keys_produce_no_rules(frame, any_size):
    rows = [
        *((store_id, ["b", None, "a", "a"], 2, 0.2) for store_id in (1, 1, 2, 3, None)),
        *(
            (store_id, ["a"], 4, support)
            for store_id, support in [(1, 0.4), (2, 0.8), (3, 0.0), (None, 0.4)]
        ),
        (1, ["b"], None, 0.4),
        (2, ["b"], 4, None),
        (1, [], 4, 0.4),
        (1, None, 4, 0.4),
    ]
    itemsets_df = frame(rows, f"store_id int, {ITEMSET_FORMAT.schema}")
    expected = [(1, ["a"], ["b"], 0.5, 2, 0.2), (2, ["a"], ["b"], 0.25, 2, 0.2)]
    assert_rows(association_rules(itemsets_df, 0, by=["store_id"]), expected)
    assert_rows(association_rules(itemsets_df.limit(0), 0, by=["store_id"]), [])


def test_confidence_pruning_preserves_all_valid_rules(basket_frame, large):
    baskets = [list("abcdefgh")] * 3 + [list("abcdef"), list("abcd"), list("ab"), ["h"]]
    assert_rows(mine_rules(basket_frame(baskets), 3, 0.7), brute.rules(baskets, 3, 0.7))


def test_redundancy_check_compares_only_single_item_antecedents_for_identical_baskets(
    basket_frame, executed
):
    mining_result = mine(Baskets(basket_frame([list("abcdefghij")] * 4)), Threshold(1))
    assert (
        find_non_redundant_rules(mining_result, 0.7).count()
        == max(df.count() for df in executed)
        == 10 * (2**9 - 1)
    )


def test_confidence_is_computed_from_supports_not_counts(basket_frame):
    rules_df = mine_rules(basket_frame([["a", "b"]] * 4 + [["a"], ["c"]]), 0.5, 0.8)
    assert_rows(rules_df, [(["b"], ["a"], 1.0, 4, 4 / 6)])


def test_invalid_confidence_is_rejected_before_reading_input(spark):
    with pytest.raises(ValueError, match="minimum confidence"):
        mine_rules(
            spark.range(1).selectExpr("array(raise_error('read')::string) AS items"),
            0.5,
            1.5,
        )


def test_handles_unsorted_incomplete_and_duplicate_supplied_itemsets(frame):
    itemsets_df = frame(
        [
            (1, ["b ", "a", None, "a"], 5, 0.5),
            (2, ["a"], 9, 0.9),
            (3, [" a"], 4, 0.4),
            (4, ["a"], None, 0.7),
            (5, ["a"], 1, math.nan),
            (6, ["c"], 0, 0.0),
            (7, ["c", "a"], 1, 0.1),
            (8, None, 1, 0.1),
            (9, ["a", "b"], 2, -math.inf),
        ],
        SUPPLIED_SCHEMA,
    )
    assert_rows(
        derive_supplied_rules(itemsets_df, 0.8), [(1, ["a"], ["b"], 1.25, 5, 0.5)]
    )
    assert_rows(
        audit_supplied_itemsets(itemsets_df),
        [(1, ["a", "b"], 2, 1, 0, 1), (7, ["a", "c"], 2, 0, 1, 0)],
    )
    assert_rows(derive_supplied_rules(itemsets_df.limit(0), 0), [])


def test_long_supplied_itemset_does_not_enumerate_all_splits(frame):
    items = [f"i{index:02}" for index in range(50)]
    itemsets_df = frame(
        [(1, items, 1, 0.1), (2, items[:1], 1, 0.1), (3, items[1:], 2, 0.2)],
        SUPPLIED_SCHEMA,
    )
    assert_rows(
        derive_supplied_rules(itemsets_df, 0.6),
        [(1, items[:1], items[1:], 1.0, 1, 0.1)],
    )
    audit_df = audit_supplied_itemsets(itemsets_df).select(
        "entry_id", "split_count", "missing_count"
    )
    assert_rows(audit_df, [(1, 2**50 - 2, 2**50 - 4), (3, 2**49 - 2, 2**49 - 2)])


def test_candidate_generation_handles_skewed_prefix(frame, any_size):
    itemsets = {("a", item) for item in "bcdefghijklmnopqrst"} | {
        ("b", "c"),
        ("b", "d"),
        tuple("abc"),
        tuple("abd"),
    }
    candidates = {
        (*left, right[-1])
        for left in itemsets
        for right in itemsets
        if left[:-1] == right[:-1] and left < right
    }
    expected = [
        (candidate, len(set(combinations(candidate, len(candidate) - 1)) - itemsets))
        for candidate in candidates
    ]
    assert_rows(
        extend_itemsets(store(frame(zip(itemsets), "itemset array<string>"))), expected
    )


def test_closed_itemsets_and_non_redundant_rules_match_brute_force(basket_frame):
    baskets = brute.random_baskets(6, 30, "abcdef")
    mining_result = mine(Baskets(basket_frame(baskets)), Threshold(3))
    frequent = brute.itemsets(baskets, 3)
    superset_counts = {
        itemset: [count for other, count, _ in frequent if set(itemset) < set(other)]
        for itemset, _, _ in frequent
    }
    assert_rows(
        find_closed_itemsets(mining_result),
        [
            (*row, not superset_counts[row[0]])
            for row in frequent
            if row[1] not in superset_counts[row[0]]
        ],
    )

    def compute_confidence(antecedent, consequent):
        return Fraction(
            brute.count(baskets, antecedent + consequent),
            brute.count(baskets, antecedent),
        )

    non_redundant_rules = [
        (lhs, rhs, *metrics)
        for lhs, rhs, *metrics in brute.rules(baskets, 3, 0.5)
        if all(
            compute_confidence(subset, rhs) < compute_confidence(lhs, rhs)
            for subset in brute.subsets(lhs, longest=len(lhs) - 1)
        )
    ]
    assert_rows(find_non_redundant_rules(mining_result, 0.5), non_redundant_rules)


def test_significant_rules_exclude_popular_but_independent_items(frame):
    baskets = (
        [["bag", "gin", "tonic"]] * 32
        + [["gin", "tonic"]] * 8
        + [["bag", "tea"]] * 48
        + [["tea"]] * 12
    )
    rows = [
        *((1, [*items, "always"]) for items in baskets),
        (2, ["gin", "tonic"]),
        (2, ["tea"]),
    ]
    mining_result = mine(
        Baskets(frame(rows, "shop int, items array<string>"), by=["shop"]),
        Threshold(0.1),
    )
    expected = [
        (1, [lhs], [rhs], 1.0, 40, 0.4)
        for lhs, rhs in (("gin", "tonic"), ("tonic", "gin"))
    ]
    assert_rows(
        filter_significant_rules(mining_result, 0.7, risk=0.01)
        .where("size(consequent) = 1")
        .drop("log10_p"),
        expected,
    )


@pytest.mark.parametrize(
    ("count", "items", "support", "confidence"),
    [(5000, 2000, 2, 0), (100, 200, 0.02, 0.7)],
)
def test_only_injected_rules_are_significant_in_random_baskets(
    basket_frame, count, items, support, confidence
):
    rng = random.Random(count)
    baskets = [list(map(str, rng.sample(range(items), 6))) for _ in range(count)]
    for basket in baskets[:10]:
        basket += ["gin", "tonic"]
    mining_result = mine(
        Baskets(basket_frame(baskets).repartition(2)), Threshold(support)
    )
    significant_df = filter_significant_rules(mining_result, confidence, risk=0.01)
    assert_rows(
        significant_df.select("antecedent", "consequent"),
        [(["gin"], ["tonic"]), (["tonic"], ["gin"])],
    )


def test_tail_bound_is_conservative_and_tight_for_small_p_values(frame):
    margins = [
        (n, x, y)
        for n in (1, 2, 9, 40, 3000)
        for x in (1, 2, 8, 35)
        for y in (1, 3, 9, 30)
        if max(x, y) <= n
    ]
    cases = [
        (n, x, y, z)
        for n, x, y in margins
        for z in range(max(0, x + y - n), min(x, y) + 1)
    ]
    bounds_df = frame(cases, "n double, x double, y double, z double").select(
        log_hypergeometric_tail_bound(*map(col, "nxyz"))
    )
    for (n, x, y, z), (log_bound,) in zip(cases, bounds_df.collect(), strict=True):
        exact_p = sum(
            math.comb(y, overlap) * math.comb(n - y, x - overlap)
            for overlap in range(z, x + 1)
        ) / math.comb(n, x)
        assert (
            exact_p <= math.exp(log_bound) <= (1.3 * exact_p if exact_p < 0.001 else 1)
        )
