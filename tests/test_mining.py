"""Tests for the three mining strategies against brute force, on the small- and large-input code paths."""

import pytest
from pyspark import TaskContext
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import GroupedData

from basketry import (
    Baskets,
    Threshold,
    frequent_itemsets,
    mine,
    mine_rules,
    parse_baskets,
)
from basketry.functions import lattice
from basketry.operators import horizontal, packed, vertical
from basketry.operators.mining import STRATEGIES
from basketry.sources.tables import read_table
from tests import brute
from tests.compare import assert_rows, collect_rows

parametrize_strategies = pytest.mark.parametrize("strategy", STRATEGIES)


@parametrize_strategies
def test_itemsets_from_array_baskets_match_brute_force(
    basket_frame, any_size, strategy
):
    baskets = brute.random_baskets(1)
    assert_rows(
        frequent_itemsets(basket_frame(baskets), 0.07, strategy.upper()),
        brute.itemsets(baskets, 0.07),
    )


@parametrize_strategies
def test_long_format_groups_are_mined_independently(frame, strategy):
    groups = {
        1: brute.random_baskets(2),
        2: brute.random_baskets(3, 12),
        3: [["a"]],
        None: [["a", "b"]] * 9,
    }
    rows = [
        (group, basket_id, item)
        for group, baskets in groups.items()
        for basket_id, items in enumerate(baskets)
        for item in (items or []) * 2
    ]
    input_df = frame(rows, "shop int, receipt int, item string")
    itemsets_df = frequent_itemsets(
        input_df, 0.1, strategy, key=["receipt"], by=["shop"], min_count=5
    )
    assert_rows(
        itemsets_df,
        [
            (group, *row)
            for group in (1, 2, 3)
            for row in brute.itemsets(groups[group], 0.1, floor=5)
        ],
    )


@pytest.mark.parametrize("strategy", ["horizontal", "vertical"])
def test_mines_many_numeric_items_with_absolute_support(frame, strategy):
    baskets = [
        [start, start + 1, -(2**40), start * 7 % 150] for start in range(150)
    ] * 2 + [[1000]]
    input_df = frame(
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        "receipt int, item bigint",
    )
    assert_rows(
        frequent_itemsets(input_df, 1.5, strategy, key=["receipt"]),
        brute.itemsets(baskets, 1.5),
    )


@parametrize_strategies
def test_multi_pass_mining_matches_brute_force(basket_frame, monkeypatch, strategy):
    monkeypatch.setattr(horizontal, "NARROW", 2)
    monkeypatch.setattr(packed, "_CANDIDATES_AHEAD", 0)
    baskets = brute.random_baskets(4)
    assert_rows(
        frequent_itemsets(basket_frame(baskets), 4, strategy),
        brute.itemsets(baskets, 4),
    )


@pytest.mark.parametrize("strategy", ["vertical", None])
@pytest.mark.parametrize(("limit", "by"), [(22, []), (42, ["shop"])])
def test_completed_levels_are_reused_when_candidate_limit_is_exceeded(
    basket_frame, monkeypatch, strategy, limit, by
):
    monkeypatch.setattr(lattice, "CANDIDATE_LIMIT", limit)
    for miner in (horizontal, vertical):
        monkeypatch.setattr(
            miner, "pairs_of", lambda _: pytest.fail("the pairs were counted again")
        )
    baskets = [list("abcdef")] * 3 + [["a", "x"], list("abc")]
    mining_result = mine(
        Baskets(basket_frame(baskets).selectExpr("items", "1 AS shop"), by=by),
        Threshold(0.5),
        strategy,
    )
    assert_rows(mining_result.itemsets.frame.drop("shop"), brute.itemsets(baskets, 0.5))


def test_infrequent_dense_pattern_is_not_expanded_into_all_subsets(frame, monkeypatch):
    row_counts, original_agg = [], GroupedData.agg
    monkeypatch.setattr(
        GroupedData,
        "agg",
        lambda grouped, *exprs: row_counts.append(grouped._df.count())
        or original_agg(grouped, *exprs),
    )
    rows = [(5, 2**16 - 1, 1), *((5, 1 << bit, 9) for bit in range(16))]
    patterns_df = frame(rows, "min_count int, held int, weight int")
    assert (
        horizontal._find_frequent_subsets(patterns_df, ["min_count"], 16).count() == 17
    )
    assert sum(row_counts) < 1000


@parametrize_strategies
def test_raw_items_are_normalized_and_results_are_sorted_when_requested(
    basket_frame, strategy
):
    raw_baskets = [
        [" a", "a", "b\u3000", None],
        [""],
        ["\x1fb", "c", "a"],
        ["c", " "],
        None,
        ["A", "b"],
    ]
    normalized = list(map(brute.canonical, raw_baskets))
    itemsets_df = frequent_itemsets(
        basket_frame(raw_baskets), 0.25, strategy, ordered=True
    )
    assert collect_rows(itemsets_df) == sorted(
        brute.itemsets(normalized, 0.25), key=lambda row: (len(row[0]), row)
    )
    rules_df = mine_rules(basket_frame(raw_baskets), 0.25, 0.5, strategy, ordered=True)
    assert collect_rows(rules_df) == sorted(
        brute.rules(normalized, 0.25, 0.5), key=lambda row: (len(row[0] + row[1]), row)
    )


def test_long_format_items_are_stripped_unless_disabled(frame):
    input_df = frame([(1, " a"), (2, "a"), (3, "")], "receipt int, item string")
    assert_rows(frequent_itemsets(input_df, 0.1, key=["receipt"]), [(["a"], 2, 1.0)])
    unstripped_df = frequent_itemsets(input_df, 0.1, key=["receipt"], strip=False)
    assert_rows(unstripped_df, [([item], 1, 1 / 3) for item in (" a", "a", "")])


@parametrize_strategies
def test_mining_respects_basket_weights_and_max_length(frame, strategy):
    weighted_baskets = [
        (list("abc"), 5),
        (list("abcd"), 1),
        (list("cd"), 3),
        ([], 7),
        (["e"], 2),
    ]
    baskets = Baskets(
        frame(weighted_baskets, "items array<string>, times int"), copies="times"
    )
    expected = brute.itemsets(
        [items for items, weight in weighted_baskets for _ in range(weight)], 0.3
    )
    itemsets_df = mine(baskets, Threshold(0.3), strategy, max_length=2).itemsets.frame
    assert_rows(itemsets_df, [row for row in expected if len(row[0]) <= 2])


@parametrize_strategies
@pytest.mark.parametrize(
    "baskets",
    [
        [],
        [None, [], [None]],
        [["a"], ["b"]],
        [["a", "a"], ["b"]],
        [["a"], ["a", "b"], []],
    ],
    ids=[
        "no rows",
        "only empty",
        "no frequent item",
        "only by repeats",
        "one frequent item",
    ],
)
def test_handles_inputs_with_at_most_one_frequent_item(basket_frame, baskets, strategy):
    assert_rows(
        frequent_itemsets(basket_frame(baskets), 1, strategy),
        brute.itemsets(baskets, 1),
    )


def test_task_retries_do_not_double_count(basket_frame):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise OSError("a failure made up for the test")

    baskets = brute.random_baskets(19)
    baskets_df = basket_frame(baskets)
    itemsets_df = frequent_itemsets(
        baskets_df.mapInArrow(fail_first_attempt, baskets_df.schema), 0.1, "vertical"
    )
    assert_rows(itemsets_df, brute.itemsets(baskets, 0.1))


def test_unknown_strategy_is_rejected(basket_frame):
    with pytest.raises(ValueError, match="unknown strategy"):
        frequent_itemsets(basket_frame([["a"]]), 0.5, "diagonal")


def test_long_itemsets_match_spark_fpgrowth(spark, tables):
    visits_df = parse_baskets(
        read_table(spark, f"{tables}/sf0.01", "visit_lines"), "whitespace"
    )
    expected_df = (
        FPGrowth(minSupport=59.5 / visits_df.count())
        .fit(visits_df)
        .freqItemsets.selectExpr("sort_array(items)", "freq")
    )
    assert_rows(frequent_itemsets(visits_df, 60).drop("support"), expected_df.collect())
