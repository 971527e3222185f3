"""Tests for level-wise mining steps and itemset ranking, checked against brute force."""

import pytest

from basketry.operators.levels import find_negative_border, shrink_baskets, trim_baskets
from basketry.operators.ranking import mine_top_itemsets
from tests import brute
from tests.compare import assert_rows

BASKETS = [brute.canonical(items) for items in brute.random_baskets(10)]
BASKET_COUNT = len(brute.non_empty_baskets(BASKETS))


def test_negative_border_includes_zero_support_itemsets(basket_frame):
    frequent = {itemset for itemset, _, _ in brute.itemsets(BASKETS, 8)}
    items = {item for itemset in frequent for item in itemset}
    border = [
        (
            itemset,
            brute.count(BASKETS, itemset),
            brute.count(BASKETS, itemset) / BASKET_COUNT,
        )
        for itemset in brute.subsets(items, 2)
        if itemset not in frequent
        and frequent.issuperset(
            brute.subsets(itemset, len(itemset) - 1, len(itemset) - 1)
        )
    ]
    assert any(count == 0 for _, count, _ in border)
    assert_rows(find_negative_border(basket_frame(BASKETS), 8), border)


def test_trim_baskets_sorts_items_by_descending_frequency(basket_frame, any_size):
    counts = {
        itemset[0]: count
        for itemset, count, _ in brute.itemsets(BASKETS, 0.2)
        if len(itemset) == 1
    }
    trimmed = [
        sorted(counts.keys() & items, key=lambda item: (-counts[item], item))
        for items in BASKETS
    ]
    expected = [
        (basket_id, items, len(BASKETS[basket_id]) - len(items))
        for basket_id, items in enumerate(trimmed)
        if len(items) > 1
    ]
    assert_rows(trim_baskets(basket_frame(BASKETS), 0.2), expected)


def test_shrink_baskets_keeps_items_from_partially_matched_itemsets(basket_frame):
    baskets = [*map(list, ["abce", "ace", "ab", "ab", "cd", "cd", "cd", "ex"])]
    expected = [
        (0, 2, list("abc")),
        *((basket_id, 1, baskets[basket_id]) for basket_id in range(1, 7)),
    ]
    assert_rows(shrink_baskets(basket_frame(baskets), 3), expected)


@pytest.mark.parametrize(
    ("baskets", "limit"),
    [(BASKETS, 1), (BASKETS, 60), ([list("abc"), ["d"]], 10), ([["a"], None], 3)],
    ids=["one", "many", "fewer than asked", "none"],
)
def test_top_itemsets_are_ranked_by_support(basket_frame, baskets, limit):
    ranked = sorted(
        brute.subset_counts(baskets, 2).items(),
        key=lambda entry: (-entry[1], len(entry[0]), entry[0]),
    )
    basket_count = len(brute.non_empty_baskets(baskets))
    expected = [
        (rank, itemset, count, count / basket_count)
        for rank, (itemset, count) in enumerate(ranked[:limit], 1)
    ]
    assert_rows(mine_top_itemsets(basket_frame(baskets), limit), expected)


def test_top_itemsets_do_not_enumerate_all_tied_subsets_of_long_basket(basket_frame):
    items = [f"i{index:03}" for index in range(120)]
    top_df = mine_top_itemsets(basket_frame([items] * 3), 200).select("itemset")
    assert_rows(top_df, zip(list(brute.subsets(items, 2, 2))[:200]))
