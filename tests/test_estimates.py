"""Tests that sampled support estimates and sketch-based profiles stay within their error bounds."""

import math
import random

import pytest

from basketry.operators import tuning
from basketry.operators.sampling import estimate_itemsets, sample_size
from basketry.operators.tuning import profile_baskets
from tests import brute
from tests.compare import assert_profile_matches, collect_rows


def test_sampled_supports_are_within_error_bound(basket_frame):
    baskets = brute.random_baskets(11, 12_000, "abcdef") + [[]] * 18_000
    assert 2 * sample_size(0.05) < len(brute.non_empty_baskets(baskets))
    exact_supports = {
        itemset: support for itemset, _, support in brute.itemsets(baskets, 0.15)
    }
    estimates = dict(
        collect_rows(estimate_itemsets(basket_frame(baskets), 0.2, error=0.05))
    )
    assert (
        {itemset for itemset, support in exact_supports.items() if support >= 0.25}
        <= estimates.keys()
        <= exact_supports.keys()
    )
    assert estimates == pytest.approx(
        {itemset: exact_supports[itemset] for itemset in estimates}, abs=0.05
    )
    assert estimates[("a",)] != exact_supports[("a",)]


def test_rejects_error_bound_equal_to_min_support(basket_frame):
    with pytest.raises(ValueError, match="error"):
        estimate_itemsets(basket_frame([["a"]]), 0.05, error=0.05)


def test_sketch_input_includes_all_pairs_of_large_basket(spark, monkeypatch):
    monkeypatch.setattr(tuning, "_distinct", lambda expr: f"count(DISTINCT {expr})")
    baskets_df = spark.range(3).selectExpr(
        "0 AS store", "sequence(id, id + 5 + 700 * int(id = 2)) AS items"
    )
    assert (
        profile_baskets(baskets_df, ["store"]).first().distinct_pairs
        == math.comb(706, 2) + 10
    )


def test_profiles_are_accurate_for_large_and_single_item_baskets(frame):
    rng = random.Random(12)
    item_names = [f"item{index}" for index in range(1500)]
    stores = {
        1: [rng.sample(item_names, size) for size in [900, 700, *[2, 5, 9] * 100]],
        2: [rng.sample(item_names[:30], 4) * 2 for _ in range(50)],
        3: [["a"], ["b"], []],
        4: [[], None],
    }
    baskets_df = frame(
        [(store, items) for store in stores for items in stores[store]],
        "store int, items array<string>",
    )
    profiles = {
        row.store: row for row in profile_baskets(baskets_df, ["store"]).collect()
    }
    assert profiles.keys() == {1, 2, 3}
    for store, profile in profiles.items():
        assert_profile_matches(profile, stores[store])
