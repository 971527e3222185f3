"""Tests for the executor-side NumPy code, run on generated inputs without Spark."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.functions import blocks
from basketry.functions.lattice import Candidates
from tests import brute

ITEMS = pa.array(list("abcdef"))
LIST_TYPE = pa.list_(pa.string())

any_baskets = st.lists(
    st.none() | st.lists(st.none() | st.sampled_from("abcdexy")),
    min_size=1,
    max_size=140,
)
any_itemsets = st.lists(
    st.frozensets(st.sampled_from("abcdef")), min_size=1, unique=True
)
property_settings = settings(deadline=None, database=None, derandomize=True)


def as_batch(baskets) -> pa.RecordBatch:
    return pa.record_batch({"items": pa.array(baskets, LIST_TYPE)})


def count_itemsets(baskets, itemsets) -> Counter:
    candidates = Candidates.of(pa.array(map(sorted, itemsets), LIST_TYPE), ITEMS)
    (counts_batch,) = blocks.count(
        candidates.levels,
        blocks.pack_blocks(pa.table({"item": ITEMS}), [as_batch(baskets)]),
    )
    decoded_itemsets = [
        frozenset(ITEMS[item_id].as_py() for item_id in item_ids)
        for item_ids in candidates.as_lists().to_pylist()
    ]
    return Counter(
        {
            decoded_itemsets[row["candidate"]]: row["support_count"]
            for row in counts_batch.to_pylist()
        }
    )


@property_settings
@given(any_baskets, any_itemsets)
def test_bitmap_counts_match_brute_force(baskets, itemsets):
    assert count_itemsets(baskets, itemsets) == Counter(
        {itemset: brute.count(baskets, itemset) for itemset in itemsets}
    )


def test_counts_all_rows_when_batch_exceeds_block_size():
    baskets = [["a", "b"]] * (5 * blocks.BLOCK_ROWS) + [["a"], None]
    assert count_itemsets(baskets, ["ab", "a"]) == {
        frozenset("ab"): len(baskets) - 2,
        frozenset("a"): len(baskets) - 1,
    }


@property_settings
@given(any_baskets, any_itemsets, st.none() | st.sampled_from("af"))
def test_rule_bitmaps_find_baskets_with_antecedent_but_no_consequent(
    baskets, antecedents, consequent
):
    consequents = pa.array([consequent] * len(antecedents), pa.string())
    rules = blocks.RuleBitmaps(pa.array(map(list, antecedents), LIST_TYPE), consequents)
    actual = zip(
        *blocks.find_set_bits(rules.unmet(rules.held(as_batch(baskets)))), strict=True
    )
    assert set(actual) == {
        (rule_index, row_index)
        for rule_index, antecedent in enumerate(antecedents)
        for row_index, basket in enumerate(map(brute.as_set, baskets))
        if antecedent <= basket and consequent not in basket
    }


@property_settings
@given(st.sets(st.sampled_from(list(combinations(range(6), 2)))))
def test_extended_candidates_match_cliques_of_pair_graph(pairs):
    candidates = Candidates.of(
        pa.array(pairs, pa.list_(pa.int64())), pa.array(range(6))
    )
    while not candidates.is_final(math.inf):
        candidates = candidates.extended(np.zeros(6, int), limit=1000)
    cliques = [
        itemset
        for itemset in brute.subsets(range(6), 2)
        if pairs.issuperset(combinations(itemset, 2))
    ]
    assert list(map(tuple, candidates.as_lists().to_pylist())) == cliques


def test_candidate_extension_respects_groups_and_limit():
    singletons = Candidates.singles(5)
    groups = np.array([0, 0, 0, 1, 1])
    assert singletons.extended(groups, limit=9).levels[1].tolist() == [
        [0, 1],
        [0, 2],
        [1, 2],
        [3, 4],
    ]
    assert singletons.extended(groups, limit=8) is None
