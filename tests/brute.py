"""Brute-force reference implementations in pure Python, and synthetic baskets for testing."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

EDGE_CASE_BASKETS = [
    None,
    [],
    [None],
    ["a", None, "a"],
    ["é", "Z", "\U0001f34b", "\uff5a"],
    ["\U0001f34b", "\uff5a", "a"],
]


def random_baskets(seed: int, count: int = 60, items: str = "abcdefghij") -> list:
    """Generate baskets with skewed item frequencies, a heavily duplicated basket, a basket of all items and edge cases."""
    rng = random.Random(seed)
    probabilities = {item: 0.8 / (1 + rank / 3) for rank, item in enumerate(items)}
    sampled = [
        [item for item in items if rng.random() < probabilities[item]]
        for _ in range(count)
    ]
    baskets = [
        *sampled,
        *[list(items[3:0:-1])] * (count // 2),
        list(items),
        *EDGE_CASE_BASKETS * 4,
    ]
    rng.shuffle(baskets)
    return baskets


def as_set(basket) -> frozenset:
    return frozenset(basket or ()) - {None}


def non_empty_baskets(baskets) -> list[frozenset]:
    return [items for items in map(as_set, baskets) if items]


def count(baskets, itemset) -> int:
    return sum(items.issuperset(itemset) for items in non_empty_baskets(baskets))


def subsets(items, shortest: int = 1, longest: float = math.inf):
    for length in range(shortest, min(longest, len(items)) + 1):
        yield from combinations(sorted(items), length)


def subset_counts(baskets, shortest: int = 1, longest: float = math.inf) -> Counter:
    return Counter(
        subset
        for items in non_empty_baskets(baskets)
        for subset in subsets(items, shortest, longest)
    )


def itemsets(baskets, min_support: float, floor: int = 1) -> list[tuple]:
    """Return frequent itemsets as (itemset, support_count, support) tuples."""
    total = len(non_empty_baskets(baskets))
    min_count = max(
        floor, math.ceil(min_support * total if min_support <= 1 else min_support)
    )
    return [
        (itemset, freq, freq / total)
        for itemset, freq in subset_counts(baskets).items()
        if freq >= min_count
    ]


def rules(baskets, min_support: float, min_confidence: float) -> list[tuple]:
    """Return association rules as (antecedent, consequent, confidence, support_count, support) tuples."""
    frequent = itemsets(baskets, min_support)
    supports = {itemset: support for itemset, _, support in frequent}
    return [
        (
            lhs,
            tuple(item for item in itemset if item not in lhs),
            support / supports[lhs],
            support_count,
            support,
        )
        for itemset, support_count, support in frequent
        for lhs in subsets(itemset, longest=len(itemset) - 1)
        if support / supports[lhs] >= min_confidence
    ]


def parse(line: str | None, delimiter: str = ",") -> tuple:
    tokens = (line or "").split(None if delimiter == "whitespace" else delimiter)
    return canonical(tokens)


def canonical(items) -> tuple:
    return tuple(sorted({item.strip() for item in as_set(items)} - {""}))


def closure(basket, item_rules) -> dict[str, int]:
    """Apply (antecedent, item) rules to a fixed point and return the step at which each item is inferred."""
    known, step_by_item, step = set(as_set(basket)), {}, 0
    while (
        inferred := {
            item for antecedent, item in item_rules if known.issuperset(antecedent)
        }
        - known
    ):
        step += 1
        known |= inferred
        step_by_item.update(dict.fromkeys(inferred, step))
    return step_by_item


def sequences(histories, min_count: int) -> list[tuple]:
    """Return sequential patterns as (pattern, support_count, support, confidence) tuples.

    Each history is a chronologically ordered list of baskets.
    """

    def filter_matching(pattern, candidates) -> list:
        def contains_pattern(baskets) -> bool:
            return all(
                any(basket.issuperset(itemset) for basket in baskets)
                for itemset in pattern
            )

        return [history for history in candidates if contains_pattern(iter(history))]

    histories = [list(map(set, history)) for history in histories]
    item_counts = Counter(
        item for history in histories for item in set().union(*history)
    )
    items = [item for item in item_counts if item_counts[item] >= min_count]
    counts = {}
    stack = [(((item,),), histories) for item in items]
    while stack:
        pattern, candidates = stack.pop()
        if len(candidates := filter_matching(pattern, candidates)) >= min_count:
            counts[pattern] = len(candidates)
            stack += [((*pattern, (item,)), candidates) for item in items]
            stack += [
                ((*pattern[:-1], (*pattern[-1], item)), candidates)
                for item in items
                if item > pattern[-1][-1]
            ]
    multi_step = (
        (pattern, freq) for pattern, freq in counts.items() if len(pattern) > 1
    )
    return [
        (pattern, freq, freq / len(histories), freq / counts[pattern[:-1]])
        for pattern, freq in multi_step
    ]
