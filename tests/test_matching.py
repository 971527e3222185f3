"""Tests for matching itemsets and rules against baskets, on both the bitmap and join code paths."""

import math
import random

from basketry.operators.closure import infer_implied_items
from basketry.operators.containment import tag_baskets
from basketry.operators.rule_book import evaluate_rule_book, get_confident_item_rules
from basketry.operators.suggestions import (
    RuleRecommender,
    find_rule_violations,
    recommend,
)
from basketry.operators.support import with_support
from tests import brute
from tests.compare import assert_rows

BASKETS = brute.random_baskets(9)
WATCHED_ITEMSETS = [
    *map(list, ["a", "ab", "ab", "bcd", "cj", "abcdefghij", "abcdefghiq", "q"]),
    ["\uff5a", "\U0001f34b"],
]
RULE_BOOK_SCHEMA = "rule_id bigint, antecedent array<string>, consequent array<string>, confidence double"
ITEM_RULE_SCHEMA = "antecedent array<string>, item string, confidence double"


def random_rules(count: int) -> list[tuple]:
    """Generate random rules whose confidence tends to increase with length, with many ties."""
    rng = random.Random(4)
    itemsets = (rng.sample("abcdefghij", rng.randint(1, 6)) for _ in range(count))
    return [
        (antecedent, item, (len(antecedent) + rng.randint(1, 3)) / 8)
        for item, *antecedent in itemsets
    ]


def missing_item_confidences(items, rules) -> dict[str, list[float]]:
    basket = brute.as_set(items)
    confidences_by_item = {}
    for antecedent, item, confidence in rules:
        if item not in basket and basket.issuperset(antecedent):
            confidences_by_item.setdefault(item, []).append(confidence)
    return confidences_by_item


def expected_top_three(rules) -> list[tuple]:
    expected = []
    for basket_id, items in enumerate(BASKETS):
        ranked = sorted(
            (-max(confidences), item)
            for item, confidences in missing_item_confidences(items, rules).items()
        )
        expected += [
            (basket_id, rank, item, -neg_confidence)
            for rank, (neg_confidence, item) in enumerate(ranked[:3], 1)
        ]
    return expected


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_with_support_counts_itemsets_regardless_of_frequency(
    frame, basket_frame, any_size
):
    support_df = with_support(
        basket_frame(BASKETS),
        frame(enumerate(WATCHED_ITEMSETS), "entry int, itemset array<string>"),
    )
    counts = [brute.count(BASKETS, itemset) for itemset in WATCHED_ITEMSETS]
    basket_count = len(brute.non_empty_baskets(BASKETS))
    assert_rows(
        support_df,
        [
            (entry_id, WATCHED_ITEMSETS[entry_id], count, count / basket_count)
            for entry_id, count in enumerate(counts)
        ],
    )


def test_support_is_null_when_all_baskets_are_empty(frame, basket_frame):
    assert_rows(
        with_support(basket_frame([[]]), frame([(["a"],)], "itemset array<string>")),
        [(["a"], 0, None)],
    )


def test_baskets_are_tagged_with_their_longest_match(frame, basket_frame, any_size):
    expected = []
    for basket_id, items in enumerate(map(brute.as_set, BASKETS)):
        if matches := [
            entry_id
            for entry_id, itemset in enumerate(WATCHED_ITEMSETS)
            if items.issuperset(itemset)
        ]:
            covered_items = {
                item for entry_id in matches for item in WATCHED_ITEMSETS[entry_id]
            }
            expected.append(
                (
                    basket_id,
                    len(matches),
                    max(matches, key=lambda entry_id: len(WATCHED_ITEMSETS[entry_id])),
                    len(covered_items),
                )
            )
    itemsets_df = frame(enumerate(WATCHED_ITEMSETS), "entry int, itemset array<string>")
    assert_rows(
        tag_baskets(basket_frame(BASKETS), "id", itemsets_df, "entry"), expected
    )


def test_suggest_uses_highest_confidence_rule_per_missing_item(
    frame, basket_frame, any_size
):
    rules = [
        (1, ["a"], ["c", " b"], 0.8),
        (2, ["b", None, "a"], ["c"], 0.9),
        (3, ["a", "b"], ["c", "a"], 0.9),
        (4, ["c"], ["d"], 1.0),
        *((5, ["a"], ["x"], confidence) for confidence in (None, math.nan, 0.7, 1.5)),
        (6, [""], ["x"], 1.0),
    ]
    recommender = RuleRecommender(
        get_confident_item_rules(frame(rules, RULE_BOOK_SCHEMA), 0.75)
    )
    suggestions_df = recommender.suggest(
        basket_frame([["a", "a"], ["b", "a", None], None]), "id"
    )
    assert_rows(suggestions_df, [(0, "b", 1, 0.8), (0, "c", 1, 0.8), (1, "c", 2, 0.9)])


def test_recommend_avoids_shuffle_with_thousands_of_rules(frame, basket_frame):
    rules = random_rules(12_000)
    recommendations_df = recommend(
        basket_frame(BASKETS), "id", frame(rules, ITEM_RULE_SCHEMA), 3
    )
    assert_rows(recommendations_df, expected_top_three(rules))
    assert "Exchange" not in get_executed_plan(recommendations_df)


def test_join_matches_are_aggregated_before_shuffle(frame, basket_frame, large):
    rules = random_rules(150)
    baskets_df = basket_frame(BASKETS)
    rules_df = frame(rules, ITEM_RULE_SCHEMA)
    recommendations_df = recommend(baskets_df, "id", rules_df, 3)
    violations_df = find_rule_violations(baskets_df, "id", rules_df)
    assert_rows(recommendations_df, expected_top_three(rules))
    missing_items = [
        (basket_id, *entry)
        for basket_id, items in enumerate(BASKETS)
        for entry in missing_item_confidences(items, rules).items()
    ]
    assert_rows(
        violations_df,
        [
            (basket_id, item, len(confidences), max(confidences))
            for basket_id, item, confidences in missing_items
        ],
    )

    itemsets_df = frame(
        enumerate(map(list, ["", "a", "ab", "ab"])), "entry int, itemset array<string>"
    )
    tagged_df = tag_baskets(
        basket_frame([["a", "b", "c"], ["c"]]), "id", itemsets_df, "entry"
    )
    assert_rows(tagged_df, [(0, 4, 2, 2), (1, 1, 0, 0)])
    assert not any(
        "collect_list" in get_executed_plan(df)
        for df in (recommendations_df, violations_df, tagged_df)
    )


def test_recommend_returns_no_rows_without_rules(frame, basket_frame):
    assert_rows(
        recommend(basket_frame(BASKETS), "id", frame([], ITEM_RULE_SCHEMA), 3), []
    )


def test_closure_handles_chained_and_cyclic_rules(frame, basket_frame, any_size):
    rules = [
        (list(lhs), rhs)
        for lhs, rhs in [("a", "x"), ("a", "x"), ("xb", "y"), ("y", "a"), ("j", "y")]
    ]
    implied_df = infer_implied_items(
        basket_frame(BASKETS),
        "id",
        frame(rules, "antecedent array<string>, item string"),
    )
    expected = [
        (basket_id, *inferred)
        for basket_id, items in enumerate(BASKETS)
        for inferred in brute.closure(items, rules).items()
    ]
    assert_rows(implied_df, expected)


def test_closure_infers_no_items_without_rules(frame, basket_frame):
    assert_rows(
        infer_implied_items(
            basket_frame(BASKETS),
            "id",
            frame([], "antecedent array<string>, item string"),
        ),
        [],
    )


def test_evaluate_rule_book_assigns_status_to_every_rule(frame, basket_frame):
    rules = [
        (["a"], ["b"]),
        (["b "], ["a"]),
        (["q"], ["a"]),
        (["a"], ["a", "b"]),
        (None, ["a"]),
        (["a"], [" "]),
    ]
    rules_df = frame(
        [(rule_id, *rule, None) for rule_id, rule in enumerate(rules)], RULE_BOOK_SCHEMA
    )
    expected_valid = [
        (0, "fails", 2, 1, 0.5),
        (1, "holds", 1, 1, 1.0),
        (2, "unseen", 0, 0, None),
    ]
    expected_invalid = [(rule_id, "invalid", None, None, None) for rule_id in (3, 4, 5)]
    assert_rows(
        evaluate_rule_book(rules_df, basket_frame([["a", "b"], ["a"], []]), 0.7),
        expected_valid + expected_invalid,
    )
