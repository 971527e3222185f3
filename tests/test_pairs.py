"""Tests for pair counting on long-format rows, covering edge cases and shuffle volume."""

import random
from collections import Counter
from itertools import combinations

import pytest

from basketry.operators import pairs
from basketry.operators.pairs import PairCounter
from basketry.sources import scratch
from tests import brute
from tests.compare import assert_rows, get_shuffle_row_counts


@pytest.fixture
def many_pairs(monkeypatch) -> None:
    """Treat all but five items as rare and count their pairs on the large-input code path."""
    monkeypatch.setattr(pairs, "WORTH_DEALING_PAIRS", 0)
    monkeypatch.setattr(pairs, "COMMON_ITEMS", 5)


def to_long_rows(baskets) -> list[tuple]:
    return [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]


def expected_pair_counts(baskets, min_count: int) -> list[tuple]:
    return [
        (*pair, count)
        for pair, count in brute.subset_counts(baskets, 2, 2).items()
        if count >= min_count
    ]


def test_rare_item_pairs_are_not_shuffled_individually(
    frame, many_pairs, executed, monkeypatch
):
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 100)
    rng = random.Random(3)
    baskets = [rng.sample(range(200), 30) for _ in range(20)]
    counter = PairCounter(
        frame(to_long_rows(baskets), "receipt int, item int"), "receipt"
    )
    assert_rows(counter.pairs(2), expected_pair_counts(baskets, 2))
    assert (
        len(baskets)
        <= max(get_shuffle_row_counts(executed))
        <= len(to_long_rows(baskets))
    )


@pytest.mark.parametrize(
    ("kind", "named"), [("bigint", lambda item_id: item_id << 27), ("string", str)]
)
def test_pair_counts_handle_null_keys_null_items_and_duplicate_rows(
    frame, many_pairs, monkeypatch, kind, named
):
    monkeypatch.setattr(pairs, "LONG_BASKET", 20)
    rng = random.Random(4)
    baskets = [
        list(map(named, rng.sample(range(30), size)))
        for size in [1, 2, 3, 6] * 15 + [25, 4]
    ]
    rows = [
        *to_long_rows(baskets[:-1]),
        *((None, item) for item in baskets[-1]),
        (0, None),
        (-1, None),
    ] * 2
    counter = PairCounter(frame(rows, f"receipt int, item {kind}"), "receipt")
    assert counter.basket_count == len(baskets)
    assert_rows(counter.pairs(2), expected_pair_counts(baskets, 2))


def test_companions_are_ranked_across_common_and_rare_items(frame, many_pairs):
    rng = random.Random(5)
    baskets = [rng.sample(range(12), 4) for _ in range(40)]
    directed_pairs = expected_pair_counts(baskets, 2)
    directed_pairs += [
        (second, first, count) for first, second, count in directed_pairs
    ]
    expected = []
    for item, item_count in Counter(
        item for items in baskets for item in items
    ).items():
        top_pairs = sorted(
            (row for row in directed_pairs if row[0] == item),
            key=lambda row: (-row[2], row[1]),
        )[:3]
        expected += [
            (*row, rank, row[2] / item_count) for rank, row in enumerate(top_pairs, 1)
        ]
    result_df = PairCounter(
        frame(to_long_rows(baskets), "receipt int, item int"), "receipt"
    ).companions(2, limit=3)
    assert_rows(
        result_df.select(
            "item", "companion", "support_count", "companion_rank", "confidence"
        ),
        expected,
    )


def test_distinct_baskets_are_not_reshuffled_after_grouping(
    spark, executed, monkeypatch
):
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    baskets = list(combinations(range(12), 6))
    counter = PairCounter(
        session.createDataFrame(to_long_rows(baskets), "receipt int, item int"),
        "receipt",
    )
    assert {row.support_count for row in counter.companions(2, limit=5).collect()} == {
        210
    }
    # One shuffle computes basket sizes and the other groups rows into baskets.
    assert (
        sum(row_count >= len(baskets) for row_count in get_shuffle_row_counts(executed))
        == 2
    )


def test_heavily_duplicated_baskets_are_aggregated_before_pair_generation(
    frame, many_pairs, executed
):
    baskets = [list(range(20)), list(range(10, 30))] * 50
    counter = PairCounter(
        frame(to_long_rows(baskets), "receipt int, item int"), "receipt"
    )
    executed.clear()
    assert counter.basket_count == len(baskets)
    assert_rows(counter.pairs(2), expected_pair_counts(baskets, 2))
    assert max(get_shuffle_row_counts(executed)) < len(baskets)


@pytest.mark.parametrize("baskets", [[], [[None]], [[1], [2, 2]]])
def test_baskets_with_fewer_than_two_distinct_items_produce_no_pairs(
    frame, many_pairs, baskets
):
    assert_rows(
        PairCounter(
            frame(to_long_rows(baskets), "receipt int, item int"), "receipt"
        ).pairs(1),
        [],
    )
