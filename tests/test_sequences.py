"""Tests for sequential pattern mining against a brute-force reference implementation."""

import random

import pyarrow as pa

from basketry.functions import timelines
from basketry.functions.thresholds import Threshold
from basketry.operators import sequences
from tests import brute
from tests.compare import assert_rows


def mine_sequences(frame, histories, min_count: int):
    rows = [
        (key, day, item)
        for key, days in enumerate(histories)
        for day, items in enumerate(days)
        for item in items
    ]
    purchases_df = frame(rows, "shopper int, day int, item string")
    return sequences.mine_frequent_sequences(
        purchases_df, "shopper", "day", Threshold.at_least(min_count)
    )


def test_sequence_mining_avoids_group_by_key(frame, executed):
    histories = [["ab", "a", "c"], ["a", "ac"], ["ca", "b", "a"]] * 20
    assert_rows(mine_sequences(frame, histories, 40), brute.sequences(histories, 40))
    assert not any(
        "groupByKey" in df._jdf.queryExecution().toRdd().toDebugString()
        for df in executed
    )


def test_chunked_candidate_counting_finds_all_patterns(frame, monkeypatch):
    monkeypatch.setattr(sequences, "PORTION_BYTES", 4000)
    rng = random.Random(3)
    histories = [
        [rng.choices("aabcd", k=3) for _ in range(rng.randint(1, 5))] for _ in range(40)
    ]
    histories.append(["a"] * 200 + ["bcd", "z"])
    assert_rows(mine_sequences(frame, histories, 10), brute.sequences(histories, 10))


def test_returns_no_patterns_without_repeated_purchases(frame):
    assert_rows(mine_sequences(frame, [], 1), [])
    assert_rows(mine_sequences(frame, [["a", "b"]], 2), [])
    assert_rows(mine_sequences(frame, [["ab"], ["ab"]], 2), [])


def test_patterns_match_across_gaps_but_not_across_histories():
    histories = [[[1]], [[2]], [[1], *[[3]] * 500, [2]], [[1, 2]], [[2], [1]]]
    batch = pa.record_batch({"sequence": histories})
    patterns = [
        [[1], [2]],
        [[1, 2]],
        [[2], [1]],
        [[3]] * 500,
        [[3]] * 501,
        [[1], [1]],
        [[4], [1]],
    ]
    (counts,) = timelines.count(
        pa.array(patterns), [batch, batch.slice(2, 1), batch.slice(0, 0)]
    )
    assert counts.to_pydict() == {
        "pattern": patterns[:4],
        "support_count": [2, 1, 1, 2],
    }
