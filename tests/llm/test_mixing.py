"""Tests for source mixing: exact targets, rounding to whole documents and unbiased sampling."""

from collections import Counter

import numpy as np
import pytest

from basketry.llm import mixing
from basketry.llm.mixing import apply_mix, pivotal_round, plan_mix
from basketry.llm.queries import cycling_weights
from tests.compare import assert_rows
from tests.llm import brute

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_pivotal_round_preserves_sum_and_expected_values():
    rng = np.random.default_rng(1)
    capacities = np.array([0, 1, 2, 3, 3, 8, 9, 40, 41, 90]) << 20
    allocations = (capacities * np.linspace(0.2, 0.8, len(capacities))).astype(np.int64)
    outcomes = np.array(
        [pivotal_round(allocations, capacities, rng) for _ in range(3000)]
    )
    assert (outcomes.sum(axis=1) == allocations.sum()).all()
    assert ((outcomes != 0) & (outcomes != capacities)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0)[1:] / capacities[1:] == pytest.approx(
        allocations[1:] / capacities[1:], abs=0.03
    )


def test_sampled_sizes_are_within_half_a_document_of_targets(
    corpus, monkeypatch, any_size
):
    monkeypatch.setattr(mixing, "LEAF_DOCUMENTS", 40)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    doc_counts = {"": 30, "B": 2, "a": 500, "é": 60, "\U0001f34b": 1, None: 90}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\t" * (doc_id * 7 % 20), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "blank"), rows[40]]
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(brute.words(text))
    weights = dict(
        zip(
            ["", "B", "a", "blank", "é", "\U0001f34b", None],
            [1, 2, 3, 1, 2, 3, 1],
            strict=True,
        )
    )
    targets = brute.mix_targets(source_sizes, weights)
    source_by_id = {row[0]: row[2] for row in rows}

    plan = plan_mix(
        corpus([*rows, (None, "no id", "a")], SOURCE_DOCUMENT_SCHEMA), cycling_weights
    ).collect()
    sampled_sizes = Counter()
    assert len(plan) == len(rows)
    for row in plan:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size
        assert (
            row.copies == 0
            if row.size == 0
            else abs(row.copies - row.target / row.source_size) < 1
        )
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=19 / 2)
    assert_rows(
        plan_mix(corpus(rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(3), weights),
        plan,
    )


def test_apply_mix_replicates_rows_with_all_columns(corpus):
    long_text = "w " * 100_000
    rows = [
        (1, long_text, "up"),
        (1, long_text, "up"),
        (1, long_text, "out"),
        (2, long_text, "unlisted"),
        (3, "", "up"),
    ]
    documents_df = corpus(rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_df = apply_mix(documents_df, plan_mix(documents_df, {"up": 1, "out": 0}))
    assert mixed_df.columns == [*documents_df.columns, "copy_no"]
    assert_rows(
        mixed_df.select("doc_id", "source", "size", "copy_no"),
        [(1, "up", "mine", copy_no) for copy_no in (1, 2, 3, 4)],
    )


def test_heavily_duplicated_row_is_distributed_across_leaves_and_partitions(
    corpus, monkeypatch
):
    def round_with_size_limit(allocations, capacities, rng):
        if len(allocations) > 100:
            raise MemoryError("a leaf holds too many documents")
        return pivotal_round(allocations, capacities, rng)

    monkeypatch.setattr(mixing, "LEAF_DOCUMENTS", 40)
    monkeypatch.setattr(mixing, "pivotal_round", round_with_size_limit)
    rows = [(1, "two words", "hot")] * 600 + [
        (doc_id, "two words", "calm") for doc_id in range(2, 302)
    ]
    documents_df = corpus(rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_df = apply_mix(
        documents_df, plan_mix(documents_df, {"hot": 1, "calm": 1})
    ).where("source = 'hot'")
    copies = mixed_df.selectExpr("copy_no", "spark_partition_id() AS task").collect()
    assert sorted(copy.copy_no for copy in copies) == list(range(1, 451))
    assert len({copy.task for copy in copies}) > 1


def test_empty_corpus_returns_empty_plan(corpus):
    assert_rows(plan_mix(corpus([], SOURCE_DOCUMENT_SCHEMA), cycling_weights), [])
