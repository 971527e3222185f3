"""Tests for correctness on skewed data: hot keys, very large baskets and long graph chains."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from basketry.operators import components
from basketry.operators.affinity import find_connected_groups
from basketry.operators.joins import (
    fanout_join,
    lookup_join,
    pairs_within_groups,
    with_rank,
)
from basketry.operators.pairs import PairCounter
from basketry.sources.scratch import store
from tests import brute
from tests.compare import assert_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(frame, large, how):
    df = frame(
        [(key, row) for row, key in enumerate([1] * 200 + [2, 3, 4] + [None] * 90)],
        "key int, row int",
    )
    lookup_df = frame(
        [(1, "x"), (1, "y"), (2, "z"), (5, "w"), (None, "n")], "key int, name string"
    )
    assert_rows(
        lookup_join(df, store(lookup_df), ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_above_size_limit_uses_salting_instead_of_broadcast(
    frame, large, capsys
):
    df = frame([(1, row) for row in range(200)], "key int, row int")
    lookup_join(df, store(frame([(1,)], "key int")), ["key"]).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_fanout_join_spreads_two_sided_skew_across_partitions(spark, large):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    left_df = session.range(31).selectExpr("int(id > 0) AS key", "id AS row")
    right_df = session.range(101).selectExpr("int(id > 0) AS key", "id AS entry")
    joined_df = fanout_join(left_df, store(right_df), ["key"])
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 1500
    )


def test_cross_join_is_detected_in_materialized_result(spark):
    with pytest.raises(AssertionError, match="does not scale"):
        store(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_tiled_pairing_of_large_group_returns_all_pairs(frame, large):
    members = store(
        frame(
            [*((1, member) for member in range(30)), (2, 5), (2, 4), (3, 1)],
            "key int, member int",
        )
    )
    assert_rows(
        pairs_within_groups(members, ["key"]),
        [*((1, *pair) for pair in combinations(range(30), 2)), (2, 4, 5)],
    )


def test_ranks_are_global_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    ranked_df = with_rank(session.range(1000), [desc("id")], "place")
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(ranked_df, [(row_id, 1000 - row_id) for row_id in range(1000)])


def test_large_baskets_are_counted_without_truncation(frame, any_size):
    rng = random.Random(7)
    baskets = [rng.sample(range(40), size) for size in [1, 2, 3, 5] * 20 + [20, 30, 40]]
    rows = [
        (key, item)
        for key, items in enumerate(baskets)
        for item in [*items, items[0], None]
    ] + [(-1, None)]
    counter = PairCounter(frame(rows, "receipt int, item int"), "receipt")
    pair_counts = {
        pair: count
        for pair, count in brute.subset_counts(baskets, 2, 2).items()
        if count >= 3
    }
    assert counter.basket_count == len(baskets)
    assert_rows(
        counter.pairs(3), [(*pair, count) for pair, count in pair_counts.items()]
    )
    assert_rows(
        counter.items(), Counter(item for items in baskets for item in items).items()
    )


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_chain_star_and_cycle_each_form_one_connected_component(
    frame, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(8).sample([f"tag{i}" for i in range(300)], 300)
    chain = nodes[:150]
    star = nodes[150:280]
    cycle = nodes[280:298]
    pair = nodes[298:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise([*cycle, cycle[0]]),
        pair,
    ]
    degree = Counter(node for edge in edges for node in edge)
    expected = [
        (node, min(group), len(group), degree[node])
        for group in (chain, star, cycle, pair)
        for node in group
    ]
    assert_rows(
        find_connected_groups(frame(edges, "first string, second string")), expected
    )


def test_empty_edge_list_has_no_connected_components(frame):
    assert_rows(find_connected_groups(frame([], "first string, second string")), [])
