"""Tests for intermediate storage, snapshot tables, and the rule and itemset tables built on them."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from basketry.jobs.maintain import ItemsetTable, RuleTable
from basketry.sources import scratch
from basketry.sources.filesystem import ManagedFolders
from basketry.sources.snapshots import SnapshotTable
from tests import brute
from tests.compare import assert_rows

RULE_SIDES_SCHEMA = "antecedent array<string>, consequent array<string>"


def test_store_collects_metrics_and_writes_to_checkpoint_folder(spark):
    folder = Path(urlparse(scratch.get_checkpoint_folder(spark)).path)
    before = set(folder.glob("rdd-*"))
    stored = scratch.store(
        spark.range(5).selectExpr("array(repeat('x', 1000)) AS items"),
        longest="max(size(items))",
    )
    assert (stored.rows, stored.measures) == (5, {"longest": 1})
    assert 5000 < stored.size < 6000
    assert set(folder.glob("rdd-*")) - before
    assert folder.is_relative_to(
        urlparse(spark.conf.get(scratch.CHECKPOINT_SETTING, str(folder))).path
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_is_cleaned_up_on_exit(spark):
    with scratch.workspace(spark) as workspace:
        data_file = Path(
            urlparse(workspace.store(spark.range(3)).frame.inputFiles()[0]).path
        )
        assert data_file.exists()
    assert not data_file.exists()


def test_release_preserves_preexisting_folder(spark, tmp_path):
    folders = ManagedFolders(spark)
    folders.make(str(tmp_path))
    folders.release(str(tmp_path))
    assert tmp_path.exists()


def test_read_returns_latest_complete_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert_rows(table.read(), [])
    SnapshotTable(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    (tmp_path / "version=11").mkdir()
    for version in (1, 2, 10):
        table.write(spark.range(version, version + 1), version)
    assert_rows(table.read(), [(10,)])
    assert_rows(table.read(before=10), [(2,)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=10",
        "version=11",
        "version=2",
    ]


def test_repeated_upsert_leaves_rules_unchanged(spark, frame, tmp_path):
    existing = [
        (1, ["a"], ["b"], 0.1),
        (2, [" a"], ["b", "b"], 0.2),
        (3, ["x"], ["y"], None),
        (4, ["x"], None, 0.5),
    ]
    mined_df = frame(
        [(["a"], ["b"], 0.9), (["b"], ["a"], 0.8)],
        f"{RULE_SIDES_SCHEMA}, confidence double",
    )
    expected = [
        (["a"], ["b"], 2, 0.9),
        (["b"], ["a"], None, 0.8),
        (["x"], ["y"], 3, None),
    ]
    table = RuleTable(spark, str(tmp_path))
    table.create(
        frame(existing, f"rule_id bigint, {RULE_SIDES_SCHEMA}, confidence double")
    )
    for actions in (["updated", "inserted", "kept"], ["updated", "updated", "kept"]):
        table.upsert(mined_df)
        assert_rows(
            table.rules(),
            [(*rule, action) for rule, action in zip(expected, actions, strict=True)],
        )


@pytest.mark.parametrize(
    ("history", "delivery"),
    [
        (brute.random_baskets(16), brute.random_baskets(17, 40, "xjyiabc")),
        ([], [list("ab"), ["a"]]),
        ([list("ab"), ["a"]], [None]),
    ],
    ids=["a shifted mix", "no history", "a blank delivery"],
)
def test_incremental_update_matches_full_recompute_and_is_idempotent(
    spark, basket_frame, tmp_path, history, delivery
):
    table = ItemsetTable(spark, str(tmp_path), 0.1)
    table.create(basket_frame(history), [1])
    for _ in range(2):
        table.apply(basket_frame(delivery), 2, basket_frame(history))
    old, new = (
        {row[0] for row in brute.itemsets(baskets, 0.1)}
        for baskets in (history, history + delivery)
    )
    changes = {"added": new - old, "removed": old - new, "stayed": old & new}
    assert_rows(
        table.itemsets(),
        [(itemset, brute.count(history + delivery, itemset)) for itemset in new],
    )
    expected = [
        (
            itemset,
            change,
            brute.count(history, itemset),
            brute.count(history + delivery, itemset),
        )
        for change, itemsets in changes.items()
        for itemset in itemsets
    ]
    assert_rows(table.changes(), expected)


def test_update_with_single_large_basket_does_not_enumerate_all_subsets(
    spark, basket_frame, tmp_path
):
    history = [["0"]] * 6 + [["0", "1"]] * 4
    delivery = [[str(i) for i in range(200)]]
    table = ItemsetTable(spark, str(tmp_path), 0.45)
    table.create(basket_frame(history), [1])
    table.apply(basket_frame(delivery), 2, basket_frame(history))
    assert_rows(table.itemsets(), [(["0"], 11), (["1"], 5), (["0", "1"], 5)])


def test_out_of_order_batch_is_merged_exactly_once(spark, basket_frame, tmp_path):
    first = [["a"]] * 3
    second = [["b"]] * 5
    third = [["a", "c"]] * 2
    table = ItemsetTable(spark, str(tmp_path), 0.4)
    table.create(basket_frame(first), [1])
    assert table.apply(basket_frame(third), 3, basket_frame(first))
    assert table.apply(basket_frame(second), 2, basket_frame(first + third))
    reopened = ItemsetTable(spark, str(tmp_path), 0.4)
    assert not any(
        reopened.apply(basket_frame(second), batch_id, basket_frame([]))
        for batch_id in (1, 2, 3)
    )
    assert_rows(reopened.itemsets(), [(["a"], 5), (["b"], 5)])
