"""Tests for streaming jobs, including restarts and batch replay. Each delivery is one micro-batch."""

import logging
import os
import random
import time
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketry import (
    MiningTask,
    Outputs,
    Threshold,
    mine_file_stream,
    mine_stream,
    read_stream,
)
from basketry.cli import main
from basketry.functions.rendering import ITEMSET_FORMAT, RULE_FORMAT
from basketry.jobs.convert import load_rule_files
from basketry.operators.mining import STRATEGIES
from basketry.sources.filesystem import list_names
from basketry.sources.results import read_batches
from basketry.sources.scratch import get_checkpoint_folder
from basketry.streaming.agreement import StrategyComparison
from basketry.streaming.daily import DailyItemsets
from basketry.streaming.heavy_pairs import HeavyHitterPairs
from basketry.streaming.mining import (
    REPORT_SCHEMA,
    compute_rule_stability,
    stream_wide_csv,
)
from basketry.streaming.source import payload_items
from basketry.streaming.suggestions import RecommendationStream
from basketry.streaming.watch import RunningSupport
from basketry.streaming.window import mine_sliding_window
from tests import brute
from tests.compare import assert_rows, read_part_lines, collect_rows, write_lines

DELIVERIES = [["a,b", "b, a", "a", "c"], ["", " , "], ["b,c", "a,b,c", ""]]


def parse_deliveries(*deliveries) -> list:
    return [brute.parse(line) for lines in deliveries for line in lines]


def delete_commit(folder: Path, batch_id: int) -> None:
    """Delete a batch's commit to simulate a crash after the sink write, so a restart replays the batch."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (folder / "checkpoint" / "commits" / name).unlink(missing_ok=True)


def run_deliveries(spark, folder: Path, deliveries, start_query) -> None:
    """Run a text stream once for each delivery, then replay the last batch."""
    for batch_id, lines in enumerate(deliveries):
        write_lines(folder / "inbox" / f"{batch_id}.txt", lines)
        start_query(read_stream(spark, str(folder / "inbox"))).awaitTermination()
    delete_commit(folder, len(deliveries) - 1)
    query = start_query(read_stream(spark, str(folder / "inbox")))
    query.awaitTermination()
    assert query.recentProgress[0].batchId == len(deliveries) - 1


def test_batches_are_mined_independently_into_separate_partitions(
    spark, tmp_path, caplog
):
    task = MiningTask(0.5, "rules", 0.6, "vertical")
    outputs = Outputs(*(str(tmp_path / name) for name in ("text", "table", "report")))
    deliveries = [[], *DELIVERIES]
    checkpoint = f"{tmp_path}/checkpoint"
    with caplog.at_level(logging.INFO, "basketry"):
        run_deliveries(
            spark,
            tmp_path,
            deliveries,
            lambda stream: mine_stream(stream, task, checkpoint, outputs),
        )

    batches = enumerate(map(parse_deliveries, deliveries))
    expected_rules = [
        (batch_id, *rule)
        for batch_id, baskets in batches
        for rule in brute.rules(baskets, 0.5, 0.6)
    ]
    assert_rows(read_batches(spark, outputs.table, RULE_FORMAT.schema), expected_rules)
    rules_df = load_rule_files(spark, outputs.text, f"{tmp_path}/rejects").select(
        "batch_id", "antecedent", "consequent"
    )
    assert_rows(rules_df, [rule[:3] for rule in expected_rules])
    assert "batch 0 is empty" in caplog.text
    assert sorted(path.name for path in (tmp_path / "text").iterdir()) == [
        "batch_id=1",
        "batch_id=2",
        "batch_id=3",
    ]
    assert read_part_lines(tmp_path / "text" / "batch_id=2") == []
    expected_report = [
        (0, 0, 0, 0, 0, 0),
        (1, 4, 4, 2, 3, 2),
        (2, 2, 0, 0, 0, 0),
        (3, 3, 2, 1, 7, 7),
    ]
    assert_rows(read_batches(spark, outputs.report, REPORT_SCHEMA), expected_report)
    assert_rows(
        compute_rule_stability(spark, outputs.table).where("batch_count > 1"),
        [(["a"], ["b"], 2, 1, 3, 2 / 3, 1.0)],
    )


def test_continuous_stream_processes_new_files_and_skips_them_on_restart(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    text_dir = tmp_path / "text"
    input_dir.mkdir()
    args = (
        spark,
        str(input_dir),
        MiningTask(1, delimiter="whitespace"),
        f"{tmp_path}/checkpoint",
        Outputs(str(text_dir)),
    )
    query = mine_file_stream(*args, continuous=True)
    try:
        Path(write_lines(tmp_path / "late.txt", ["10 9,", "10\t8"])).rename(
            input_dir / "late.txt"
        )
        while not (tmp_path / "checkpoint" / "commits" / "0").exists():
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    output_paths = sorted(text_dir.rglob("*"))
    mine_file_stream(*args).awaitTermination()
    assert sorted(text_dir.rglob("*")) == output_paths
    assert read_part_lines(text_dir / "batch_id=0") == ["10\tcount=2\tsupport=1.000000"]


def test_max_files_per_trigger_limits_batch_size(spark, tmp_path):
    for item in "ab":
        write_lines(tmp_path / "inbox" / f"{item}.txt", [item])
    itemset_by_batch = {}
    outputs = Outputs(
        listener=lambda batch_id, results: itemset_by_batch.update(
            {batch_id: results.first().itemset}
        )
    )
    stream = read_stream(spark, str(tmp_path / "inbox"), max_files_per_trigger=1)
    mine_stream(
        stream, MiningTask(1, strategy="shrinking"), f"{tmp_path}/checkpoint", outputs
    ).awaitTermination()
    assert (sorted(itemset_by_batch), sorted(itemset_by_batch.values())) == (
        [0, 1],
        [["a"], ["b"]],
    )


@pytest.mark.parametrize("source_format", ["text", "parquet"])
def test_late_arriving_file_with_old_mtime_is_mined_exactly_once(
    spark, tmp_path, source_format
):
    input_dir = tmp_path / "inbox"
    outputs = Outputs(table=f"{tmp_path}/table")
    input_dir.mkdir()
    for item, days_old in (("fresh", 0), ("late", 30), ("next", 0)):
        if source_format == "text":
            write_lines(input_dir / item, [item])
        else:
            pq.write_table(pa.table({"items": [[item]]}), input_dir / item)
        os.utime(input_dir / item, (0, time.time() - days_old * 86_400))
        query = mine_file_stream(
            spark,
            str(input_dir),
            MiningTask(1),
            f"{tmp_path}/state",
            outputs,
            source_format,
        )
        query.awaitTermination()
    mined_df = read_batches(spark, outputs.table, ITEMSET_FORMAT.schema).select(
        "batch_id", "itemset"
    )
    assert_rows(mined_df, [(0, ["fresh"]), (1, ["late"]), (2, ["next"])])


def test_intermediate_results_are_cleaned_up_after_processing_backlog(
    spark, tmp_path, capsys
):
    for i in range(20):
        write_lines(tmp_path / "inbox" / f"{i}.txt", [f"item{i}"])
    before = list_names(spark, get_checkpoint_folder(spark))
    options = (
        f"--min-support 1 --checkpoint {tmp_path}/checkpoint --max-files-per-trigger 1"
    )
    main(["stream", "itemsets", f"{tmp_path}/inbox", *options.split()])
    assert len(set(capsys.readouterr().out.splitlines())) == 40
    assert list_names(spark, get_checkpoint_folder(spark)) == before


def test_strategy_comparison_reports_mismatches(
    spark, basket_frame, monkeypatch, tmp_path
):
    comparison = StrategyComparison(spark, str(tmp_path), 0.5, 1)
    monkeypatch.setitem(
        STRATEGIES, "shrinking", lambda baskets, *_: baskets.no_itemsets()
    )
    comparison.update(basket_frame([]), 0)
    comparison.update(basket_frame([[" a", "b", ""], ["a"]]), 1)
    rule = (["b"], ["a"], 1.0, 1, 0.5)
    matching_strategies = ["horizontal", "vertical"]
    assert_rows(
        comparison.rules(), [(1, strategy, *rule) for strategy in matching_strategies]
    )
    assert_rows(comparison.differences(), [(1, *rule, matching_strategies)])
    assert list_names(spark, f"{tmp_path}/rules") == ["batch_id=1"]


def test_each_wide_csv_is_processed_as_a_new_batch(spark, tmp_path):
    outputs = Outputs(table=str(tmp_path / "table"))
    for batch_id, row in enumerate(["1,0", "0,1"]):
        source = write_lines(tmp_path / f"{batch_id}.csv", ["feat_0,feat_1", row])
        stream_wide_csv(
            spark, source, f"{tmp_path}/work", MiningTask(1), outputs, overwrite=True
        ).awaitTermination()
    assert_rows(
        read_batches(spark, outputs.table, ITEMSET_FORMAT.schema),
        [(0, ["feat_0"], 1, 1.0), (1, ["feat_1"], 1, 1.0)],
    )


def test_payload_column_is_selected_by_schema_only(spark, frame):
    df = frame([("v", "r", None)], "value string, raw_line string, items array<string>")
    for payload_col, items in (("items", None), ("raw_line", ["r"]), ("value", ["v"])):
        assert_rows(df.select(payload_items(df)), [(items,)])
        df = df.drop(payload_col)
    with pytest.raises(ValueError, match="items, raw_line, value"):
        payload_items(df)
    with pytest.raises(ValueError, match="unknown source format"):
        read_stream(spark, "anywhere", "csv")


def test_sliding_window_evicts_old_batches_and_counts_blank_batches(spark, tmp_path):
    task = MiningTask(0.5)
    outputs = Outputs(table=str(tmp_path / "table"))
    run_deliveries(
        spark,
        tmp_path,
        DELIVERIES,
        lambda stream: mine_sliding_window(stream, task, 2, str(tmp_path), outputs),
    )
    windows = [
        parse_deliveries(*DELIVERIES[:1]),
        parse_deliveries(*DELIVERIES[:2]),
        parse_deliveries(*DELIVERIES[1:]),
    ]
    expected = [
        (batch_id, *row)
        for batch_id, window in enumerate(windows)
        for row in brute.itemsets(window, 0.5)
    ]
    assert_rows(read_batches(spark, outputs.table, ITEMSET_FORMAT.schema), expected)


def test_running_support_counts_each_batch_exactly_once(spark, frame, tmp_path):
    watchlist_df = frame(
        enumerate(map(list, ["ab", "ab", "bc", "x"])),
        "watch_id bigint, itemset array<string>",
    )
    running_support = RunningSupport(watchlist_df, str(tmp_path))
    run_deliveries(spark, tmp_path, DELIVERIES, running_support.start)
    assert_rows(running_support.counts(), [(0, 3, 2, 2), (1, 3, 2, 2), (2, 2, 1, 2)])


def test_recommendations_are_emitted_exactly_once(spark, frame, tmp_path):
    rule_sides_schema = "antecedent array<string>, consequent array<string>"
    rules_df = frame(
        [(7, ["a"], ["b"], 0.9)],
        f"rule_id bigint, {rule_sides_schema}, confidence double",
    )
    job = RecommendationStream(rules_df, 0.75, "id", str(tmp_path))
    exprs = ("left(value, 1) AS id", "value")
    run_deliveries(
        spark,
        tmp_path,
        [["1,a", "2,a,b"], ["3,a,a"]],
        lambda stream: job.start(stream.selectExpr(*exprs)),
    )
    assert_rows(job.suggestions(), [(1, "b", 7, 0.9), (3, "b", 7, 0.9)])


def test_late_rows_recompute_itemsets_for_their_event_date(spark, tmp_path):
    job = DailyItemsets(spark, str(tmp_path), Threshold(0.6, floor=2))
    exprs = (
        "try_make_timestamp_ntz(2025, 3, left(value, 1), 23, 30, 0) AS at",
        "substring(value, 3) AS value",
    )
    deliveries = [
        ["1 a", "1 a", "2 c", "2 c", "0 x", "0 x"],
        ["2 ,"],
        ["1 b", "1 b", "1 b", "3 d"],
    ]
    run_deliveries(
        spark,
        tmp_path,
        deliveries,
        lambda stream: job.start(stream.selectExpr(*exprs), "at"),
    )
    first_day, second_day = (datetime(2025, 3, day).date() for day in (1, 2))
    assert_rows(
        job.itemsets(), [(first_day, ["b"], 3, 0.6), (second_day, ["c"], 2, 1.0)]
    )


def test_heavy_hitter_estimates_stay_within_error_bounds_with_few_counters(
    spark, tmp_path
):
    rng = random.Random(18)
    noise = [f"{rng.randrange(40)},{rng.randrange(40)}" for _ in range(900)]
    deliveries = [
        ["early,once", "a,b"],
        noise[:400] + ["a,b"] * 5 + ["c,d"] * 70,
        noise[400:] + ["a,b"] * 120,
    ]
    summary = HeavyHitterPairs(spark, str(tmp_path), error=0.02)
    run_deliveries(spark, tmp_path, deliveries, summary.start)

    exact_counts = brute.subset_counts(parse_deliveries(*deliveries), 2, 2)
    total = sum(map(len, deliveries))
    ((item_a, item_b, estimate, basket_count),) = collect_rows(summary.pairs(0.1))
    assert (item_a, item_b, basket_count) == ("a", "b", total)
    assert exact_counts["a", "b"] - 0.02 * total <= estimate <= exact_counts["a", "b"]
    assert (
        spark.read.parquet(f"{tmp_path}/summary/version=2")
        .where("item_a IS NOT NULL")
        .count()
        == 2
    )


def test_large_basket_in_small_batch_adds_no_pairs_to_summary(
    spark, basket_frame, tmp_path
):
    summary = HeavyHitterPairs(spark, str(tmp_path), error=0.02)
    summary.update(basket_frame([["0", "1"]] * 20 + [["z"]] * 80), 0)
    summary.update(basket_frame([list(map(str, range(2000))), *[["x", "y"]] * 15]), 1)
    assert_rows(summary.pairs(0.1), [("0", "1", 21, 116), ("x", "y", 15, 116)])
    assert (
        spark.read.parquet(f"{tmp_path}/summary/version=1")
        .where("item_a IS NOT NULL")
        .count()
        == 1
    )
