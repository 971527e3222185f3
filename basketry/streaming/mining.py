"""Stateless stream mining: thresholds and supports are computed independently for each micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.rendering import RULE_FORMAT
from basketry.jobs.convert import text_to_records, wide_csv_to_text
from basketry.jobs.mine import MiningTask
from basketry.operators.mining import MiningResult
from basketry.sources.results import (
    batch_folder,
    read_batches,
    write_batch,
    write_lines,
)
from basketry.sources.scratch import store_table
from basketry.streaming.source import payload_items, read_stream, start

log = logging.getLogger(__name__)

REPORT_SCHEMA = "line_count bigint, basket_count bigint, min_count bigint, itemset_count bigint, rule_count bigint"


@dataclass(frozen=True)
class Outputs:
    """Optional sinks for micro-batch results. Output directories are partitioned as ``batch_id=<id>``.

    Attributes:
        text: Directory for the sorted text output.
        table: Directory for the typed results, in Parquet format.
        report: Directory for input and output metrics, with one ``REPORT_SCHEMA`` row per batch.
        listener: Callback that receives the batch ID and the sorted results with a ``line`` column. It must consume
            the results before returning.
    """

    text: str | None = None
    table: str | None = None
    report: str | None = None
    listener: Callable[[int, DataFrame], None] | None = None

    def publish(self, task: MiningTask, mined: MiningResult, batch_id: int) -> None:
        """Write a micro-batch's results to all configured sinks, overwriting output from any previous attempt."""
        if self.table:
            stored = store_table(
                task.results(mined),
                batch_folder(self.table, batch_id),
                mode="overwrite",
            )
        else:
            stored = task.stored_results(mined)
        results = stored.spread(stored.rows)
        if self.text:
            write_lines(
                results,
                task.format,
                batch_folder(self.text, batch_id),
                mode="overwrite",
            )
        self.note(task, mined, batch_id, stored.rows if task.mode == "rules" else 0)
        if self.listener:
            self.listener(
                batch_id, task.format.with_line(task.format.in_order(results))
            )
        log.info(
            "batch %d: %d %s from %d baskets",
            batch_id,
            stored.rows,
            task.mode,
            mined.baskets.count,
        )

    def note(
        self, task: MiningTask, mined: MiningResult, batch_id: int, rule_count: int = 0
    ) -> None:
        """Write a micro-batch's metrics to the report, if one is configured."""
        if self.report:
            metrics = mined.baskets.frame.selectExpr(
                "count(*) AS line_count",
                f"{mined.baskets.count}L AS basket_count",
                f"{task.threshold.count(mined.baskets.count)}L AS min_count",
                f"{mined.itemsets.rows}L AS itemset_count",
                f"{rule_count}L AS rule_count",
            )
            write_batch(metrics, self.report, batch_id)


def mine_stream(
    stream: DataFrame,
    task: MiningTask,
    checkpoint_dir: str,
    outputs: Outputs,
    continuous: bool = False,
) -> StreamingQuery:
    """Start mining a stream with baskets in an ``items``, ``raw_line`` or ``value`` column.

    An empty micro-batch is logged and reported, but creates no result directory. A micro-batch containing only blank
    lines creates an empty result directory.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mined = task.mine(batch_df)
        if not mined.baskets.count and batch_df.isEmpty():
            log.info("batch %d is empty", batch_id)
            outputs.note(task, mined, batch_id)
        else:
            outputs.publish(task, mined, batch_id)

    return start(
        stream.select(payload_items(stream, task.delimiter)),
        process_batch,
        checkpoint_dir,
        continuous,
    )


def mine_file_stream(
    spark: SparkSession,
    source_dir: str,
    task: MiningTask,
    checkpoint_dir: str,
    outputs: Outputs,
    source_format: str = "text",
    continuous: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start mining text files or Parquet basket records as they arrive in a directory.

    If ``max_files_per_trigger`` is set, a backlog is processed in micro-batches of that many files, oldest first.
    """
    stream = read_stream(
        spark, source_dir, source_format, max_files_per_trigger=max_files_per_trigger
    )
    return mine_stream(stream, task, checkpoint_dir, outputs, continuous)


def stream_wide_csv(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    task: MiningTask,
    outputs: Outputs,
    with_label: bool = False,
    overwrite: bool = False,
) -> StreamingQuery:
    """Convert wide CSV to basket text, then to Parquet records, and start mining the records.

    The text, records and checkpoint are stored under ``work_dir``. With ``overwrite``, a new export replaces the
    previous text and records and is processed as the next micro-batch.
    """
    text_dir = f"{work_dir}/text"
    records_dir = f"{work_dir}/records"
    wide_csv_to_text(spark, source_path, text_dir, with_label, overwrite)
    text_to_records(spark, text_dir, records_dir, overwrite=overwrite)
    return mine_file_stream(
        spark, records_dir, task, f"{work_dir}/checkpoint", outputs, "parquet"
    )


def compute_rule_stability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each rule's batch count, first and last batch ID, and confidence range from an ``Outputs.table`` sink."""
    return (
        read_batches(spark, table_dir, RULE_FORMAT.schema)
        .groupBy("antecedent", "consequent")
        .agg(
            expr("count(*) AS batch_count"),
            expr("min(batch_id) AS first_batch_id"),
            expr("max(batch_id) AS last_batch_id"),
            expr("min(confidence) AS min_confidence"),
            expr("max(confidence) AS max_confidence"),
        )
    )
