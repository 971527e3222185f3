"""Command-line interface: ``python -m basketry <command>``."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Sequence
from dataclasses import fields
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from basketry.jobs.convert import text_to_records, wide_csv_to_text
from basketry.jobs.mine import MODES, MiningTask, mine_text_files
from basketry.operators.mining import DEFAULT_STRATEGY, STRATEGIES
from basketry.sources import filesystem
from basketry.streaming.mining import Outputs, mine_file_stream
from basketry.streaming.source import SOURCE_SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The master, application name and other Spark settings come from ``spark-submit``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _run_to_text(options: argparse.Namespace) -> None:
    wide_csv_to_text(
        _get_spark_session(),
        options.source,
        options.output,
        options.with_label,
        options.overwrite,
    )


def _run_to_records(options: argparse.Namespace) -> None:
    text_to_records(
        _get_spark_session(),
        options.source,
        options.output,
        options.delimiter,
        options.overwrite,
    )


def _run_mine(options: argparse.Namespace) -> None:
    task = _build_mining_task(options)
    results = mine_text_files(
        _get_spark_session(), options.source, task, options.output
    )
    if options.output is None:
        _print_lines(results)


def _run_stream(options: argparse.Namespace) -> None:
    task = _build_mining_task(options)
    listener = None if options.output or options.table else _print_batch
    outputs = Outputs(options.output, options.table, options.report, listener)
    query = mine_file_stream(
        _get_spark_session(),
        options.source,
        task,
        options.checkpoint,
        outputs,
        options.format,
        options.continuous,
        options.max_files_per_trigger,
    )
    stop_requested = threading.Event()
    if options.continuous:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_requested.set())
    while not query.awaitTermination(timeout=1):
        if stop_requested.is_set():
            query.stop()


def _run_analyze(options: argparse.Namespace) -> None:
    try:
        analysis = resolve_name(f"basketry.plans.{options.analysis}")
    except AttributeError:
        analysis = None
    if not callable(analysis):
        raise ValueError(f"basketry.plans has no analysis {options.analysis!r}")
    spark = _get_spark_session()
    filesystem.require_absent(spark, options.output)
    analysis(spark, options.tables).write.parquet(options.output)


def _build_mining_task(options: argparse.Namespace) -> MiningTask:
    return MiningTask(
        **{field.name: getattr(options, field.name) for field in fields(MiningTask)}
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()


def _print_batch(batch_id: int, results: DataFrame) -> None:
    print(f"# batch {batch_id}")
    _print_lines(results)


def _print_lines(results: DataFrame) -> None:
    for row in results.select("line").toLocalIterator():
        print(row.line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketry", description="Frequent itemsets and association rules on Spark."
    )
    commands = parser.add_subparsers(required=True)
    to_text = commands.add_parser(
        "to-text", help="turn wide CSV features into basket text"
    )
    to_records = commands.add_parser(
        "to-records", help="turn basket text into Parquet basket records"
    )
    mine = commands.add_parser("mine", help="mine basket text")
    stream = commands.add_parser(
        "stream", help="mine each micro-batch of the files that land in a folder"
    )

    for command in (mine, stream):
        command.add_argument("mode", choices=MODES, help="what to find")
        command.add_argument(
            "--min-support",
            type=float,
            required=True,
            help="a share up to 1, else a basket count",
        )
        command.add_argument(
            "--min-confidence", type=float, help="from 0 to 1; needed for rules"
        )
        command.add_argument(
            "--min-count",
            type=int,
            default=1,
            help="the fewest baskets that are ever enough",
        )
        command.add_argument(
            "--strategy", type=str.lower, choices=STRATEGIES, default=DEFAULT_STRATEGY
        )
        command.add_argument(
            "--output",
            help="a folder for the result lines, which are otherwise printed",
        )
    for command, run in (
        (to_text, _run_to_text),
        (to_records, _run_to_records),
        (mine, _run_mine),
        (stream, _run_stream),
    ):
        command.set_defaults(run=run)
        command.add_argument("source", help="the file or folder to read")
    for command in (to_text, to_records):
        command.add_argument("output", help="the folder to write")
        command.add_argument(
            "--overwrite", action="store_true", help="replace the folder if it exists"
        )
    for command in (to_records, mine, stream):
        command.add_argument(
            "--delimiter", default=",", help="a literal text, or the word whitespace"
        )
    to_text.add_argument(
        "--with-label", action="store_true", help="add the target column as an item"
    )
    stream.add_argument(
        "--format",
        choices=SOURCE_SCHEMAS,
        default="text",
        help="what kind of files land",
    )
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the stream keeps its progress",
    )
    stream.add_argument("--table", help="a folder for the results as Parquet")
    stream.add_argument("--report", help="a folder for each micro-batch's figures")
    stream.add_argument(
        "--max-files-per-trigger", type=int, help="the most files in one micro-batch"
    )
    stream.add_argument(
        "--continuous",
        action="store_true",
        help="wait for more files until interrupted",
    )

    analyze = commands.add_parser("analyze", help="run a ready-made analysis")
    analyze.set_defaults(run=_run_analyze)
    analyze.add_argument(
        "analysis", help="its module and name, such as receipts.pair_support"
    )
    analyze.add_argument("tables", help="the folder of Parquet tables to read")
    analyze.add_argument("output", help="the Parquet folder to write")
    return parser
