"""Batch mining jobs with file input and output."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.items import validate_delimiter
from basketry.functions.rendering import ITEMSET_FORMAT, RULE_FORMAT, ResultFormat
from basketry.functions.thresholds import (
    Threshold,
    validate_min_confidence,
    validate_min_support,
)
from basketry.jobs.convert import wide_csv_to_text
from basketry.operators.baskets import Baskets
from basketry.operators.mining import (
    DEFAULT_STRATEGY,
    MiningResult,
    validate_strategy,
    mine,
)
from basketry.sources import filesystem
from basketry.sources.inputs import read_text_baskets
from basketry.sources.results import write_lines
from basketry.sources.scratch import Materialized, store

MODES = {"itemsets": ITEMSET_FORMAT, "rules": RULE_FORMAT}


@dataclass(frozen=True)
class MiningTask:
    """Mining configuration for a batch job or each micro-batch. Settings are validated before any job runs.

    Attributes:
        min_support: a fraction of the non-empty baskets if at most 1, otherwise an absolute basket count.
        mode: ``itemsets`` or ``rules``.
        min_confidence: between 0 and 1; required for rules.
        strategy: ``horizontal``, ``shrinking`` or ``vertical``.
        delimiter: the item separator, either a literal string or the keyword ``whitespace``.
        min_count: the minimum support count of a frequent itemset, regardless of input size.
    """

    min_support: float
    mode: str = "itemsets"
    min_confidence: float | None = None
    strategy: str = DEFAULT_STRATEGY
    delimiter: str = ","
    min_count: int = 1

    def __post_init__(self) -> None:
        validate_min_support(self.min_support)
        validate_strategy(self.strategy)
        validate_delimiter(self.delimiter)
        if self.mode not in MODES:
            raise ValueError(
                f"unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )
        if self.min_confidence is not None:
            validate_min_confidence(self.min_confidence)
        elif self.mode == "rules":
            raise ValueError("mining rules needs a minimum confidence")

    @property
    def format(self) -> ResultFormat:
        return MODES[self.mode]

    @property
    def threshold(self) -> Threshold:
        return Threshold(self.min_support, self.min_count)

    def mine(self, baskets: DataFrame) -> MiningResult:
        return mine(Baskets(baskets), self.threshold, self.strategy)

    def results(self, mined: MiningResult) -> DataFrame:
        """Return the itemsets or rules, depending on ``mode``."""
        return (
            mined.rules(self.min_confidence)
            if self.mode == "rules"
            else mined.itemsets.spread(mined.itemsets.rows)
        )

    def stored_results(self, mined: MiningResult) -> Materialized:
        """Return the itemsets or rules, materialized for repeated reads."""
        return store(self.results(mined)) if self.mode == "rules" else mined.itemsets


def mine_text_files(
    spark: SparkSession, source: str, task: MiningTask, output: str | None = None
) -> DataFrame:
    """Mine basket text and return the sorted results with a ``line`` column.

    If ``output`` is given, also write the lines to that directory, which must not already exist.
    """
    if output is not None:
        filesystem.require_absent(spark, output)
    materialized = task.stored_results(
        task.mine(read_text_baskets(spark, source, task.delimiter))
    )
    results = materialized.spread(materialized.rows)
    if output is not None:
        write_lines(results, task.format, output)
    return task.format.with_line(task.format.in_order(results))


def mine_wide_csv(
    spark: SparkSession,
    source: str,
    text_path: str,
    task: MiningTask,
    output: str | None = None,
    with_label: bool = False,
) -> DataFrame:
    """Convert wide CSV to basket text in the new directory ``text_path``, then mine it with ``mine_text_files``."""
    if output is not None:
        filesystem.require_absent(spark, output)
    wide_csv_to_text(spark, source, text_path, with_label)
    return mine_text_files(spark, text_path, replace(task, delimiter=","), output)
