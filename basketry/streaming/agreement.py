"""Compare all mining strategies on a stream to verify on live data that they are interchangeable."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.rendering import RULE_FORMAT
from basketry.functions.thresholds import validate_min_confidence, validate_min_support
from basketry.operators.mining import STRATEGIES, mine_rules
from basketry.operators.rules import RULE_COLUMNS
from basketry.sources.results import batch_folder, read_batches
from basketry.sources.scratch import store_table
from basketry.streaming.source import start

log = logging.getLogger(__name__)


class StrategyComparison:
    """Mines each micro-batch with every strategy. ``folder`` holds the checkpoint, the rules and their differences."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_support: float,
        min_confidence: float,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._limits = validate_min_support(min_support), validate_min_confidence(
            min_confidence
        )

    def start(self, stream_df: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start the query on a stream of raw ``items``, which each strategy cleans independently."""
        return start(
            stream_df.select("items"),
            self.update,
            f"{self._folder}/checkpoint",
            continuous,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Mine a micro-batch with every strategy and compare the rules. Empty batches are logged and write no output."""
        if batch_df.isEmpty():
            log.info("batch %d is empty", batch_id)
            return
        strategy_dfs = {
            name: mine_rules(batch_df, *self._limits, name) for name in STRATEGIES
        }
        labelled_df = reduce(
            DataFrame.union,
            (
                strategy_dfs[name].select(lit(name).alias("strategy"), "*")
                for name in strategy_dfs
            ),
        )
        rules = store_table(
            labelled_df, batch_folder(f"{self._folder}/rules", batch_id), "overwrite"
        )
        found_by_col = expr("sort_array(collect_list(strategy)) AS found_by")
        comparison_df = (
            rules.spread(rules.rows).groupBy(*RULE_COLUMNS).agg(found_by_col)
        )
        mismatched_df = comparison_df.where(col("found_by") != lit(sorted(STRATEGIES)))
        differences = store_table(
            mismatched_df,
            batch_folder(f"{self._folder}/differences", batch_id),
            "overwrite",
        )
        if differences.rows:
            log.warning(
                "batch %d: the miners differ in %d rules", batch_id, differences.rows
            )

    def rules(self) -> DataFrame:
        """Return all mined rules with their batch_id and strategy."""
        return read_batches(
            self._spark,
            f"{self._folder}/rules",
            f"strategy string, {RULE_FORMAT.schema}",
        )

    def differences(self) -> DataFrame:
        """Return mismatched rules with their batch_id and the strategies that produced them (``found_by``).

        A rule is mismatched unless every strategy produced it exactly once with identical metrics.
        """
        return read_batches(
            self._spark,
            f"{self._folder}/differences",
            f"{RULE_FORMAT.schema}, found_by array<string>",
        )
