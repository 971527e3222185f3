"""Streaming item recommendations from stored association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.rule_book import get_confident_item_rules
from basketry.operators.suggestions import RuleRecommender
from basketry.sources.results import read_batches, write_batch
from basketry.streaming.source import payload_items, start


class RecommendationStream:
    """Recommend items missing from each basket using rules that meet ``min_confidence``.

    The checkpoint and output are stored under ``work_dir``.
    """

    def __init__(
        self,
        rules_df: DataFrame,
        min_confidence: float,
        basket_id_col: str,
        work_dir: str,
    ) -> None:
        self._spark: SparkSession = rules_df.sparkSession
        self._suggester = RuleRecommender(
            get_confident_item_rules(rules_df, min_confidence)
        )
        self._basket_id = basket_id_col
        self._folder = work_dir

    def start(
        self, stream: DataFrame, delimiter: str = ",", continuous: bool = False
    ) -> StreamingQuery:
        """Start processing a basket stream. The ``basket_id_col`` column must contain unique integers."""
        items = array_distinct(payload_items(stream, delimiter)).alias("items")
        baskets = stream.select(col(self._basket_id).cast("bigint"), items)
        return start(baskets, self.update, f"{self._folder}/checkpoint", continuous)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            self._suggester.suggest(batch_df, self._basket_id),
            f"{self._folder}/suggestions",
            batch_id,
        )

    def suggestions(self) -> DataFrame:
        """Return all recommendations so far as (``basket_id_col``, item, rule_id, confidence)."""
        schema = (
            f"{self._basket_id} bigint, item string, rule_id bigint, confidence double"
        )
        return read_batches(self._spark, f"{self._folder}/suggestions", schema).drop(
            "batch_id"
        )
