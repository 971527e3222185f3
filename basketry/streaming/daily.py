"""Daily frequent itemsets that stay exact regardless of late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.subsets import explode_if_min_size
from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets
from basketry.operators.mining import mine
from basketry.sources.snapshots import SnapshotTable
from basketry.streaming.source import payload_items, start


class DailyItemsets:
    """Maintains daily frequent itemsets by archiving baskets by day and recomputing the days in each micro-batch.

    A late basket can make any itemset of its day frequent or infrequent, so daily aggregates would not be enough.
    ``folder`` holds the checkpoint, the archive and the results. Dates are stored as days since the Unix epoch.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: Threshold) -> None:
        self._folder = folder
        self._archive = f"{folder}/baskets"
        self._threshold = threshold
        schema = "day int, itemset array<string>, support_count bigint, support double"
        self._table = SnapshotTable(spark, f"{folder}/itemsets", schema)

    def start(
        self,
        stream_df: DataFrame,
        event_time_col: str,
        delimiter: str = ",",
        continuous: bool = False,
    ) -> StreamingQuery:
        """Start the query, deriving each basket's day from ``event_time_col``. Rows with a null event time are dropped."""
        items_col = explode_if_min_size(payload_items(stream_df, delimiter), 1).alias(
            "items"
        )
        baskets_df = stream_df.dropna(subset=[event_time_col]).select(
            unix_date(to_date(event_time_col)).alias("day"), items_col
        )
        return start(baskets_df, self.update, f"{self._folder}/checkpoint", continuous)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self._add_to_archive(batch_df, batch_id)
        if not affected_days:
            return
        reader = batch_df.sparkSession.read.schema(
            "items array<string>, day int, batch_id bigint"
        )
        baskets_df = reader.option("basePath", self._archive).parquet(
            *(f"{self._archive}/day={day}" for day in affected_days)
        )
        recomputed_df = mine(
            Baskets(baskets_df, by=["day"]), self._threshold
        ).itemsets.frame
        unchanged_df = self._table.read(before=batch_id).where(
            ~col("day").isin(affected_days)
        )
        self._table.write(unchanged_df.unionByName(recomputed_df), batch_id)

    def itemsets(self) -> DataFrame:
        """Return the current results as (day, itemset, support_count, support)."""
        return self._table.read().withColumn("day", date_from_unix_date("day"))

    def _add_to_archive(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Archive a micro-batch and return its distinct days. A retried batch overwrites its own partitions.

        Collecting the days to the driver is safe because there is at most one value per calendar date.
        """
        observation = Observation()
        observed_df = batch_df.observe(
            observation, expr("collect_set(day) AS days")
        ).selectExpr("*", f"{batch_id}L AS batch_id")
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch_id").parquet(self._archive)
        return sorted(observation.get["days"])
