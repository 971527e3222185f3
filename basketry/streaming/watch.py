"""Running support counts for a watchlist of itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.joins import lookup_join
from basketry.operators.support import ItemsetCounter
from basketry.sources.scratch import store
from basketry.sources.snapshots import SnapshotTable
from basketry.streaming.source import payload_items, start

_SCHEMA = (
    "watch_id bigint, support_count bigint, batch_count bigint, last_batch_id bigint"
)


class RunningSupport:
    """Track support counts for a ``watchlist`` of (watch_id, itemset) rows, with itemsets in canonical form.

    The checkpoint and counts are stored under ``state_dir``.
    """

    def __init__(self, watchlist: DataFrame, state_dir: str) -> None:
        self._folder = state_dir
        self._watched = store(watchlist.select("watch_id", "itemset"))
        self._counter = ItemsetCounter(self._watched.frame)
        self._table = SnapshotTable(
            watchlist.sparkSession, f"{state_dir}/counts", _SCHEMA
        )

    def start(
        self, stream: DataFrame, delimiter: str = ",", continuous: bool = False
    ) -> StreamingQuery:
        baskets = stream.select(payload_items(stream, delimiter))
        return start(baskets, self.update, f"{self._folder}/checkpoint", continuous)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's counts into the snapshot that precedes ``batch_id``."""
        itemset_counts = self._counter.count(batch_df).where("support_count > 0")
        increments = lookup_join(
            self._watched.frame, itemset_counts, ["itemset"]
        ).selectExpr(
            "watch_id",
            "support_count",
            "1L AS batch_count",
            f"{batch_id}L AS last_batch_id",
        )
        totals = (
            self._table.read(before=batch_id)
            .unionByName(increments)
            .groupBy("watch_id")
            .agg(
                expr("sum(support_count) AS support_count"),
                expr("sum(batch_count) AS batch_count"),
                expr("max(last_batch_id) AS last_batch_id"),
            )
        )
        self._table.write(totals, batch_id)

    def counts(self) -> DataFrame:
        """Return the support count, batch count and last batch ID for each watchlist entry matched so far."""
        return self._table.read()
