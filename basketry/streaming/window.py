"""Mining over a sliding window of recent micro-batches, so that older baskets expire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.jobs.mine import MiningTask
from basketry.streaming.mining import Outputs
from basketry.streaming.source import payload_items, start


def mine_sliding_window(
    stream: DataFrame,
    task: MiningTask,
    window_size: int,
    state_dir: str,
    outputs: Outputs,
    continuous: bool = False,
) -> StreamingQuery:
    """Start a query that mines the latest ``window_size`` micro-batches, including the current one, on each batch.

    ``state_dir`` holds the checkpoint and a ring buffer of ``window_size`` tables. Each batch overwrites the one that
    just expired, so state stays bounded and a retried batch sees the same window. The window size must therefore stay
    the same for a given state directory.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one batch, not {window_size}")
    slot_paths = [
        f"{state_dir}/window-of-{window_size}/slot-{slot}"
        for slot in range(window_size)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(slot_paths[batch_id % window_size])
        window_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            *slot_paths[: batch_id + 1]
        )
        outputs.publish(task, task.mine(window_df), batch_id)

    return start(
        stream.select(payload_items(stream, task.delimiter)),
        process_batch,
        f"{state_dir}/checkpoint",
        continuous,
    )
