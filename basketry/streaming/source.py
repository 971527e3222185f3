"""Helpers for reading basket files as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.items import split_items, strip_items
from basketry.operators.records import RECORD_SCHEMA
from basketry.sources.scratch import temporary_checkpoints

SOURCE_SCHEMAS = {"text": "value string", "parquet": RECORD_SCHEMA}
PAYLOAD_COLUMNS = ("items", "raw_line", "value")

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    source_dir: str,
    source_format: str = "text",
    schema: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Recursively stream ``text`` or ``parquet`` files from a directory. Parquet defaults to the basket record schema.

    Each file is read once, regardless of age. A micro-batch includes all pending files, or the oldest
    ``max_files_per_trigger``. To make a set of files arrive together, move them in as a single directory.
    """
    if source_format not in SOURCE_SCHEMAS:
        raise ValueError(
            f"unknown source format {source_format!r}; choose one of {', '.join(SOURCE_SCHEMAS)}"
        )
    if max_files_per_trigger is not None and max_files_per_trigger < 1:
        raise ValueError(
            f"a micro-batch needs at least one file, not {max_files_per_trigger}"
        )
    reader = spark.readStream.format(source_format).schema(
        schema or SOURCE_SCHEMAS[source_format]
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).load(
        source_dir
    )


def get_payload_column(stream: DataFrame) -> str:
    """Return the name of the basket column: the first of ``PAYLOAD_COLUMNS`` present in the stream."""
    matching_columns = [name for name in PAYLOAD_COLUMNS if name in stream.columns]
    if not matching_columns:
        raise ValueError(
            f"a basket stream needs one of the columns {', '.join(PAYLOAD_COLUMNS)}"
        )
    return matching_columns[0]


def payload_items(stream: DataFrame, delimiter: str = ",") -> Column:
    """Parse the payload into a column of trimmed ``items``. Select it before ``start`` to enable column pruning."""
    payload = get_payload_column(stream)
    return (
        strip_items(payload) if payload == "items" else split_items(payload, delimiter)
    ).alias("items")


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    continuous: bool,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. Unless ``continuous``, stop after processing the available files.

    Intermediate results are deleted after each micro-batch, so the stream can run indefinitely.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer if continuous else writer.trigger(availableNow=True)).start()
