"""Readers and writers for results: sorted text files and streaming output in ``batch_id=<id>`` partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.rendering import ITEMSET_PARSE_EXPRS, ResultFormat
from basketry.sources import filesystem

_BATCH_ID = (
    "bigint(regexp_extract(_metadata.file_path, '.*/batch_id=([^/]+)/')) AS batch_id"
)


def write_lines(
    df: DataFrame, result_format: ResultFormat, folder: str, mode: str = "error"
) -> None:
    """Write results as text. Lines are globally sorted when the part files are read in name order."""
    result_format.in_order(df).selectExpr(result_format.line).write.mode(mode).text(
        folder
    )


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch as Parquet. The write is idempotent: a retried batch overwrites its own partition."""
    df.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all ``write_batch`` output with batch_id as the first column. The result is empty if there is none yet."""
    schema = f"batch_id bigint, {schema}"
    if not filesystem.exists(spark, folder):
        return empty_frame(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .selectExpr("batch_id", "* EXCEPT (batch_id)")
    )


def read_batch_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text results of all batches as (batch_id, line)."""
    if not filesystem.exists(spark, folder):
        return empty_frame(spark, "batch_id bigint, line string")
    return spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        _BATCH_ID, "value AS line"
    )


def read_itemset_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the itemset files of all batches into (batch_id, itemset, support_count, support, line).

    The text format has no escaping, so an item containing a comma is parsed as two. Parquet output is unaffected.
    """
    return read_batch_text(spark, folder).selectExpr(
        "batch_id", *ITEMSET_PARSE_EXPRS, "line"
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).selectExpr(
        f"inline(cast(array() AS array<struct<{schema}>>))"
    )
