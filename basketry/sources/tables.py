"""Readers for Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession

from basketry.sources import filesystem
from basketry.sources.scratch import Materialized, measure

_MIN_REPARTITION_BYTES = 1 << 20
_BYTES_PER_CORE = 2 << 20
_MAX_MEASURED_BYTES = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, such as text parsing.

    Spark reads a few megabytes in a single task, so a table of that size is repartitioned across all cores. A table
    large enough to use them all keeps its input partitioning.
    """
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = filesystem.size_of(spark, f"{folder}/{name}.parquet")
    return (
        df.repartition(num_cores)
        if _MIN_REPARTITION_BYTES < size_bytes < num_cores * _BYTES_PER_CORE
        else df
    )


def read_lookup(
    spark: SparkSession, folder: str, name: str, *columns: Column | str
) -> Materialized:
    """Read columns for a lookup join without checkpointing. Large tables are marked non-broadcastable without a scan."""
    df = read_table(spark, folder, name).select(*columns)
    if filesystem.size_of(spark, f"{folder}/{name}.parquet") > _MAX_MEASURED_BYTES:
        return Materialized(df, rows=sys.maxsize, size=sys.maxsize, measures={})
    return measure(df)
