"""Readers for basket files: text with one basket per line, and wide CSV with one column per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.items import split_items


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a folder, into a ``value`` column."""
    return spark.read.text(path, recursiveFileLookup=True)


def read_text_baskets(
    spark: SparkSession, path: str, delimiter: str = ","
) -> DataFrame:
    """Parse each line into an ``items`` array of trimmed values, ready for mining."""
    items_col = split_items("value", delimiter)
    return read_lines(spark, path).select(items_col.alias("items"))


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header as string columns, avoiding a schema inference pass.

    A file whose header differs from the first one's fails the job rather than being read into the wrong columns.
    """
    return spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, recursiveFileLookup=True
    )
