"""Shared readers that load input tables as baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.items import parse_items, split_items
from basketry.operators.baskets import clean_baskets
from basketry.sources.tables import read_repartitioned, read_table

DELIMITERS = {"basket_lines": ",", "tag_lines": "|", "visit_lines": "whitespace"}


def read_text_baskets(
    spark: SparkSession, tables_dir: str, name: str = "basket_lines"
) -> DataFrame:
    """Read a basket text table and split each line into the trimmed ``items`` that the miners expect."""
    return (
        read_repartitioned(spark, tables_dir, name)
        .withColumn("items", split_items("value", DELIMITERS[name]))
        .drop("value")
    )


def read_canonical_baskets(
    spark: SparkSession,
    tables_dir: str,
    name: str = "basket_lines",
    key: str = "line_id",
) -> DataFrame:
    """Read a basket text table and return the ``key`` column with deduplicated, sorted ``items``."""
    return read_repartitioned(spark, tables_dir, name).select(
        key, parse_items("value", DELIMITERS[name]).alias("items")
    )


def read_watched_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return watch_id and the canonical itemset for each non-empty watch list entry."""
    return clean_baskets(read_table(spark, tables_dir, "watch_itemsets"), "itemset")
