"""Inverted index (vertical layout) mapping each item to the baskets that contain it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def build_inverted_index(baskets: DataFrame, basket_id: str) -> DataFrame:
    """Return one (item, ``basket_id``) row per distinct item in each basket, sorted by item within partitions.

    There is no shuffle, so very frequent items cause no skew. In Parquet the sorted item column compresses well,
    and a filter on one item skips most of each file.
    """
    exploded = baskets.selectExpr(
        "explode(array_distinct(items)) AS item", basket_id
    ).where("item IS NOT NULL")
    return exploded.sortWithinPartitions("item")


def summarize_index(index: DataFrame, basket_id: str, key: str = "item") -> DataFrame:
    """Return basket_count, first_id, last_id and id_xor (a checksum for comparing sets of baskets) per ``key``."""
    return index.groupBy(key).agg(
        expr("count(*) AS basket_count"),
        expr(f"min({basket_id}) AS first_id"),
        expr(f"max({basket_id}) AS last_id"),
        expr(f"bit_xor({basket_id}) AS id_xor"),
    )
