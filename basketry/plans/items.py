"""Preprocessing of basket text before mining: parsing, counting, indexing and trimming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketry.jobs.convert import write_item_index
from basketry.operators.baskets import parse_baskets
from basketry.operators.index import summarize_index
from basketry.operators.levels import trim_baskets
from basketry.operators.ranking import rank_items
from basketry.operators.tuning import profile_baskets, compute_support_thresholds
from basketry.plans import duckdb_sql as sql
from basketry.plans.inputs import DELIMITERS, read_canonical_baskets, read_text_baskets
from basketry.sources.scratch import new_scratch_path
from basketry.sources.tables import read_table

_MEMBERS_SQL = f"""
    WITH members AS (SELECT line_id, store_id, len(items) AS size, unnest(items) AS item FROM ({sql.LINES})),
    counts AS (SELECT item, count(*) AS support_count, (SELECT count(DISTINCT line_id) FROM members) AS n
               FROM members GROUP BY item)"""


def parse_basket_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the non-empty lines of the three text tables into canonical items, using each table's delimiter."""
    parsed = (
        parse_baskets(read_table(spark, sf_dir, name), delimiter).selectExpr(
            f"'{name}' AS source", "line_id", "items"
        )
        for name, delimiter in DELIMITERS.items()
    )
    return reduce(DataFrame.union, parsed)


PARSE_BASKET_LINES_SQL = f"""
    FROM (SELECT 'basket_lines' AS source, line_id, items FROM ({sql.LINES})
          UNION ALL SELECT 'tag_lines', line_id, items FROM ({sql.TAGS})
          UNION ALL SELECT 'visit_lines', line_id, items FROM ({sql.VISITS}))
    WHERE len(items) > 0"""


def support_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each store's minimum basket count and number of frequent items at common minimum support values."""
    min_supports = ["0.05", "0.07", "0.2", "0.45", "1", "1.5", "1000"]
    return compute_support_thresholds(
        read_canonical_baskets(spark, sf_dir, key="store_id"),
        ["store_id"],
        min_supports,
    )


SUPPORT_THRESHOLDS_SQL = f"""{_MEMBERS_SQL},
    demands AS (
        SELECT store_id, min_support, n AS basket_count,
               CASE WHEN n = 0 THEN 0 WHEN min_support::DOUBLE <= 1 THEN ceil(min_support::DOUBLE * n)
                    ELSE ceil(min_support::DOUBLE) END::BIGINT AS min_count
        FROM (SELECT store_id, count(*) FILTER (len(items) > 0) AS n,
                     unnest(['0.05', '0.07', '0.2', '0.45', '1', '1.5', '1000']) AS min_support
              FROM ({sql.LINES}) WHERE store_id IS NOT NULL GROUP BY store_id))
    SELECT demands.*, count(*) FILTER (baskets >= min_count) AS frequent_items
    FROM demands LEFT JOIN (SELECT store_id, count(*) AS baskets FROM members GROUP BY store_id, item) USING (store_id)
    GROUP BY ALL"""


def frequent_item_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the items with at least 0.1% support by support count."""
    return rank_items(read_canonical_baskets(spark, sf_dir), 0.001)


FREQUENT_ITEM_RANKING_SQL = f"""{_MEMBERS_SQL}
    SELECT item, support_count, support_count / n AS support,
           row_number() OVER (ORDER BY support_count DESC, item) AS item_rank
    FROM counts WHERE support_count >= ceil(0.001::DOUBLE * n)"""


def item_basket_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an inverted index from items to baskets and summarize the stored entry for each item."""
    index = write_item_index(
        read_text_baskets(spark, sf_dir),
        "line_id",
        new_scratch_path(spark, "item-index"),
    )
    summary = summarize_index(index, "line_id")
    return summary.withColumnsRenamed(
        {"first_id": "first_line_id", "last_id": "last_line_id"}
    )


ITEM_BASKET_INDEX_SQL = f"""{_MEMBERS_SQL}
    SELECT item, count(*) AS basket_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
           bit_xor(line_id) AS id_xor
    FROM members GROUP BY item"""


def trim_baskets_to_frequent_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep items with at least 2% support, most frequent first, and drop baskets left with fewer than two items."""
    return trim_baskets(read_canonical_baskets(spark, sf_dir), 0.02)


TRIM_BASKETS_TO_FREQUENT_ITEMS_SQL = f"""{_MEMBERS_SQL}
    SELECT line_id, list(item ORDER BY support_count DESC, item) AS items, (size - count(*))::INT AS removed_count
    FROM members JOIN counts USING (item) WHERE support_count >= ceil(0.02::DOUBLE * n)
    GROUP BY line_id, size HAVING count(*) > 1"""


def approximate_basket_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each store's distinct items, distinct pairs and basket sizes as an indicator of mining cost."""
    return profile_baskets(
        read_text_baskets(spark, sf_dir).where("store_id IS NOT NULL"), ["store_id"]
    )
