"""Queries over the configured orders in basket_records, stored in the Parquet format that streaming jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.items import strip_items
from basketry.functions.thresholds import Threshold
from basketry.jobs.convert import audit_records
from basketry.operators.baskets import Baskets, clean_baskets
from basketry.operators.mining import STRATEGIES, mine
from basketry.plans import duckdb_sql as sql
from basketry.sources.scratch import new_scratch_path
from basketry.sources.tables import read_repartitioned


def normalize_basket_arrays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each record's items, recompute item_count and drop empty baskets."""
    cleaned_df = clean_baskets(read_repartitioned(spark, sf_dir, "basket_records"))
    return cleaned_df.selectExpr(
        "drop_no", "transaction_id", "items", "bigint(size(items)) AS item_count"
    )


NORMALIZE_BASKET_ARRAYS_SQL = f"""
    SELECT drop_no, transaction_id, items, len(items) AS item_count FROM ({sql.RECORDS}) WHERE len(items) > 0"""


def basket_record_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine records that are not valid converter output and count validation errors per delivery."""
    return audit_records(
        read_repartitioned(spark, sf_dir, "basket_records"),
        new_scratch_path(spark, "faulty-records"),
        ["drop_no"],
    )


BASKET_RECORD_AUDIT_SQL = f"""
    SELECT drop_no, count(*) AS row_count, count(*) FILTER (fault = 1) AS null_items,
           count(*) FILTER (fault = 2) AS void_elements, count(*) FILTER (fault = 3) AS wrong_count,
           count(*) FILTER (fault = 4) AS wrong_line, count(*) FILTER (fault IS NULL) AS sound,
           count(*) - count(DISTINCT transaction_id) AS repeated_ids
    FROM (SELECT *, CASE WHEN items IS NULL THEN 1 WHEN len([item FOR item IN items IF item <> '']) < len(items) THEN 2
                         WHEN item_count IS DISTINCT FROM len(items) THEN 3
                         WHEN items IS DISTINCT FROM {sql.record_items_sql("raw_line")} THEN 4 END AS fault
          FROM basket_records)
    GROUP BY drop_no"""


def itemsets_by_strategy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the itemsets found by each of the three strategies at 30% minimum support. The results must match."""
    baskets = Baskets(
        read_repartitioned(spark, sf_dir, "basket_records").select(
            strip_items("items").alias("items")
        )
    )
    strategy_dfs = {
        name: mine(baskets, Threshold(0.3), name).itemsets.frame for name in STRATEGIES
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS strategy", "*")
            for name, df in strategy_dfs.items()
        ),
    )


ITEMSETS_BY_STRATEGY_SQL = f"""{sql.mining_ctes_sql(sql.RECORDS, 0.3)}
    SELECT unnest(['horizontal', 'shrinking', 'vertical']) AS strategy, {sql.ITEMSET_COLUMNS} FROM itemsets"""
