"""Analyses of point-of-sale line items (receipt_rows), mined in long format by receipt, store, shopper and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from basketry.functions.thresholds import Threshold
from basketry.jobs.convert import read_records, rows_to_records
from basketry.jobs.models import evaluate_completion
from basketry.operators.baskets import Baskets, deduplicate_baskets
from basketry.operators.condense import drop_itemsets_with_ancestors
from basketry.operators.joins import lookup_join
from basketry.operators.measures import compute_monthly_drift
from basketry.operators.mining import mine
from basketry.operators.pairs import PairCounter
from basketry.operators.sequences import mine_frequent_sequences
from basketry.plans import duckdb_sql as sql
from basketry.sources.scratch import new_scratch_path, store
from basketry.sources.tables import read_table

RECEIPT = ["receipt_id"]

_PRODUCTS_SQL = "list_sort(list_distinct(list(product_id))) AS items"
_RECEIPTS_SQL = f"SELECT min(sold_at) AS sold_at, {_PRODUCTS_SQL} FROM receipt_rows GROUP BY receipt_id"
_PAIRS_SQL = """
    WITH scans AS (SELECT DISTINCT receipt_id, product_id FROM receipt_rows WHERE product_id IS NOT NULL),
    pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS support_count
              FROM scans a JOIN scans b USING (receipt_id) GROUP BY ALL)"""


def _read_receipt_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "receipt_rows").withColumnRenamed(
        "product_id", "item"
    )


def receipts_to_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one basket record per receipt as input for the streaming jobs, and return the records."""
    output_path = new_scratch_path(spark, "receipt-records")
    rows_to_records(_read_receipt_rows(spark, sf_dir), "receipt_id", output_path)
    return read_records(spark, output_path)


RECEIPTS_TO_BASKETS_SQL = """
    SELECT receipt_id AS transaction_id, array_to_string(items, ',') AS raw_line, items, len(items) AS item_count
    FROM (SELECT receipt_id, list_sort(list(DISTINCT product_id::VARCHAR)) AS items
          FROM receipt_rows WHERE product_id IS NOT NULL GROUP BY receipt_id)"""


def pair_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the support count and support of each product pair that occurs in at least five receipts."""
    counter = PairCounter(_read_receipt_rows(spark, sf_dir), "receipt_id")
    support_expr = f"try_divide(support_count, {counter.basket_count}L) AS support"
    return counter.pairs(5).selectExpr(
        "first AS product_a", "second AS product_b", "support_count", support_expr
    )


PAIR_SUPPORT_SQL = f"""{_PAIRS_SQL}
    SELECT product_id AS product_a, companion_id AS product_b, support_count,
           support_count / (SELECT count(DISTINCT receipt_id) FROM scans) AS support
    FROM pairs WHERE product_id < companion_id AND support_count >= 5"""


def top_companions_per_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, requiring at least two co-occurrences."""
    companions = PairCounter(
        _read_receipt_rows(spark, sf_dir), "receipt_id"
    ).companions(min_count=2, limit=5)
    return companions.selectExpr(
        "item AS product_id",
        "companion_rank",
        "companion AS companion_id",
        "support_count",
        "confidence",
    )


TOP_COMPANIONS_PER_PRODUCT_SQL = f"""{_PAIRS_SQL}
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY support_count DESC, companion_id)::INT AS companion_rank,
           companion_id, support_count, support_count / receipts AS confidence
    FROM pairs JOIN (SELECT product_id, count(*) AS receipts FROM scans GROUP BY product_id) USING (product_id)
    WHERE product_id <> companion_id AND support_count >= 2 QUALIFY companion_rank <= 5"""


def receipt_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine product association rules at 1% minimum support and 70% minimum confidence."""
    return mine(
        Baskets(_read_receipt_rows(spark, sf_dir), RECEIPT), Threshold(0.01)
    ).rules(0.7)


RECEIPT_RULES_SQL = f"{sql.mining_ctes_sql(_RECEIPTS_SQL, 0.01, 0.7)} SELECT {sql.RULE_FIGURES} FROM rules"


def cross_level_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules across products and categories, excluding those that contain both a product and its own category."""
    catalog = store(
        read_table(spark, sf_dir, "product_catalog").selectExpr(
            "product_id AS item", "category"
        )
    )
    product_expr = "'product:' || item"
    category_expr = "'category:' || category"
    line_items = lookup_join(
        _read_receipt_rows(spark, sf_dir), catalog, ["item"], "left"
    )
    exploded = line_items.selectExpr(
        *RECEIPT, f"explode(array({product_expr}, {category_expr})) AS item"
    )
    taxonomy = catalog.frame.selectExpr(
        f"{product_expr} AS item", f"{category_expr} AS ancestor"
    )
    return drop_itemsets_with_ancestors(
        mine(Baskets(exploded, RECEIPT), Threshold(0.05)), taxonomy
    ).rules(0.7)


_LEVELS_SQL = """
    SELECT list_distinct(flatten(list(['product:' || product_id, 'category:' || category]))) AS items
    FROM receipt_rows LEFT JOIN product_catalog USING (product_id) GROUP BY receipt_id"""
CROSS_LEVEL_RULES_SQL = f"""{sql.mining_ctes_sql(_LEVELS_SQL, 0.05, 0.7)},
    trivial AS (SELECT itemset FROM (SELECT itemset, unnest(itemset) AS item FROM itemsets)
                JOIN product_catalog ON item = 'product:' || product_id
                WHERE list_contains(itemset, 'category:' || category))
    SELECT {sql.RULE_FIGURES} FROM rules ANTI JOIN trivial USING (itemset)"""


def store_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine itemsets per store at 5% minimum support (at least five receipts). All stores share the same Spark jobs."""
    return mine(
        Baskets(_read_receipt_rows(spark, sf_dir), RECEIPT, by=["store_id"]),
        Threshold(0.05, floor=5),
    ).itemsets.frame


_STORES_SQL = f"""
    SELECT store_id, {_PRODUCTS_SQL} FROM receipt_rows WHERE store_id IS NOT NULL GROUP BY store_id, receipt_id"""
STORE_ITEMSETS_SQL = f"""{sql.mining_ctes_sql(_STORES_SQL, 0.05, by="store_id", floor=5)}
    SELECT grp AS store_id, {sql.ITEMSET_COLUMNS} FROM itemsets"""


def shopper_history_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine itemsets at 10% minimum support, treating each identified shopper's purchase history as one basket."""
    line_items = _read_receipt_rows(spark, sf_dir).where("shopper_id IS NOT NULL")
    return mine(Baskets(line_items, ["shopper_id"]), Threshold(0.1)).itemsets.frame


_SHOPPERS_SQL = f"SELECT {_PRODUCTS_SQL} FROM receipt_rows WHERE shopper_id IS NOT NULL GROUP BY shopper_id"
SHOPPER_HISTORY_ITEMSETS_SQL = f"{sql.mining_ctes_sql(_SHOPPERS_SQL, 0.1)} SELECT {sql.ITEMSET_COLUMNS} FROM itemsets"


def shopper_purchase_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine purchase sequences across distinct days shared by at least 5% of identified shoppers (minimum ten)."""
    line_items = _read_receipt_rows(spark, sf_dir).withColumn("day", to_date("sold_at"))
    return mine_frequent_sequences(
        line_items, "shopper_id", "day", Threshold(0.05, floor=10)
    )


def monthly_rule_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rules that appear, persist or disappear month over month. Receipts are dated by their earliest line item."""
    month_expr = "trunc(date(min(sold_at)), 'month') AS sale_month"
    items_expr = "sort_array(collect_set(item)) AS items"
    receipts = (
        _read_receipt_rows(spark, sf_dir)
        .groupBy(*RECEIPT)
        .agg(expr(month_expr), expr(items_expr))
    )
    return compute_monthly_drift(
        mine(deduplicate_baskets(receipts, ["sale_month"]), Threshold(0.02, floor=5)),
        0.7,
    )


_MONTHS_SQL = f"SELECT date_trunc('month', sold_at)::DATE AS sold, items FROM ({_RECEIPTS_SQL}) WHERE sold_at NOT NULL"
MONTHLY_RULE_DRIFT_SQL = f"""{sql.mining_ctes_sql(_MONTHS_SQL, 0.02, 0.7, by="sold", floor=5)},
    earlier AS (SELECT (grp + INTERVAL 1 MONTH)::DATE AS grp, antecedent, consequent, confidence AS previous_confidence
                FROM rules),
    compared AS (
        SELECT grp AS sale_month, antecedent, consequent,
               if(previous_confidence IS NULL, 'new', if(confidence IS NULL, 'gone', 'kept')) AS change,
               confidence, previous_confidence
        FROM rules FULL JOIN earlier USING (grp, antecedent, consequent))
    FROM compared
    WHERE sale_month IN (SELECT grp FROM sizes) AND (sale_month - INTERVAL 1 MONTH)::DATE IN (SELECT grp FROM sizes)"""


def basket_completion_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train rules on 80% of the receipts and evaluate whether they predict the last product of each test receipt."""
    line_items = _read_receipt_rows(spark, sf_dir).where("item IS NOT NULL")
    train_df = line_items.where("receipt_id % 5 != 0")
    test_df = line_items.where("receipt_id % 5 = 0")
    evaluation = evaluate_completion(
        train_df,
        test_df,
        "receipt_id",
        "line_no",
        new_scratch_path(spark, "item-rules"),
    )
    return evaluation.predictions.withColumnRenamed("hidden", "hidden_product_id")
