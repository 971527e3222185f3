"""Queries over baskets derived from warehouse tables: orders, order lines, user events and messages."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketry.functions.items import WHITESPACE_DELIMITER, clean_item, split_items
from basketry.functions.thresholds import Threshold
from basketry.operators.baskets import Baskets, collect_baskets, deduplicate_baskets
from basketry.operators.joins import lookup_join
from basketry.operators.mining import mine
from basketry.operators.utility import mine_high_utility_itemsets
from basketry.plans import duckdb_sql as sql
from basketry.sources.scratch import checkpoint
from basketry.sources.tables import read_lookup, read_repartitioned, read_table

# Maps each order line attribute column to its item prefix.
_ATTRIBUTES = {
    "l_returnflag": "rf=",
    "l_linestatus": "ls=",
    "p_type": "type=",
    "o_orderpriority": "pri=",
    "o_orderstatus": "st=",
}
_ATTRIBUTE_ITEMS = ", ".join(
    f"'{prefix}' || {column}" for column, prefix in _ATTRIBUTES.items()
)


def order_brand_type_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules between the brands and types of parts in the same order."""
    item_cols = (clean_item(name).alias(name) for name in ("p_brand", "p_type"))
    parts = read_lookup(
        spark, sf_dir, "part", expr("p_partkey AS l_partkey"), *item_cols
    )
    lines_df = lookup_join(
        read_repartitioned(spark, sf_dir, "lineitem").select("l_orderkey", "l_partkey"),
        parts,
        ["l_partkey"],
    )
    items_df = lines_df.selectExpr(
        "l_orderkey", "explode(array(p_brand, p_type)) AS item"
    )
    return mine(
        deduplicate_baskets(collect_baskets(items_df, ["l_orderkey"])), Threshold(0.05)
    ).rules(0.2)


_ORDERS_SQL = f"""
    SELECT {sql.normalize_items_sql("flatten(list([p_brand, p_type]))")} AS items
    FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey"""
ORDER_BRAND_TYPE_RULES_SQL = f"{sql.mining_ctes_sql(_ORDERS_SQL, 0.05, 0.2)} SELECT {sql.RULE_FIGURES} FROM rules"


def order_line_attribute_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules between order line attributes, pre-aggregating identical combinations into weighted baskets."""
    lines_df = read_table(spark, sf_dir, "lineitem").select(
        "l_orderkey", "l_partkey", "l_returnflag", "l_linestatus"
    )
    parts = read_lookup(spark, sf_dir, "part", expr("p_partkey AS l_partkey"), "p_type")
    order_key = expr("o_orderkey AS l_orderkey")
    orders = read_lookup(
        spark, sf_dir, "orders", order_key, "o_orderpriority", "o_orderstatus"
    )
    joined_df = lookup_join(lines_df, parts, ["l_partkey"], "left")
    joined_df = lookup_join(
        joined_df, orders, ["l_orderkey"], "left", keys_from=lines_df
    )
    combinations_df = checkpoint(
        joined_df.groupBy(*_ATTRIBUTES).agg(expr("count(*) AS lines"))
    )
    baskets = Baskets(
        combinations_df.selectExpr(f"array({_ATTRIBUTE_ITEMS}) AS items", "lines"),
        copies="lines",
    )
    return mine(baskets, Threshold(0.02)).rules(0.3)


_ORDER_LINES_SQL = f"""
    SELECT list_distinct([{_ATTRIBUTE_ITEMS}]) AS items
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN orders ON l_orderkey = o_orderkey"""
ORDER_LINE_ATTRIBUTE_RULES_SQL = f"{sql.mining_ctes_sql(_ORDER_LINES_SQL, 0.02, 0.3)} SELECT {sql.RULE_FIGURES} FROM rules"


def high_revenue_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sets of brands that earn at least 0.25% of total revenue when ordered together, regardless of support."""
    parts = read_lookup(
        spark, sf_dir, "part", expr("p_partkey AS l_partkey"), expr("p_brand AS item")
    )
    valid_price_df = read_repartitioned(spark, sf_dir, "lineitem").where(
        "l_extendedprice > 0 AND l_extendedprice < 1e9"
    )
    lines_df = valid_price_df.selectExpr(
        "l_orderkey",
        "l_partkey",
        "floor(double(l_extendedprice) * 100 + 0.5D) AS value",
    )
    itemsets_df = mine_high_utility_itemsets(
        lookup_join(lines_df, parts, ["l_partkey"]), "l_orderkey", Fraction(1, 400)
    )
    return itemsets_df.withColumnsRenamed(
        {"utility": "revenue_cents", "utility_share": "revenue_share"}
    )


HIGH_REVENUE_ITEMSETS_SQL = """
    WITH RECURSIVE
    members AS (SELECT l_orderkey, p_brand, sum(floor(l_extendedprice::DOUBLE * 100 + 0.5)::BIGINT) AS cents
                FROM lineitem JOIN part ON l_partkey = p_partkey
                WHERE p_brand IS NOT NULL AND l_extendedprice > 0 AND l_extendedprice < 1e9 GROUP BY ALL),
    holdings AS (SELECT l_orderkey, [p_brand] AS itemset, cents FROM members
                 UNION ALL
                 SELECT l_orderkey, list_append(itemset, p_brand), holdings.cents + members.cents
                 FROM holdings JOIN members USING (l_orderkey) WHERE p_brand > itemset[-1])
    SELECT itemset, sum(cents)::BIGINT AS revenue_cents, sum(cents)::DOUBLE / total::DOUBLE AS revenue_share,
           count(*) AS support_count
    FROM holdings, (SELECT sum(cents) AS total FROM members)
    GROUP BY itemset, total HAVING sum(cents) > 0 AND 400 * sum(cents) >= total"""


def user_day_event_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules between event types that occur for the same user on the same day."""
    events_df = read_table(spark, sf_dir, "events").where(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    items_df = events_df.select(
        "user_id", expr("date(ts) AS day"), clean_item("event_type").alias("item")
    )
    return mine(Baskets(items_df, ["user_id", "day"]), Threshold(0.01)).rules(0.2)


_USER_DAYS_SQL = f"""
    SELECT {sql.normalize_items_sql("list(event_type)")} AS items
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts::DATE"""
USER_DAY_EVENT_RULES_SQL = f"{sql.mining_ctes_sql(_USER_DAYS_SQL, 0.01, 0.2)} SELECT {sql.RULE_FIGURES} FROM rules"


def conversation_word_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sets of words that co-occur in at least 20% of messages."""
    words_col = split_items("text", WHITESPACE_DELIMITER).alias("items")
    return mine(
        Baskets(read_repartitioned(spark, sf_dir, "conversations").select(words_col)),
        Threshold(0.2),
    ).itemsets.frame


_MESSAGES_SQL = f"SELECT {sql.parse_items_sql('text', WHITESPACE_DELIMITER)} AS items FROM conversations"
CONVERSATION_WORD_ITEMSETS_SQL = f"{sql.mining_ctes_sql(_MESSAGES_SQL, 0.2)} SELECT {sql.ITEMSET_COLUMNS} FROM itemsets"
