"""SQL builders for the DuckDB reference queries. They follow the definitions directly and are not optimized."""

from __future__ import annotations

from basketry.functions.items import WHITESPACE_CHARS, WHITESPACE_DELIMITER

ITEMSET_COLUMNS = "itemset, support_count, support"
RULE_FIGURES = "antecedent, consequent, confidence, support_count, support"
ITEMSET_LINE = "printf('%s\tcount=%d\tsupport=%.6f', array_to_string(itemset, ','), support_count, support) AS line"
RULE_LINE = (
    "printf('%s -> %s\tconfidence=%.6f\tsupport_count=%d\tsupport=%.6f', array_to_string(antecedent, ','),"
    " array_to_string(consequent, ','), confidence, support_count, support) AS line"
)


def normalize_items_sql(items: str) -> str:
    trimmed = f"list_transform({items}, lambda piece: nullif(trim(piece, '{WHITESPACE_CHARS}'), ''))"
    return f"coalesce(list_sort(list_distinct({trimmed})), [])"


def parse_items_sql(line: str, delimiter: str = ",") -> str:
    if delimiter == WHITESPACE_DELIMITER:
        return normalize_items_sql(
            f"string_split_regex({line}, '[{WHITESPACE_CHARS}]')"
        )
    return normalize_items_sql(f"string_split({line}, '{delimiter}')")


def record_items_sql(line: str) -> str:
    """Build an expression that splits a comma-separated line into items as they are stored in basket records."""
    return f"[trim(piece, ' ') FOR piece IN string_split({line}, ',') IF trim(piece, ' ') <> '']"


def features(with_label: bool) -> str:
    """Build a query that converts product_features rows to baskets (id, target, items)."""
    label_expr = "if(target <> '', ['target_' || target], [])" if with_label else "[]"
    return f"""
        SELECT id, target, list_sort(list_concat(list(name) FILTER (value > 0 AND NOT isnan(value)), {label_expr})) AS items
        FROM product_features UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^feat_'))) GROUP BY id, target"""


LINES = f"SELECT *, {parse_items_sql('value')} AS items FROM basket_lines"
VISITS = f"SELECT *, {parse_items_sql('value', WHITESPACE_DELIMITER)} AS items FROM visit_lines"
TAGS = f"SELECT *, {parse_items_sql('value', '|')} AS items FROM tag_lines"
RECORDS = (
    f"SELECT * REPLACE ({normalize_items_sql('items')} AS items) FROM basket_records"
)
WATCHED_ITEMSETS = f"FROM (SELECT watch_id, {normalize_items_sql('itemset')} AS itemset FROM watch_itemsets) WHERE len(itemset) > 0"
RULE_BOOK = f"""
    SELECT rule_id, confidence, {normalize_items_sql("antecedent")} AS antecedent, {normalize_items_sql("consequent")} AS consequent
    FROM rule_book"""


def splits(itemsets_table: str) -> str:
    """Build a query that expands each row into every antecedent/consequent split of its ``itemset``."""
    return f"""
        SELECT *, list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS antecedent,
               list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS consequent
        FROM (SELECT *, unnest(range(1, (1::BIGINT << len(itemset)) - 1)) AS mask FROM {itemsets_table})"""


def containment_join_sql(
    baskets_sql: str, itemsets_sql: str, column: str = "itemset"
) -> str:
    """Build a FROM clause that joins each basket to every row whose non-empty list ``column`` is a subset of it."""
    return f"""
        FROM (SELECT *, unnest(items) AS held FROM ({baskets_sql})) JOIN ({itemsets_sql})
        ON held = {column}[1] AND list_has_all(items, {column})"""


def mining_ctes_sql(
    baskets_sql: str,
    min_support: float,
    min_confidence: float = 0,
    by: str = "0",
    floor: int = 1,
) -> str:
    """Build a WITH clause that defines ``baskets``, ``sizes``, ``itemsets`` and ``rules``, with group key ``grp``."""
    min_count_expr = f"'{min_support}'::DOUBLE" + (
        " * count(*)" if min_support <= 1 else ""
    )
    return f"""
        WITH RECURSIVE
        baskets AS MATERIALIZED (
            SELECT *, {by} AS grp, row_number() OVER () AS basket FROM ({baskets_sql}) WHERE len(items) > 0),
        sizes AS (
            SELECT grp, count(*) AS n, greatest({floor}, ceil({min_count_expr}))::BIGINT AS min_count
            FROM baskets GROUP BY grp),
        members AS MATERIALIZED (
            FROM (SELECT grp, basket, unnest(items) AS item FROM baskets) JOIN sizes USING (grp)
            QUALIFY count(*) OVER (PARTITION BY grp, item) >= min_count),
        holdings AS (
            SELECT grp, basket, n, [item] AS itemset FROM members
            UNION ALL
            SELECT m.grp, m.basket, m.n, list_append(h.itemset, m.item)
            FROM holdings h JOIN members m ON h.basket = m.basket AND m.item > h.itemset[-1]
            QUALIFY count(*) OVER (PARTITION BY m.grp, h.itemset, m.item) >= m.min_count),
        itemsets AS MATERIALIZED (
            SELECT grp, n, itemset, count(*) AS support_count, count(*) / n AS support
            FROM holdings GROUP BY grp, n, itemset),
        all_rules AS (
            SELECT s.*, a.support_count AS antecedent_count, s.support / a.support AS confidence
            FROM ({splits("itemsets")}) s JOIN itemsets a ON s.grp = a.grp AND s.antecedent = a.itemset),
        rules AS (FROM all_rules WHERE confidence >= '{min_confidence}'::DOUBLE)"""
