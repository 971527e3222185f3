"""Itemset analyses of basket_lines: watch lists, negative border, top-k, sampling and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.jobs.maintain import ItemsetTable
from basketry.operators.containment import tag_baskets
from basketry.operators.levels import find_negative_border, triple_intersections
from basketry.operators.ranking import mine_top_itemsets
from basketry.operators.sampling import estimate_itemsets
from basketry.operators.support import with_support
from basketry.plans import duckdb_sql as sql
from basketry.plans.inputs import read_text_baskets, read_watched_itemsets
from basketry.sources.scratch import new_scratch_path
from basketry.sources.tables import read_table

_CANDIDATES_SQL = """
    candidates AS (
        SELECT list_sort(list_append(known.itemset, single.itemset[1])) AS candidate
        FROM itemsets known JOIN itemsets single USING (grp)
        WHERE len(single.itemset) = 1 AND NOT list_contains(known.itemset, single.itemset[1])
        GROUP BY candidate HAVING count(*) = len(candidate))"""


def watch_itemset_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the support count and support of each watched itemset, with no minimum support."""
    return with_support(
        read_text_baskets(spark, sf_dir), read_watched_itemsets(spark, sf_dir)
    )


WATCH_ITEMSET_SUPPORT_SQL = f"""
    SELECT watch_id, itemset, count(line_id) AS support_count,
           count(line_id) / (SELECT nullif(count(*), 0) FROM ({sql.LINES}) WHERE len(items) > 0) AS support
    FROM ({sql.WATCHED_ITEMSETS}) LEFT JOIN (SELECT watch_id, line_id {sql.containment_join_sql(sql.LINES, sql.WATCHED_ITEMSETS)}) USING (watch_id)
    GROUP BY watch_id, itemset"""


def baskets_matching_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match baskets to watched itemsets and return each basket's match count, longest match and covered item count."""
    tagged = tag_baskets(
        read_text_baskets(spark, sf_dir),
        "line_id",
        read_watched_itemsets(spark, sf_dir),
        "watch_id",
    )
    return tagged.withColumnRenamed("best_match", "best_watch_id")


BASKETS_MATCHING_ITEMSETS_SQL = f"""
    SELECT line_id, count(*) AS match_count, first(watch_id ORDER BY len(itemset) DESC, watch_id) AS best_watch_id,
           list_unique(flatten(list(itemset)))::INT AS covered_items
    {sql.containment_join_sql(sql.LINES, sql.WATCHED_ITEMSETS)} GROUP BY line_id"""


def candidate_basket_intersections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each 3-itemset whose pairs all have at least 1% support, intersect the baskets of its two parent pairs."""
    return triple_intersections(
        read_text_baskets(spark, sf_dir), "line_id", 0.01
    ).withColumnRenamed("itemset", "candidate")


CANDIDATE_BASKET_INTERSECTIONS_SQL = f"""{sql.mining_ctes_sql(sql.LINES, 0.01)}, {_CANDIDATES_SQL},
    triples AS (FROM candidates WHERE len(candidate) = 3),
    shared AS (SELECT candidate, line_id {sql.containment_join_sql("FROM baskets", "FROM triples", "candidate")})
    SELECT candidate, l.support_count AS left_count, r.support_count AS right_count, count(line_id) AS support_count,
           coalesce(bit_xor(line_id), 0) AS id_xor, count(line_id) >= (SELECT min_count FROM sizes) AS is_frequent
    FROM triples LEFT JOIN shared USING (candidate)
    JOIN itemsets l ON l.itemset = candidate[1:2] JOIN itemsets r ON r.itemset = [candidate[1], candidate[3]]
    GROUP BY candidate, left_count, right_count"""


def minimal_infrequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the negative border: itemsets below 2% support whose proper subsets are all frequent."""
    return find_negative_border(read_text_baskets(spark, sf_dir), 0.02)


MINIMAL_INFREQUENT_ITEMSETS_SQL = f"""{sql.mining_ctes_sql(sql.LINES, 0.02)}, {_CANDIDATES_SQL},
    failed AS (SELECT candidate AS itemset FROM candidates EXCEPT SELECT itemset FROM itemsets)
    SELECT itemset, count(line_id) AS support_count, count(line_id) / (SELECT n FROM sizes) AS support
    FROM failed LEFT JOIN (SELECT itemset, line_id {sql.containment_join_sql("FROM baskets", "FROM failed")}) USING (itemset)
    GROUP BY itemset"""


def top_k_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine the 200 most frequent itemsets without requiring a minimum support."""
    return mine_top_itemsets(read_text_baskets(spark, sf_dir), 200)


def sampled_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate frequent itemsets at 5% minimum support from a sample, to within one percentage point of support."""
    return estimate_itemsets(
        read_text_baskets(spark, sf_dir), min_support=0.05, error=0.01
    )


def itemsets_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an itemset table from all batches except the latest, merge the latest batch, and return the changes."""
    batch_ids = (
        read_table(spark, sf_dir, "basket_lines")
        .selectExpr("sort_array(collect_set(drop_no))")
        .first()[0]
    )
    *previous_batch_ids, latest_batch_id = batch_ids or [0]
    baskets = read_text_baskets(spark, sf_dir)
    history = baskets.where(f"drop_no < {latest_batch_id}")
    table = ItemsetTable(spark, new_scratch_path(spark, "itemset-table"), 0.02)
    table.create(history, previous_batch_ids)
    table.apply(baskets.where(f"drop_no = {latest_batch_id}"), latest_batch_id, history)
    return table.changes()


_OLD_LINES_SQL = f"{sql.LINES} WHERE drop_no < (SELECT max(drop_no) FROM basket_lines)"
ITEMSETS_INCREMENTAL_UPDATE_SQL = f"""
    WITH changes AS (
        SELECT itemset, CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'stayed' END AS change
        FROM ({sql.mining_ctes_sql(_OLD_LINES_SQL, 0.02)} SELECT itemset, true AS was FROM itemsets)
        FULL JOIN ({sql.mining_ctes_sql(sql.LINES, 0.02)} SELECT itemset, true AS now FROM itemsets) USING (itemset))
    SELECT itemset, change, count(*) FILTER (drop_no < (SELECT max(drop_no) FROM basket_lines)) AS old_count,
           count(*) AS support_count
    {sql.containment_join_sql(sql.LINES, "FROM changes")} GROUP BY itemset, change"""
