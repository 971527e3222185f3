"""Tests for the built-in analyses on the sample tables, checked against DuckDB SQL or brute force."""

import math

import pytest

from basketry.plans import (
    exports,
    features,
    items,
    itemsets,
    receipts,
    records,
    rules,
    supplied,
    warehouse,
    web,
)
from basketry.plans import duckdb_sql as sql
from tests import brute
from tests.compare import (
    assert_matches_sql,
    assert_profile_matches,
    assert_rows,
    run_duckdb,
    to_tuple,
    collect_rows,
)

WITH_SQL = [
    pytest.param(getattr(module, name), getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        exports,
        features,
        items,
        itemsets,
        receipts,
        records,
        rules,
        supplied,
        warehouse,
        web,
    )
    for name in vars(module)
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture
def small(tables) -> str:
    return f"{tables}/sf0.001"


@pytest.fixture
def medium(tables) -> str:
    return f"{tables}/sf0.01"


@pytest.mark.parametrize(("analysis", "statement"), WITH_SQL)
def test_analysis_matches_reference_sql(spark, small, analysis, statement):
    assert_matches_sql(analysis(spark, small), small, statement)


def test_top_k_itemsets_match_highest_ranked_frequent_itemsets(spark, medium):
    ranking_sql = f"""{sql.mining_ctes_sql(sql.LINES, 0.01)}
        SELECT row_number() OVER (ORDER BY support_count DESC, len(itemset), itemset) AS itemset_rank,
               {sql.ITEMSET_COLUMNS} FROM itemsets WHERE len(itemset) > 1 QUALIFY itemset_rank <= 200"""
    assert_matches_sql(itemsets.top_k_itemsets(spark, medium), medium, ranking_sql)


def test_sampled_itemsets_are_exact_for_small_table(spark, small):
    exact_sql = f"{sql.mining_ctes_sql(sql.LINES, 0.05)} SELECT itemset, support AS estimated_support FROM itemsets"
    assert_matches_sql(itemsets.sampled_itemsets(spark, small), small, exact_sql)


def test_significant_rules_are_proper_subset_of_confident_rules(spark, medium):
    mining_ctes = sql.mining_ctes_sql(
        sql.LINES, rules.MIN_SUPPORT, rules.MIN_CONFIDENCE
    )
    confident_rules = set(
        map(
            to_tuple,
            run_duckdb(medium, f"{mining_ctes} SELECT {sql.RULE_FIGURES} FROM rules")[
                1
            ],
        )
    )
    assert (
        set()
        < set(collect_rows(rules.significant_rules(spark, medium).drop("log10_p")))
        < confident_rules
    )


def test_purchase_sequences_match_brute_force(spark, small):
    daily_baskets_sql = """SELECT shopper_id, sold_at::DATE AS sold, list(product_id) AS items FROM receipt_rows
              WHERE shopper_id NOT NULL AND sold_at NOT NULL AND product_id NOT NULL GROUP BY ALL"""
    histories_sql = f"SELECT list(items ORDER BY sold) FROM ({daily_baskets_sql}) GROUP BY shopper_id"
    histories = [history for (history,) in run_duckdb(small, histories_sql)[1]]
    expected = brute.sequences(histories, max(10, math.ceil(0.05 * len(histories))))
    assert expected
    assert_rows(receipts.shopper_purchase_sequences(spark, small), expected)


def test_store_profiles_are_within_error_bounds(spark, medium):
    baskets_by_store = dict(
        run_duckdb(
            medium,
            f"SELECT store_id, list(items) FROM ({sql.LINES}) WHERE len(items) > 0 GROUP BY ALL",
        )[1]
    )
    profiles = items.approximate_basket_profile(spark, medium).collect()
    assert {profile.store_id for profile in profiles} == baskets_by_store.keys() - {
        None
    }
    for profile in profiles:
        assert_profile_matches(profile, baskets_by_store[profile.store_id])


def test_rule_closure_matches_iterative_rule_application(spark, small):
    from_clause = f"FROM ({sql.RULE_BOOK}) WHERE confidence BETWEEN 0.8 AND 1 AND len(antecedent) > 0"
    item_rules = run_duckdb(
        small, f"SELECT antecedent, unnest(consequent) {from_clause}"
    )[1]
    lines = run_duckdb(small, f"SELECT line_id, items FROM ({sql.LINES})")[1]
    expected = [
        (line_id, *inferred)
        for line_id, basket in lines
        for inferred in brute.closure(basket, item_rules).items()
    ]
    assert_rows(rules.basket_rule_closure(spark, small), expected)


def test_classifier_meets_accuracy_threshold_on_holdout_products(spark, medium):
    true_labels = dict(
        run_duckdb(medium, "SELECT id, target FROM product_features WHERE id % 5 = 0")[
            1
        ]
    )
    predictions = {
        row.id: row.predicted_target
        for row in features.class_rule_classifier(spark, medium).collect()
    }
    labelled_ids = [product_id for product_id, target in true_labels.items() if target]
    assert predictions.keys() == true_labels.keys()
    assert sum(
        predictions[product_id] == true_labels[product_id]
        for product_id in labelled_ids
    ) >= 0.8 * len(labelled_ids)


def test_completion_hit_rate_is_at_least_twice_popularity_baseline(spark, medium):
    from_clause = "FROM receipt_rows WHERE product_id IS NOT NULL AND receipt_id % 5"
    popularity_sql = f"SELECT product_id {from_clause} <> 0 GROUP BY ALL ORDER BY count(DISTINCT receipt_id) DESC, product_id"
    popular_products = [product for (product,) in run_duckdb(medium, popularity_sql)[1]]
    holdout_sql = f"SELECT receipt_id, list(product_id ORDER BY line_no, product_id) {from_clause} = 0 GROUP BY ALL"
    holdout = run_duckdb(medium, holdout_sql)[1]
    cases = {
        receipt_id: (products[-1], set(products) - {products[-1]})
        for receipt_id, products in holdout
        if len(set(products)) > 1
    }

    predictions = receipts.basket_completion_model(spark, medium).collect()
    assert sorted(row.receipt_id for row in predictions) == sorted(cases)
    for receipt_id, target, suggestions, hit in predictions:
        assert (target, hit) == (cases[receipt_id][0], target in suggestions)
        assert len(set(suggestions) - cases[receipt_id][1]) == len(suggestions) <= 5
    baseline_hits = sum(
        target in [item for item in popular_products if item not in observed][:5]
        for target, observed in cases.values()
    )
    assert sum(row.hit for row in predictions) >= 2 * baseline_hits
