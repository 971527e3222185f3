"""Tests for analyses against hand-computed results, covering both the small-input and large-input code paths."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from basketry.plans import features, items, itemsets, receipts, rules, warehouse
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("any_size")

SCHEMAS = {
    "basket_lines": "line_id bigint, drop_no int, store_id bigint, value string",
    "product_features": "id bigint, feat_1 int, feat_2 double, target string",
    "receipt_rows": "receipt_id bigint, shopper_id bigint, product_id bigint, sold_at timestamp_ntz",
    "product_catalog": "product_id bigint, category string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_returnflag string, l_linestatus string",
    "part": "p_partkey bigint, p_brand string, p_type string",
    "orders": "o_orderkey bigint, o_orderpriority string, o_orderstatus string",
}


@pytest.fixture
def run(spark, frame, tmp_path, executed):
    """Return a function that runs an analysis on tables given as rows. Basket line and feature IDs start at 1."""

    def run_analysis(analysis, **tables):
        for name, rows in tables.items():
            if name in ("basket_lines", "product_features"):
                rows = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
            pq.write_table(
                frame(rows, SCHEMAS[name]).toArrow(), tmp_path / f"{name}.parquet"
            )
        executed.clear()
        return analysis(spark, str(tmp_path))

    return run_analysis


def lines(*values, drop_no: int = 1, store: int | None = 1) -> list[tuple]:
    return [(drop_no, store, value) for value in values]


def max_intermediate_rows(executed) -> int:
    return max(df.count() for df in executed)


def test_items_are_ranked_by_basket_count_then_code_point(run):
    ranked_df = run(
        items.frequent_item_ranking,
        basket_lines=lines("b,b,b", "a, Z", "c", "c", " ,", None),
    )
    assert_rows(
        ranked_df,
        [("c", 2, 0.5, 1), ("Z", 1, 0.25, 2), ("a", 1, 0.25, 3), ("b", 1, 0.25, 4)],
    )


def test_thresholds_round_up_in_double_precision_and_are_zero_without_baskets(run):
    rows = (
        lines(*["a,b"] * 7, *["a"] * 93) + lines("", store=2) + lines("x", store=None)
    )
    thresholds_df = run(items.support_thresholds, basket_lines=rows).where(
        "min_support IN ('0.07', '1', '1.5')"
    )
    empty_store_rows = [
        (2, min_support, 0, 0, 0) for min_support in ("0.07", "1", "1.5")
    ]
    assert_rows(
        thresholds_df,
        [
            (1, "0.07", 100, 8, 1),
            (1, "1", 100, 100, 1),
            (1, "1.5", 100, 2, 2),
            *empty_store_rows,
        ],
    )


def test_inverted_index_deduplicates_baskets_per_item(run):
    index_df = run(
        items.item_basket_index, basket_lines=lines("a,a", None, "b, a", "b, a")
    )
    assert_rows(index_df, [("a", 3, 1, 4, 1 ^ 3 ^ 4), ("b", 2, 3, 4, 3 ^ 4)])


def test_candidates_with_zero_support_are_included(run):
    rows = lines("a,b", "a,c", "a,c", "b,c", "x,y,z", "x,y,z", "a,x")
    expected = [(list("abc"), 1, 2, 0, 0, False), (list("xyz"), 2, 2, 2, 5 ^ 6, True)]
    assert_rows(
        run(itemsets.candidate_basket_intersections, basket_lines=rows), expected
    )


def test_rule_with_unseen_antecedent_fails_holdout_check(run):
    rows = lines("a,b", "x,y", "y", drop_no=3) + lines("a,b", "a", drop_no=4)
    expected = [
        (["a"], ["b"], 1.0, 2, 1, 0.5, False),
        (["b"], ["a"], 1.0, 1, 1, 1.0, True),
    ]
    assert_rows(
        run(rules.rule_holdout_check, basket_lines=rows),
        [*expected, (["x"], ["y"], 1.0, 0, 0, None, False)],
    )


def test_recommends_top_three_missing_items_by_score_then_name(run):
    recommendations_df = run(
        rules.basket_recommendations, basket_lines=lines(*["a,b,c,d,e"] * 6, "a,e", "a")
    )
    tied_rows = [(7, rank, item, 0.75 / 0.875) for rank, item in enumerate("bcd", 1)]
    assert_rows(
        recommendations_df,
        [*tied_rows, (8, 1, "e", 0.875), (8, 2, "b", 0.75), (8, 3, "c", 0.75)],
    )


def test_unlabelled_rows_lower_class_rule_confidence(run):
    rows = [(1, math.nan, "x")] * 3 + [
        (1, None, ""),
        (0, 1.0, "y"),
        (-1, 2.0, None),
        (0, -0.0, None),
    ]
    assert_rows(
        run(features.class_rules, product_features=rows),
        [(["feat_1"], "x", 0.75, 3, 0.5)],
    )


def test_class_too_small_to_mine_is_included_in_contrast_counts(run):
    rows = [(1, 1.0, "x")] * 10 + [(1, 0.0, "y")] * 4 + [(0, 0.0, "y"), (1, 1.0, None)]
    class_exclusive_rows = [
        ("x", itemset, 10, 1.0, 0, None)
        for itemset in (["feat_2"], ["feat_1", "feat_2"])
    ]
    itemsets_df = run(features.class_contrast_itemsets, product_features=rows)
    assert_rows(
        itemsets_df, [*class_exclusive_rows, ("x", ["feat_1"], 10, 1.0, 4, 1.0)]
    )


def test_threshold_sweep_reports_counts_per_setting(run):
    sweep_df = run(
        features.threshold_sweep,
        product_features=[(1, 1.0, None), *[(1, 0.0, None)] * 3, (0, 0.0, None)],
    )
    expected = [
        ("0.2", "0", 1, 3, 2, 2),
        ("0.2", "1", 1, 3, 2, 1),
        ("0.3", "0", 2, 1, 1, 0),
        ("0.3", "1", 2, 1, 1, 0),
    ]
    assert_rows(
        sweep_df.where(
            "min_support IN ('0.2', '0.3') AND min_confidence IN ('0', '1')"
        ),
        expected,
    )


def test_conviction_is_null_when_confidence_is_one(run):
    rows = [(1, 1.0, None), (1, 0.0, None), (0, 0.0, "x"), (0, 0.0, "x")]
    expected = [
        (["feat_1"], ["feat_2"], 1, 0.5, 2.0, 0.125, 1.5),
        (["feat_2"], ["feat_1"], 1, 1.0, 2.0, 0.125, None),
    ]
    assert_rows(run(features.rule_interest_measures, product_features=rows), expected)


def test_minority_label_violates_all_rules_predicting_majority_label(run):
    violations_df = run(
        features.rule_exceptions,
        product_features=[(1, 1.0, "x")] * 15 + [(1, 1.0, "y")],
    )
    assert_rows(violations_df, [(16, "target_x", 3, 15 / 16)])


def test_cross_level_rules_never_pair_product_with_own_category(run):
    scans = [(1, None, product, None) for product in (7, 7, 8, None)] + [
        (2, None, 9, None)
    ]
    rules_df = run(
        receipts.cross_level_rules,
        receipt_rows=scans,
        product_catalog=[(7, "tea"), (9, "tea")],
    )
    rule_sides = [
        ("product:7", "product:8"),
        ("product:8", "product:7"),
        ("product:8", "category:tea"),
    ]
    assert_rows(
        rules_df,
        [
            ([antecedent], [consequent], 1.0, 1, 0.5)
            for antecedent, consequent in rule_sides
        ],
    )


def test_receipts_are_assigned_to_month_of_first_scan_without_materializing_input(
    run, executed
):
    january_end = datetime(2025, 1, 31, 23, 59)
    february = datetime(2025, 2, 1)
    april = datetime(2025, 4, 1)
    templates = [
        [(None, january_end), (1, february), (2, None)],
        [(1, february), (2, february)],
        [(2, february)],
    ]
    templates += [[(1, april), (3, april)], [(1, None)]]
    scans = [
        (receipt_id, None, *scan)
        for receipt_id, template in enumerate(templates * 20)
        for scan in template
    ]
    expected = [
        (date(2025, 2, 1), [1], [2], "kept", 1.0, 1.0),
        (date(2025, 2, 1), [2], [1], "gone", None, 1.0),
    ]
    assert_rows(run(receipts.monthly_rule_drift, receipt_rows=scans), expected)
    assert max_intermediate_rows(executed) < 20


def test_same_day_purchases_form_one_sequence_element(run):
    times = [
        datetime(2025, 1, 1, 0, 30),
        datetime(2025, 1, 1, 23, 30),
        datetime(2025, 3, 1),
        None,
    ]
    scans = [
        (0, shopper, *scan)
        for shopper in [*range(10), None]
        for scan in zip([10, 9, 9, 5], times, strict=True)
    ]
    patterns_df = run(
        receipts.shopper_purchase_sequences,
        receipt_rows=scans + [(0, 20 + n, 9, times[0]) for n in range(10)],
    )
    assert_rows(
        patterns_df,
        [
            ([[9], [9]], 10, 0.5, 0.5),
            ([[10], [9]], 10, 0.5, 1.0),
            ([[9, 10], [9]], 10, 0.5, 1.0),
        ],
    )


def test_orders_are_mined_without_materializing_line_items(run, executed):
    tables = {
        "lineitem": [
            (order, part, 1.0, "R", None) for order in range(100) for part in (1, 2)
        ],
        "part": [(1, " tin", "can")],
        "orders": [(order, None, None) for order in range(100)],
    }
    expected = [(["tin"], ["can"], 1.0, 100, 1.0), (["can"], ["tin"], 1.0, 100, 1.0)]
    assert_rows(run(warehouse.order_brand_type_rules, **tables), expected)
    assert max_intermediate_rows(executed) < 20
    expected = [
        (["rf=R"], ["type=can"], 0.5, 100, 0.5),
        (["type=can"], ["rf=R"], 1.0, 100, 0.5),
    ]
    assert_rows(run(warehouse.order_line_attribute_rules), expected)
    assert max_intermediate_rows(executed) < 20


def test_brand_pair_can_meet_revenue_threshold_when_neither_brand_does(run):
    prices = [
        (1, 1, 0.25),
        (1, 1, 0.25),
        (1, 2, 0.5),
        (2, 3, 399.0),
        (2, 1, math.nan),
        (2, 2, 1e9),
        (2, 4, 5.0),
    ]
    parts = [(1, "a", None), (2, "b", None), (3, "c", None), (4, None, None)]
    itemsets_df = run(
        warehouse.high_revenue_itemsets,
        lineitem=[(*row, None, None) for row in prices],
        part=parts,
    )
    assert_rows(
        itemsets_df, [(["a", "b"], 100, 1 / 400, 1), (["c"], 39_900, 399 / 400, 1)]
    )
