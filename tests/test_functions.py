"""Tests for parsing, thresholds, feature items and result formatting."""

import math
import random

import pytest

from basketry import Threshold, feature_baskets, normalize_items, parse_items
from basketry.functions.items import WHITESPACE_CHARS, split_record_tokens
from basketry.functions.rendering import (
    ITEMSET_FORMAT,
    ITEMSET_PARSE_EXPRS,
    RULE_FORMAT,
)
from basketry.functions.thresholds import validate_min_confidence
from basketry.operators.rule_lines import validate_rule_lines
from tests import brute
from tests.compare import assert_rows


def corrupted_lines(delimiter: str) -> list:
    """Generate synthetic, deliberately malformed input lines."""
    rng = random.Random(1)
    symbols = [
        *WHITESPACE_CHARS,
        *"aZé,|.\\E^]-&$\u200b\u180e\U0001f34b\uff5a",
        *[delimiter] * 8,
    ]
    return [
        None,
        "",
        *("".join(rng.choices(symbols, k=rng.randrange(14))) for _ in range(400)),
    ]


@pytest.mark.parametrize(
    "delimiter", [*",|.\\^]-&\t\U0001f34b", "\\E", ", ", "whitespace"]
)
def test_parse_items_matches_python_split(frame, delimiter):
    lines = corrupted_lines(delimiter)
    parsed_df = frame(zip(lines), "value string").select(
        "value", parse_items("value", delimiter)
    )
    assert_rows(parsed_df, [(line, brute.parse(line, delimiter)) for line in lines])


def test_parse_items_preserves_very_long_item(frame):
    item = "x y" * 100_000
    assert_rows(
        frame([(f" {item} ,b",)], "value string").select(parse_items("value")),
        [(["b", item],)],
    )


def test_rejects_empty_delimiter(spark):
    with pytest.raises(ValueError, match="delimiter"):
        parse_items("value", "")


def test_normalize_items_returns_canonical_form_and_is_idempotent(basket_frame):
    baskets = [
        *brute.EDGE_CASE_BASKETS,
        [" b ", "a", "a\x1f", ""],
        ["\u3000", "x\u200b", "x"],
        ["e\u0301", "é"],
    ]
    normalized = normalize_items("items")
    assert_rows(
        basket_frame(baskets).select(normalized, normalize_items(normalized)),
        [(brute.canonical(x),) * 2 for x in baskets],
    )


def test_split_record_tokens_preserves_order_duplicates_and_other_whitespace(frame):
    line_df = frame([(" b ,\t,,a\xa0 b,b",)], "value string")
    tokens_df = line_df.select(
        split_record_tokens("value"), split_record_tokens("value", "whitespace")
    )
    assert_rows(
        tokens_df, [(["b", "\t", "a\xa0 b", "b"], ["b", ",", ",,a\xa0", "b,b"])]
    )


@pytest.mark.parametrize(
    ("threshold", "baskets", "count"),
    [
        (Threshold(0.07), 100, 8),
        (Threshold(1), 5, 5),
        (Threshold(1.5), 100, 2),
        (Threshold(11), 10, 11),
        (Threshold(0.5), 0, 0),
        (Threshold(20), 0, 0),
        (Threshold(1e-5), 10**12, 10**7),
        (Threshold(0.1, floor=5), 10, 5),
        (Threshold.at_least(1), 1000, 1),
    ],
)
def test_thresholds_agree_in_python_and_sql(spark, threshold, baskets, count):
    assert threshold.count(baskets) == count
    assert spark.sql(f"SELECT {threshold.sql(f'{baskets}L')}").first()[0] == count


@pytest.mark.parametrize("min_support", [0, -1, math.nan, math.inf])
def test_rejects_invalid_min_support(min_support):
    with pytest.raises(ValueError, match="minimum support"):
        Threshold(min_support)


@pytest.mark.parametrize("min_confidence", [-0.1, 1.1, math.nan])
def test_rejects_invalid_min_confidence(min_confidence):
    with pytest.raises(ValueError, match="minimum confidence"):
        validate_min_confidence(min_confidence)


def test_feature_baskets_include_only_positive_features_and_non_empty_labels(frame):
    items_by_row = {
        (1, 3, math.nan, "0.5", " x "): ["feat_2", "feat_it's ${a}.b", "target_ x "],
        (2, -1, math.inf, "NA", ""): ["feat_10"],
        (3, None, -0.0, "NaN", None): [],
        (4, 0, 1e-9, "0", "y"): ["feat_10", "target_y"],
    }
    features_df = frame(
        items_by_row,
        "feature_set int, feat_2 int, feat_10 double, `feat_it's ${a}.b` string, target string",
    )
    assert_rows(
        feature_baskets(features_df, with_label=True),
        [(row[0], row[-1], items_by_row[row]) for row in items_by_row],
    )
    assert_rows(
        feature_baskets(features_df.select("feature_set").limit(1), with_label=True),
        [(1, [])],
    )


def test_support_formatting_matches_python(frame):
    rng = random.Random(2)
    rounding_cases = [
        *(step / 128 for step in range(129)),
        *((step + 0.5) / 1e6 for step in range(300)),
        1e-9,
        6e-7,
        1234.5,
    ]
    supports = [*rounding_cases, *(rng.random() for _ in range(300))]
    itemsets_df = frame(
        [(["a", "b"], 3, support) for support in supports], ITEMSET_FORMAT.schema
    )
    assert_rows(
        itemsets_df.selectExpr(ITEMSET_FORMAT.line),
        [(f"a,b\tcount=3\tsupport={support:.6f}",) for support in supports],
    )


@pytest.mark.parametrize(
    ("result_format", "row", "line"),
    [
        (
            ITEMSET_FORMAT,
            (["a b", "c\td"], 7, 0.25),
            "a b,c\td\tcount=7\tsupport=0.250000",
        ),
        (
            RULE_FORMAT,
            (["a", "b"], ["c"], 0.75, 3, 0.5),
            "a,b -> c\tconfidence=0.750000\tsupport_count=3\tsupport=0.500000",
        ),
    ],
)
def test_results_round_trip_through_text_format(frame, result_format, row, line):
    assert_rows(
        frame([row], result_format.schema).selectExpr(result_format.line), [(line,)]
    )
    lines_df = frame([(line,)], "line string")
    parsed_df = (
        validate_rule_lines(lines_df)
        if result_format is RULE_FORMAT
        else lines_df.selectExpr(*ITEMSET_PARSE_EXPRS)
    )
    assert_rows(parsed_df.drop("line", "status"), [row])
