"""Tests for the rule classifier and the basket completion model, evaluated on synthetic holdout baskets."""

import math
import random

from basketry.jobs.models import evaluate_classifier, evaluate_completion
from tests.compare import assert_rows

TRAINING_SCHEMA = "items array<string>, label string"
HOLDOUT_SCHEMA = "id int, items array<string>, true_label string"
RECEIPT_ROW_SCHEMA = "receipt int, place int, item int"


def labelled_baskets(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    typical_items = {"fruit": "abc", "tools": "cde", "toys": "afg"}

    def generate_basket(label: str) -> list[str]:
        return [
            item
            for item in "abcdefgh"
            if rng.random() < (0.9 if item in typical_items[label] else 0.1)
        ]

    return [
        (generate_basket(label), label)
        for label in rng.choices(list(typical_items), [5, 3, 1], k=count)
    ]


def make_receipt_frames(frame, *datasets) -> list:
    rows_per_dataset = (
        [
            (basket_id, *line_item)
            for basket_id, items in enumerate(baskets)
            for line_item in enumerate(items)
        ]
        for baskets in datasets
    )
    return [frame(rows, RECEIPT_ROW_SCHEMA) for rows in rows_per_dataset]


def test_classifier_is_accurate_and_reports_correct_confidences(spark, frame, tmp_path):
    training = [*labelled_baskets(13, 300), ([], "toys")]
    holdout = [*labelled_baskets(14, 100), ([], None), (["unknown"], None)]
    holdout_df = frame(
        [(basket_id, *row) for basket_id, row in enumerate(holdout)], HOLDOUT_SCHEMA
    )
    evaluation = evaluate_classifier(
        frame(training, TRAINING_SCHEMA), holdout_df, str(tmp_path / "model")
    )
    predictions = sorted(evaluation.predictions.collect())

    assert [row.id for row in predictions] == list(range(len(holdout)))
    assert (
        evaluation.scores["accuracy"]
        == sum(row.label == row.true_label for row in predictions) / 100
        > 0.85
    )
    assert [(row.antecedent, row.label) for row in predictions[-2:]] == [
        ([], "fruit")
    ] * 2
    saved_antecedents = [
        row.antecedent for row in spark.read.parquet(str(tmp_path / "model")).collect()
    ]
    for row in predictions:
        labels = [
            label for items, label in training if set(row.antecedent) <= set(items)
        ]
        assert row.confidence == labels.count(row.label) / len(labels)
        assert row.antecedent in saved_antecedents
        assert set(row.antecedent) <= set(holdout[row.id][0])


def test_classifier_predicts_null_without_training_data(frame, tmp_path):
    evaluation = evaluate_classifier(
        frame([], TRAINING_SCHEMA),
        frame([(1, ["a"], None)], HOLDOUT_SCHEMA),
        str(tmp_path / "model"),
    )
    assert_rows(evaluation.predictions, [(1, None, [], None, None)])
    assert math.isnan(evaluation.scores["accuracy"])


def test_completion_outperforms_popularity_baseline(frame, tmp_path):
    training = [[0, 1]] * 30 + [[item, item + 100] for item in range(10, 20)] * 3
    holdout = [[10, 10, 110], [0, 111, 11], [0, 1], [999, 0], [5, 5]]
    evaluation = evaluate_completion(
        *make_receipt_frames(frame, training, holdout),
        "receipt",
        "place",
        f"{tmp_path}/model",
        2,
    )
    expected = [
        (0, 110, [110], True),
        (1, 11, [1, 11], True),
        (2, 1, [1], True),
        (3, 0, [], False),
    ]
    assert_rows(evaluation.predictions, expected)
    assert evaluation.scores == {"hit_rate": 0.75, "baseline_hit_rate": 0.5}


def test_completion_supports_unlimited_rules_per_item_and_multi_item_antecedents(
    frame, tmp_path
):
    training = (
        [[0, item] for item in range(1, 12)] * 4
        + [[0, 99], [20, 21, 22]] * 3
        + [[20, 30], [21, 30]] * 5
    )
    holdout = [[*range(12), 99], [20, 21, 22]]
    evaluation = evaluate_completion(
        *make_receipt_frames(frame, training, holdout),
        "receipt",
        "place",
        f"{tmp_path}/model",
        1,
    )
    assert_rows(evaluation.predictions, [(0, 99, [99], True), (1, 22, [22], True)])


def test_completion_learns_rule_for_low_support_pair(frame, tmp_path):
    training = [[0, 1]] * 2997 + [[7, 8]] * 3
    evaluation = evaluate_completion(
        *make_receipt_frames(frame, training, [[7, 8]]),
        "receipt",
        "place",
        f"{tmp_path}/model",
    )
    assert_rows(evaluation.predictions, [(0, 8, [8], True)])


def test_classifier_learns_four_feature_rule_when_required(frame, tmp_path):
    training = [(list("abcd"), "all")] * 6 + [
        (list(features), "some") for features in ("abc", "abd", "acd", "bcd")
    ] * 8
    holdout_df = frame([(1, list("abcd"), "all")], HOLDOUT_SCHEMA)
    evaluation = evaluate_classifier(
        frame(training, TRAINING_SCHEMA), holdout_df, f"{tmp_path}/model"
    )
    assert_rows(evaluation.predictions, [(1, "all", list("abcd"), "all", 1.0)])
