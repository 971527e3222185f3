"""End-to-end rule model jobs: train, persist, predict from the persisted rules, and evaluate on held-out baskets."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketry.operators import completion
from basketry.operators.classifier import classify, learn_class_rules
from basketry.sources.scratch import checkpoint, store, store_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions and metrics for held-out baskets. A metric is NaN if there are no samples to compute it from."""

    predictions: DataFrame
    scores: dict[str, float]


def evaluate_classifier(
    train_df: DataFrame,
    test_df: DataFrame,
    model: str,
    min_support: float = 0.25,
    max_length: float = math.inf,
) -> Evaluation:
    """Learn class rules from ``train_df`` (items, label), save them to ``model``, and evaluate their ``accuracy``.

    ``test_df`` has ``items``, identifier columns, and ``true_label`` where it is known. A rule must reach
    ``min_support`` within its class, and may have any number of items unless ``max_length`` is set.
    """
    rules = store_table(learn_class_rules(train_df, min_support, max_length), model)
    scored = store(
        classify(test_df, rules.frame),
        cases="count(true_label)",
        hits="count_if(label = true_label)",
    )
    return _report_evaluation(
        scored.frame,
        model,
        accuracy=_hit_rate(scored.measures["hits"], scored.measures["cases"]),
    )


def evaluate_completion(
    train_df: DataFrame,
    test_df: DataFrame,
    key: str,
    position: str,
    model: str,
    limit: int = 5,
    min_support: float = 0.001,
    min_confidence: float = 0.02,
    max_length: float = math.inf,
) -> Evaluation:
    """Learn item rules, save them to ``model``, and evaluate how well they predict each test basket's last item.

    Both inputs are in long format with a non-null ``item``. The metrics are the rules' ``hit_rate`` and the
    ``baseline_hit_rate`` of suggesting the most popular items. Rules are filtered only by support and confidence,
    unless ``max_length`` caps their number of items.
    """
    rules = store_table(
        completion.learn_item_rules(
            train_df, key, min_support, min_confidence, max_length
        ),
        model,
    )
    masked_df = checkpoint(completion.hold_out_last_item(test_df, key, position))
    completed_df = completion.complete(masked_df, key, rules.frame, limit)
    scored = store(
        completed_df.selectExpr("*", "array_contains(suggestions, hidden) AS hit"),
        hits="count_if(hit)",
    )
    popularity = store(completion.rank_by_popularity(train_df, key))
    baseline_hits = (
        completion.popularity_hits(masked_df, key, popularity, limit)
        .where("hit")
        .count()
    )
    return _report_evaluation(
        scored.frame,
        model,
        hit_rate=_hit_rate(scored.measures["hits"], scored.rows),
        baseline_hit_rate=_hit_rate(baseline_hits, scored.rows),
    )


def _hit_rate(hits: int, total: int) -> float:
    return hits / total if total else math.nan


def _report_evaluation(
    predictions: DataFrame, model: str, **scores: float
) -> Evaluation:
    log.info("the rules in %s score %s", model, scores)
    return Evaluation(predictions, scores)
