"""Tests for language identification and quality scoring on held-out synthetic documents."""

from itertools import combinations

import numpy as np
import pytest

from basketry.llm.language import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from basketry.llm.quality import FactorisationMachine, fit_quality_model, score_quality
from basketry.llm.sparse import SparseRows
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import random_text

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ba de schö ung zü", "cc": "да не то ра жи"}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = LanguageTrainingConfig(steps=60)


def make_labelled_documents(seeds, num_words: int) -> list[tuple]:
    return [
        (seed, random_text(seed, num_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def language_model(corpus):
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "zz"),
        (2, "unlabelled", None),
        *make_labelled_documents([0], 40),
    ]
    return fit_language_model(
        corpus(make_labelled_documents(range(40), 40) + edge_cases, LABELLED_SCHEMA),
        FAST_TRAINING,
    )


def test_sparse_model_identifies_language_of_unseen_texts(corpus, language_model):
    mixed_language_doc = (
        0,
        random_text(1, 300, SYLLABLES["aa"])
        + random_text(2, 60_000, SYLLABLES["cc"]).upper(),
        "cc",
    )
    predictions = identify_language(
        corpus(
            [*make_labelled_documents(range(100, 140), 8), mixed_language_doc],
            LABELLED_SCHEMA,
        ),
        language_model,
    )
    assert_rows(
        predictions.where("lang != lang_pred OR score NOT BETWEEN 0.5 AND 1"), []
    )
    assert language_model.languages == tuple(SYLLABLES)
    assert np.mean(language_model.weights != 0) < 0.01


def test_l1_penalty_zeroes_weights_and_training_is_partition_invariant(corpus):
    documents = corpus(make_labelled_documents(range(20), 40), LABELLED_SCHEMA)
    l1_config = LanguageTrainingConfig(steps=60, l1=1.0)
    baseline_weights, l1_weights, repartitioned_weights = (
        fit_language_model(df, config).weights
        for df, config in (
            (documents, FAST_TRAINING),
            (documents, l1_config),
            (documents.repartition(3), l1_config),
        )
    )
    assert 0 < np.count_nonzero(l1_weights) < np.count_nonzero(baseline_weights) / 2
    assert np.array_equal(l1_weights, repartitioned_weights)


def test_long_texts_reduce_sample_size_without_dropping_languages(corpus, executed):
    documents = corpus(make_labelled_documents(range(40), 400), LABELLED_SCHEMA)
    model = fit_language_model(
        documents, LanguageTrainingConfig(steps=60, sample_grams=300_000)
    )
    (sample,) = (df for df in executed if "variant" in df.columns)
    assert 20 < sample.where("variant = 0").count() < 40
    assert model.languages == tuple(SYLLABLES)


def test_texts_without_letters_are_undetermined_and_filtered_out(
    corpus, language_model
):
    documents = corpus(
        [
            (1, None),
            (1, ""),
            (None, "12 ?! \U0001f34b\u0301"),
            (2, "kilo mulo"),
            (3, "дане"),
        ]
    )
    undetermined = identify_language(documents, language_model).where(
        "lang_pred = 'und' AND score = 0"
    )
    assert_rows(undetermined.select("doc_id"), [(1,), (1,), (None,)])
    assert_rows(
        filter_by_language(documents, language_model),
        documents.where("doc_id > 1").collect(),
    )
    assert_rows(
        filter_by_language(documents, language_model, ("cc",)),
        documents.where("doc_id = 3").collect(),
    )


def test_models_return_defaults_for_empty_training_data(corpus, frame):
    empty_df = corpus([], LABELLED_SCHEMA)
    document = corpus([(1, "some text")])
    assert_rows(
        identify_language(document, fit_language_model(empty_df)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    model = fit_quality_model(empty_df, frame([(1, 1)], LABEL_SCHEMA))
    assert_rows(score_quality(document, model).select("score"), [(0.5,)])
    assert_rows(score_quality(empty_df, model), [])


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(1)
    rows = SparseRows(np.array([0, 4, 4]), np.array([0, 2, 3, 5]), rng.normal(size=4))
    labels = np.array([1.0, 0.0])
    model = FactorisationMachine(0.3, rng.normal(size=(4, 6)))
    terms = model.parameters[:, rows.features] * rows.values
    pairwise_sum = sum(
        terms[1:, i] @ terms[1:, j] for i, j in combinations(range(4), 2)
    )
    assert model.logits(rows)[0] == pytest.approx(
        [0.3 + terms[0].sum() + pairwise_sum, 0.3]
    )

    def compute_loss(parameters) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * FactorisationMachine(0.3, parameters).logits(rows)[0]
        ).mean()

    step = 1e-6 * rng.normal(size=(4, 6))
    central_difference = (
        compute_loss(model.parameters + step) - compute_loss(model.parameters - step)
    ) / 2
    assert (model.gradients(rows, labels)[1] * step).sum() == pytest.approx(
        central_difference, rel=1e-4
    )


def test_quality_model_separates_junk_from_prose_and_scores_edge_cases(corpus, frame):
    def make_text(seed: int) -> str:
        words = random_text(seed, 20 + seed % 50)
        return [
            f"{words}.",
            f"{words}.",
            words.replace(" ", " | "),
            f"{words[:4]} " * 40,
        ][seed % 4]

    edge_cases = [
        (None, "no id"),
        (0, make_text(0)),
        (500, None),
        (501, ""),
        (502, random_text(1, 100_000)),
    ]
    documents = corpus([(seed, make_text(seed)) for seed in range(200)] + edge_cases)
    labels = [(seed, int(seed % 4 < 2)) for seed in range(120)] + [
        (0, 1),
        (None, 0),
        (500, None),
        (501, 7),
        (999, 1),
    ]
    scores = collect_rows(
        score_quality(
            documents, fit_quality_model(documents, frame(labels, LABEL_SCHEMA))
        ).select("score")
    )
    assert [score >= 0.5 for (score,) in scores[120:200]] == [
        seed % 4 < 2 for seed in range(120, 200)
    ]
    assert all(0 <= score <= 1 for (score,) in scores)
    assert (scores[201], scores[202]) == (scores[0], scores[203])


def test_quality_model_learns_word_metadata_interaction(corpus, frame):
    rows = [
        (doc_id, ["left", "kind"][doc_id % 2], [None, "web"][doc_id // 2 % 2])
        for doc_id in range(80)
    ]
    documents = corpus(rows, "doc_id bigint, text string, origin string")
    labels = frame(
        [(doc_id, int(doc_id % 4 in (1, 2))) for doc_id in range(60)], LABEL_SCHEMA
    )
    scored = score_quality(
        documents, fit_quality_model(documents, labels, metadata=["origin"])
    )
    assert_rows(scored.where("(score > 0.5) != (doc_id % 4 IN (1, 2))"), [])
