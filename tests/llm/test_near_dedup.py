"""Tests for near-duplicate grouping against brute-force pairwise comparison of shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import near_dedup
from basketry.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from basketry.llm.shingles import TensoredBanding, build_shingle_sets
from tests.compare import assert_rows
from tests.llm import brute
from tests.llm.samples import CONFLICTING_COLUMNS, replace_words, random_text


def edge_case_documents() -> list[tuple]:
    """Build documents that cover near-duplicate edge cases.

    Includes a transitive chain, variants on both sides of the similarity threshold, non-duplicates
    that share a passage, a pair exactly at the threshold, and null, empty or very short texts.
    """
    rng = random.Random(1)
    chain_words = random_text(1, 400).split()
    boundary_words = random_text(2, 13).split()
    texts = [
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            replace_words(
                random_text(3, 120), rng.sample(range(0, 120, 10), rng.randint(2, 5))
            )
            for _ in range(60)
        ),
        *(
            f"{random_text(4, 60)} {random_text(100 + seed, seed)}"
            for seed in range(4, 30)
        ),
        *[random_text(5, 40)] * 30,
        *(" ".join(boundary_words[:count]) for count in (13, 11, 9)),
        *(replace_words(random_text(6, 20_000), {position}) for position in (5, 900)),
        *[
            None,
            "",
            " \n",
            "One two",
            "one\tTWO ",
            "two one",
            "É",
            "é",
            "a a a a",
            "a a a a a a",
            "a a a",
        ],
    ]
    rng.shuffle(texts)
    return [(3 * index - 50, text) for index, text in enumerate(texts)]


def test_groups_match_brute_force_regardless_of_tiling(corpus, monkeypatch, any_size):
    monkeypatch.setattr(near_dedup, "TILE_SIDE_SHINGLES", 3_000)
    documents = edge_case_documents()
    assert_rows(
        find_near_duplicate_groups(corpus(documents), 4).drop("n_rows"),
        brute.near_duplicate_groups(documents, 4),
    )


def test_keeps_one_row_per_group_with_all_columns(corpus):
    text = random_text(7, 80)
    other_text = random_text(8, 30)
    expected = [(1, replace_words(text, {0})), (3, other_text), (4, None), (5, "")]
    documents_df = corpus(
        [
            *expected,
            (2, text),
            (3, other_text),
            (3, "shorter"),
            (None, "no id"),
            (9, other_text),
        ]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_tie_break_on_other_columns_is_independent_of_row_order(corpus, sources):
    documents_df = corpus(
        [(1, "same text", source) for source in sources],
        "doc_id bigint, text string, source string",
    )
    assert_rows(drop_near_duplicates(documents_df).select("source"), [("a",)])


def test_empty_corpus_returns_no_groups(corpus):
    assert_rows(find_near_duplicate_groups(corpus([])), [])


def test_lsh_collision_rate_matches_theoretical_probability():
    banding, texts = TensoredBanding(half_keys=3), []
    for seed in range(1500):
        words = [f"{seed}-{index}" for index in range(40)]
        texts += [" ".join(words[:30]), " ".join(words[10:])]
    half_keys = banding.halves(*build_shingle_sets(pa.array(texts), 1))
    key_matches = half_keys[::2] == half_keys[1::2]
    collides = key_matches[:, ::2].any(axis=1) & key_matches[:, 1::2].any(axis=1)
    assert 1 - np.mean(collides) == pytest.approx(banding.miss_chance(0.5), abs=0.04)
    assert TensoredBanding().miss_chance(0.8) < 2e-7
