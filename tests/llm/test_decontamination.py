"""Tests for benchmark contamination detection on synthetic documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.alignment import align
from basketry.llm.decontamination import LeakCriteria, drop_contaminated, find_leaks
from tests.compare import assert_rows
from tests.llm import brute
from tests.llm.samples import replace_words, random_text

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEMPLATE = "which of the following is"
ITEMS = [
    (1, random_text(1, 40)),
    (2, f"{TEMPLATE} {random_text(2, 25)}"),
    (3, "to be or not to be"),
    (4, None),
    (5, "two words"),
]

word_lists = st.lists(st.integers(0, 3), min_size=1, max_size=25)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(word_lists, word_lists), min_size=1))
def test_alignment_scores_match_reference_implementation(pairs):
    def flatten(lists):
        offsets = np.cumsum([0, *map(len, lists)])
        return np.concatenate(lists), np.column_stack([offsets[:-1], offsets[1:]])

    items, passages = zip(*pairs, strict=True)
    for (item, passage), score, start, end in zip(
        pairs, *align(*flatten(items), *flatten(passages)), strict=True
    ):
        assert (
            score
            == brute.alignment_score(item, passage)
            == brute.alignment_score(item, passage[start:end])
        )


def test_detects_exact_edited_and_partial_copies_without_false_positives(
    corpus, frame, any_size
):
    item = ITEMS[0][1]
    words = item.split()
    leaks = {
        1: (
            f"{random_text(10, 30_000)} {item} {random_text(11, 9)}",
            1,
            80,
            30_000,
            30_040,
        ),
        2: ("“" + item.upper().replace(" ", ", ") + "”", 1, 80, 0, 40),
        3: (replace_words(item, range(3, 39, 4)), 1, 53, 0, 40),
        4: (
            " ".join([*words[:10], "one", "more", *words[10:20], *words[23:]]),
            1,
            69,
            0,
            39,
        ),
        5: (" ".join(words[20:33]), 1, 26, 0, 13),
        6: ("To be, or not to be?", 3, 12, 0, 6),
        **{doc_id: (f"{ITEMS[1][1]} " * 3, 2, 60, 0, 30) for doc_id in range(100, 600)},
    }
    clean_texts = [f"{TEMPLATE} {random_text(seed, 30)}" for seed in range(20, 60)]
    clean_texts += [
        " ".join(words[:7]),
        " ".join(reversed(words)),
        "two words",
        "not to be",
        None,
        "",
    ]
    documents = [
        *((doc_id, leak[0]) for doc_id, leak in leaks.items()),
        *enumerate(clean_texts, 1000),
        (None, item),
    ]
    leaks_df = find_leaks(
        corpus([*documents, documents[2]]), frame([*ITEMS, (9, item)], BENCHMARK_SCHEMA)
    )
    assert_rows(
        leaks_df.drop("similarity"),
        [(doc_id, *leak[1:]) for doc_id, leak in leaks.items()],
    )


def test_boilerplate_shared_by_many_items_is_not_flagged(corpus, frame, any_size):
    prefix = random_text(70, 30)
    middle = random_text(71, 15)
    questions = {
        item_id: f"{prefix} {random_text(item_id, 20)}" for item_id in range(100, 200)
    }
    templated_items = {
        item_id: f"{prefix} q{item_id} a b c d {middle} e f g h r{item_id}"
        for item_id in range(200, 300)
    }
    name_items = {item_id: f"{prefix} name{item_id}" for item_id in range(300, 400)}
    leaks = {
        101: questions[101],
        102: f"{random_text(1, 50)} {random_text(102, 20)}",
        103: replace_words(questions[103], {4, 35, 44}),
        201: templated_items[201],
        301: name_items[301],
    }
    clean_texts = [f"{prefix} {random_text(seed, 20)}" for seed in range(500, 540)]
    clean_texts += [
        f"{prefix} {middle}",
        " ".join(questions[104].split()[:33]),
        "name302",
        f"{prefix} name",
    ]
    documents_df = corpus([*leaks.items(), *enumerate(clean_texts, 1000)])
    leaks_df = find_leaks(
        documents_df,
        frame((questions | templated_items | name_items).items(), BENCHMARK_SCHEMA),
    )
    assert_rows(
        leaks_df.select("doc_id", "item_id"), [(doc_id, doc_id) for doc_id in leaks]
    )


def test_boilerplate_only_item_requires_full_match(corpus, frame):
    template = random_text(70, 30)
    items = [
        (0, template),
        *(
            (item_id, f"{template} {random_text(item_id, 20)}")
            for item_id in range(100, 200)
        ),
    ]
    documents_df = corpus(
        [(1, f"{template} {random_text(1, 20)}"), (2, " ".join(template.split()[:20]))]
    )
    assert_rows(
        find_leaks(documents_df, frame(items, BENCHMARK_SCHEMA)).select(
            "doc_id", "item_id"
        ),
        [(1, 0)],
    )


def test_shared_passage_matches_all_its_questions_but_instruction_matches_none(
    corpus, frame, any_size
):
    instruction = random_text(70, 20)
    groups = {1: range(100, 150), 2: range(200, 251), 3: range(300, 400)}
    items = [
        (n, f"{instruction} {random_text(seed, 300)} q{n} {random_text(n, 9)}")
        for seed in groups
        for n in groups[seed]
    ]
    copies = {
        1: (random_text(1, 300), 1, 600),
        2: (random_text(2, 300), 2, 600),
        3: (" ".join(random_text(2, 300).split()[100:113]), 2, 26),
        4: (replace_words(random_text(3, 300), range(5, 295, 10)), 3, 513),
    }
    documents_df = corpus(
        [
            *((doc_id, copy[0]) for doc_id, copy in copies.items()),
            (5, f"{instruction} {random_text(9, 40)}"),
        ]
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, (_, seed, score) in copies.items()
        for item_id in groups[seed]
    ]
    assert_rows(
        find_leaks(documents_df, frame(items, BENCHMARK_SCHEMA)).select(
            "doc_id", "item_id", "score"
        ),
        expected,
    )


def test_detects_edited_copies_of_mostly_boilerplate_items(corpus, frame):
    prefix = random_text(70, 30)
    questions = {
        item_id: f"{prefix} {random_text(item_id, 20)}" for item_id in range(100, 160)
    }
    short_items = {
        1: f"{prefix} {random_text(1, 6)}",
        2: f"{prefix} name",
        3: f"{prefix} {random_text(3, 8)}",
    }
    variants = {
        item_id: f"{random_text(71, 15)} {item_id} {random_text(72, 15)}"
        for item_id in range(200, 260)
    }
    copies = [
        replace_words(short_items[1], {4, 32}),
        replace_words(short_items[2], {10, 28}),
        replace_words(short_items[3], {34}),
        replace_words(variants[200], {5}),
    ]
    documents_df = corpus(list(enumerate([*copies, replace_words(prefix, {4})], 1)))
    leaks_df = find_leaks(
        documents_df,
        frame((questions | short_items | variants).items(), BENCHMARK_SCHEMA),
    )
    assert_rows(
        leaks_df.select("doc_id", "item_id"),
        [(1, 1), (2, 2), (3, 3), *((4, item_id) for item_id in variants)],
    )


def test_long_configured_instruction_is_not_flagged(corpus, frame):
    instruction = random_text(70, 100)
    items = [
        (item_id, f"{instruction} {random_text(item_id, 10)}") for item_id in range(3)
    ]
    documents_df = corpus([(1, instruction), (2, replace_words(items[2][1], {50}))])
    leaks_df = find_leaks(
        documents_df,
        frame(items, BENCHMARK_SCHEMA),
        LeakCriteria(instructions=(instruction,)),
    )
    assert_rows(leaks_df.select("doc_id", "item_id"), [(2, 2)])


@pytest.mark.parametrize(
    "items", [[(None, random_text(1, 40))], []], ids=["an item without id", "no items"]
)
def test_drop_contaminated_preserves_clean_rows(corpus, frame, items):
    documents_df = corpus(
        [(1, random_text(1, 40)), (2, None), (3, "clean"), (3, "clean")]
    )
    expected = documents_df.where(f"doc_id > {len(items)}").collect()
    assert_rows(
        drop_contaminated(documents_df, frame(items, BENCHMARK_SCHEMA)), expected
    )


def test_empty_corpus_returns_no_leaks(corpus, frame):
    assert_rows(find_leaks(corpus([]), frame(ITEMS, BENCHMARK_SCHEMA)), [])
