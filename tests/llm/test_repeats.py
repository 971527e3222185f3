"""Tests for byte-level and word-level substring deduplication against brute-force implementations."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import repeats
from basketry.llm.substring_dedup import remove_repeated_words
from basketry.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from basketry.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_rows
from tests.llm import brute
from tests.llm.samples import random_text, repetitive_documents

REFERENCE_IMPLEMENTATIONS = {
    remove_repeated_bytes: brute.without_repeated_bytes,
    remove_repeated_words: brute.without_repeated_words,
}
parametrize_removers = pytest.mark.parametrize("remove", REFERENCE_IMPLEMENTATIONS)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"\xff", b"abababababababab"]), min_size=1
    ).map(b"".join)
)
def test_suffix_lcp_and_lpf_arrays_match_definitions(data):
    starts = np.arange(len(data))
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), starts, len(data) - starts
    )
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:], strict=False)
    ]
    expected_lpf = [
        max(
            (
                len(commonprefix([data[start:], data[offset:]]))
                for offset in range(start)
            ),
            default=0,
        )
        for start in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp, 1).tolist() == expected_lpf


@pytest.mark.parametrize(
    ("remove", "length"), [(remove_repeated_bytes, 50), (remove_repeated_words, 20)]
)
def test_removes_duplicates_and_keeps_first_occurrence(corpus, remove, length):
    documents = repetitive_documents()
    assert_rows(
        remove(corpus(documents), length),
        REFERENCE_IMPLEMENTATIONS[remove](documents, length),
    )


@parametrize_removers
@pytest.mark.parametrize("length", [1, 4, 9])
def test_removes_dense_repeats_across_shards(corpus, monkeypatch, remove, length):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    documents = [
        (seed // 2, " ".join(random_text(seed, seed % 9, "a b").replace(" ", "")))
        for seed in range(120)
    ]
    assert_rows(
        remove(corpus(documents), length),
        REFERENCE_IMPLEMENTATIONS[remove](documents, length),
    )


@parametrize_removers
@pytest.mark.parametrize("hot_places", [1, 12], ids=["all keys hot", "some keys hot"])
def test_hot_key_splitting_preserves_results(corpus, monkeypatch, remove, hot_places):
    monkeypatch.setattr(repeats, "HOT_KEY_PLACES", hot_places)
    monkeypatch.setattr(repeats, "PLACES_PER_ECHO", 1)
    dense_documents = [
        (
            1000 + seed // 2,
            " ".join(random_text(seed, 12, "a a a a a b").replace(" ", "")),
        )
        for seed in range(120)
    ]
    documents = repetitive_documents() + dense_documents
    assert_rows(
        remove(corpus(documents), 20), REFERENCE_IMPLEMENTATIONS[remove](documents, 20)
    )


@pytest.mark.parametrize(
    ("remove", "length"), [(remove_repeated_bytes, 16), (remove_repeated_words, 6)]
)
def test_line_shared_by_all_documents_does_not_cause_task_skew(
    corpus, monkeypatch, remove, length
):
    documents = [
        (n, f"{n} {n * 7} {n * 11} all rights reserved {n * 13} {n * 17} {n * 19}")
        for n in range(600)
    ]
    original_unpack = repeats._unpack

    def unpack_with_size_limit(payloads, record_dtype):
        senders, records = original_unpack(payloads, record_dtype)
        if "id" in (record_dtype.names or ()) and len(set(records["id"])) > 300:
            raise MemoryError("one task got most documents")
        return senders, records

    overrides = {
        "SHARD_BYTES": 400,
        "HOT_KEY_PLACES": 50,
        "PLACES_PER_ECHO": 2,
        "_unpack": unpack_with_size_limit,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(repeats, name, value)
    assert_rows(
        remove(corpus(documents), length),
        REFERENCE_IMPLEMENTATIONS[remove](documents, length),
    )


def test_handles_multi_megabyte_periodic_text(corpus):
    documents = [
        (1, "la " * 700_000),
        (2, "Oh, " + "la " * 900_000 + "the end. " + "la " * 20),
    ]
    spans_df = remove_repeated_bytes(corpus(documents)).select("doc_id", "spans")
    assert_rows(spans_df, [(1, []), (2, [(3, 2_700_004), (2_700_012, 2_700_073)])])


def test_byte_deduplication_respects_document_boundaries_and_keeps_internal_repeats(
    corpus,
):
    documents = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "xyzwxyzw"), (5, "abcdé")]
    deduplicated_df = remove_repeated_bytes(corpus(documents), 4).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_rows(deduplicated_df, [*documents[:4], (5, "é")])


@parametrize_removers
@pytest.mark.parametrize(
    "documents", [[], [(1, None), (2, "")]], ids=["no rows", "no text"]
)
def test_handles_empty_corpus_and_missing_text(corpus, remove, documents):
    assert_rows(
        remove(corpus(documents), 20), REFERENCE_IMPLEMENTATIONS[remove](documents, 20)
    )
