"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import random

from basketry.llm.pii import detect_pii, mask_pii
from tests.compare import assert_rows
from tests.llm import brute
from tests.llm.samples import CONFLICTING_COLUMNS

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"

MASKING_CASES = {
    f"pay {CARD} now": "pay [CARD] now",
    f"card {CARD} 12 2030": "card [CARD] 12 2030",
    f"to {IBAN} BY FRIDAY": "to [IBAN] BY FRIDAY",
    "to BE68 5390 0754 7034 NOW": "to [IBAN] NOW",
    "\U0001f34b a.b@example.org, 10.0.0.255": "\U0001f34b [EMAIL], [IP]",
    "+1 (555) 555-0100 or 2001:db8::1": "[PHONE] or [IP]",
    "me@10.0.0.1": "[EMAIL]",
    "call (555) 555-0100": "call [PHONE]",
    "SSN: 123-45-6789": "SSN: [SSN]",
    'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "4111 1111 1111 1112",
    "GB83 WEST 1234 5698 7654 33",
    "10.0.0.256",
    "(555) 555-0100",
    "call about order 555-555-0100",
    "123-45-6789",
    "ssn 000-45-6789",
    'hash = "0a1b2c3d4e5f6a7b8c9d0e1f"',
    "",
    None,
]


def test_base_spans_match_reference_patterns(corpus):
    fragments = [
        "a",
        "é",
        "@",
        "@b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "+1",
        "(5)",
        "0",
        "1.2",
        "256",
        "007.",
        "5550100",
        CARD,
    ]
    rng = random.Random(1)
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(4000)
    ]
    pii_df = detect_pii(corpus(documents))
    base_spans_df = pii_df.selectExpr(
        "doc_id",
        "transform(filter(spans, s -> s.base), s -> struct(s.kind, s.start, s.end))",
    )
    assert_rows(
        base_spans_df, [(doc_id, brute.base_spans(text)) for doc_id, text in documents]
    )


def test_masking_uses_checksums_and_context(corpus):
    documents_df = corpus(
        [(None, text) for text in [*MASKING_CASES, *MASKING_CASES, *NON_PII_TEXTS]]
    )
    masked_df = mask_pii(documents_df)
    assert masked_df.columns == documents_df.columns
    expected_texts = [*MASKING_CASES.values(), *MASKING_CASES.values(), *NON_PII_TEXTS]
    assert_rows(
        masked_df,
        [(None, text, *["mine"] * len(CONFLICTING_COLUMNS)) for text in expected_texts],
    )
    assert_rows(mask_pii(documents_df.limit(0)), [])


def test_context_adjusts_score_without_dropping_base_span(corpus):
    pii_df = detect_pii(
        corpus(enumerate(["version 1.2.3.4", "1.2.3.4", "server 1.2.3.4"]))
    )
    assert_rows(
        pii_df.select("doc_id", "spans.score"), [(0, [0.25]), (1, [0.6]), (2, [0.95])]
    )


def test_long_character_runs_take_linear_time(corpus):
    runs = [
        "a" * 500_000 + "@",
        "1" * 500_000 + ".2.3",
        "9" * 9000 + ".1.1.1",
        "+1" + " " * 500_000,
        "a." * 250_000,
    ]
    pii_df = detect_pii(
        corpus([(doc_id, f"{run} ; x@example.org") for doc_id, run in enumerate(runs)])
    )
    assert_rows(
        pii_df.select("spans.kind", "spans.start"),
        [(["email"], [len(run) + 3]) for run in runs],
    )
