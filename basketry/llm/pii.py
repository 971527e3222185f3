"""Detect and mask PII using regex matching, checksum validation and context-based scoring."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from basketry.llm.corpus import add_text_columns, sanitize_text, unique_column_name

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, base: boolean>>"
_WORD_RE = regex.compile(r"\p{L}+")
_NON_DIGIT_RE = regex.compile(r"[^0-9]+")

# Context words indicating that a nearby number is not PII.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order release serial sku ticket tracking version".split()
)


def passes_luhn(digits: str) -> bool:
    values = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN. The input must not contain spaces."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_card(text: str) -> bool:
    digits = _NON_DIGIT_RE.sub("", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_NON_DIGIT_RE.sub("", text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_letters_and_digits(text: str) -> bool:
    return any(map(str.isdigit, text)) and any(map(str.isalpha, text))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one PII type. ``hint`` is a cheap prefilter regex; texts that don't match it are skipped.

    Validated spans from a ``base`` recogniser are always reported; other spans must reach the minimum score. If
    ``shortens`` is set, a match that fails validation is retried with its last word removed.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    base: bool = False
    shortens: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            candidate = match[0]
            while candidate and not self.confirms(candidate):
                candidate = candidate.rpartition(" ")[0] if self.shortens else ""
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(_WORD_RE.findall(context_text.lower()))
                context_score = bool(words.intersection(self.context.split())) - bool(
                    words & _NON_PII_CONTEXT_WORDS
                )
                score = min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_score))
                yield Span(self.kind, start, end, round(score, 2), self.base)


_IP_CONTEXT_WORDS = "address client gateway host ip ipv login server"
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)

# (*SKIP) skips the whole run after a failed match at its start, which keeps the search linear without changing results.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirms=bool,
        score=0.8,
        context="contact correo courriel email mail mailto",
        base=True,
    ),
    Recogniser(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        r"\d\.\d+\.\d",
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        base=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"\d([ -]?\d){13}",
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+\d",
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}\d\d",
        confirms=_is_iban,
        score=0.9,
        context="account bank compte cuenta iban konto transfer",
        shortens=True,
    ),
    Recogniser(
        "card",
        r"\b[2-6][0-9]{3}(?:[ .-]?[0-9]{4}){3}\b",
        r"(\d{4}[ .-]?){4}",
        _is_card,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"\d-\d\d-\d",
        confirms=_is_social_security_number,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recogniser(
        kind="phone",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        hint=r"\d([ ()./-]{0,2}\d){9}",
        confirms=_is_phone,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)\b",
        hint=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        confirms=_is_ipv6,
        score=0.6,
        context=_IP_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="secret",
        pattern=r"""[=:] ?["']?\K[A-Za-z0-9][A-Za-z0-9_/+-]{19,}+={0,2}""",
        hint=r"""[=:] ?["']?[\w/+-]{20}""",
        confirms=_has_letters_and_digits,
        score=0.3,
        context="apikey auth bearer credential key passwd password secret token",
    ),
)


def detect_pii(
    documents: DataFrame, text_column: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add or replace a ``spans`` column listing the kind, start, end, score and base flag of each PII match.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by order in RECOGNISERS. Base
    spans may overlap; other spans are dropped if contained in a reported span. Each row is processed independently and
    without truncation. Null or empty text produces no spans.
    """
    return add_text_columns(
        documents,
        lambda texts: [_find_spans(texts, min_score)],
        f"spans {_SPANS_TYPE}",
        sanitize_text(text_column),
    )


def mask_pii(
    documents: DataFrame, text_column: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Replace each span that ``detect_pii`` finds with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the first. Rows, columns and null texts are preserved.
    """

    def mask_batch(texts: pa.Array) -> list:
        texts_with_spans = zip(texts, _find_spans(texts, min_score), strict=True)
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    masked_column = unique_column_name(documents, "masked")
    masked_df = add_text_columns(
        documents, mask_batch, f"{masked_column} string", sanitize_text(text_column)
    )
    return masked_df.withColumn(text_column, coalesce(masked_column, text_column)).drop(
        masked_column
    )


def _find_spans(texts: pa.Array, min_score: float) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(r.hint for r in RECOGNISERS))
    )
    candidate_texts = texts.take(candidate_rows)
    for recogniser in RECOGNISERS:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, recogniser.hint)
        ).to_pylist():
            valid_spans = recogniser.spans(texts[row].as_py())
            spans_by_row[row] += (
                span for span in valid_spans if span.base or span.score >= min_score
            )
    return [list(_drop_covered_spans(spans)) for spans in spans_by_row]


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.base or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])
