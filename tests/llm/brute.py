"""Pure Python reference implementations of the corpus operators. Documents are (id, text) pairs."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _summarize_removal(tokens, removed: list[bool]) -> tuple:
    runs = [
        list(indices)
        for is_removed, indices in groupby(range(len(tokens)), removed.__getitem__)
        if is_removed
    ]
    retained = [
        token
        for token, is_removed in zip(tokens, removed, strict=True)
        if not is_removed
    ]
    return (
        len(tokens),
        sum(removed),
        tuple((run[0], run[-1] + 1) for run in runs),
        retained,
    )


def _sort_and_encode(documents) -> list[tuple[int, bytes]]:
    return sorted(
        (doc_id, (text or "").encode())
        for doc_id, text in documents
        if doc_id is not None
    )


def without_repeated_bytes(documents, length: int) -> list[tuple]:
    first_doc_by_ngram, result = {}, []
    for doc_id, data in _sort_and_encode(documents):
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_ngram.setdefault(data[start : start + length], doc_id)
                < doc_id
            ):
                removed[start : start + length] = [True] * length
        *stats, retained = _summarize_removal(data, removed)
        result.append((doc_id, *stats, bytes(retained)))
    return result


def without_repeated_words(documents, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, data in _sort_and_encode(documents):
        tokens = words(data.decode())
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            ngram = " ".join(tokens[start : start + window])
            if ngram in seen:
                removed[start : start + window] = [True] * window
            seen.add(ngram)
        *stats, retained = _summarize_removal(tokens, removed)
        result.append((doc_id, *stats, " ".join(retained)))
    return result


def shingles(text: str | None, width: int) -> set[str]:
    tokens = words((text or "").translate(_LOWER))
    return {
        " ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def near_duplicate_groups(documents, width: int, min_percent: int = 80) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in documents}
    postings = defaultdict(list)
    parent = {}

    def find_root(doc_id: int) -> int:
        while parent.get(doc_id, doc_id) != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, ngrams in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in ngrams for other_id in postings[shingle]
        ).items():
            if 100 * overlap >= min_percent * (
                len(ngrams) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
        for shingle in ngrams:
            postings[shingle].append(doc_id)
    return [
        (doc_id, len(ngrams), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, ngrams in shingle_sets.items()
    ]


def alignment_score(item, passage) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for col, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[col] + (2 if word == passage_word else -1),
                    prev_row[col + 1] - 1,
                    row[-1] - 1,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def is_valid_card(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in detectors.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if detectors[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    targets, capped = {}, {}
    while len(capped) < len(sizes):
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {name: scale * weights[name] for name in sizes if name not in capped}
        newly_capped = {
            name: max_copies * sizes[name]
            for name in targets
            if targets[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    return targets | capped
