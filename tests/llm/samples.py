"""Synthetic documents for tests."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally and that may also appear in their input.
CONFLICTING_COLUMNS = (
    "id",
    "shard",
    "score",
    "size",
    "kept",
    "spans",
    "n_rows",
    "document",
    "annotation",
    "masked",
    "key",
    "a.b",
)


def random_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions, prefix: str = "changed") -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def repetitive_documents() -> list[tuple]:
    """Generate duplicates, a shared passage at every alignment, periodic and very long texts, and edge cases."""
    passage = random_text(1, 45)
    long_text = random_text(2, 30_000)
    texts = [
        *(
            f"{random_text(seed, seed % 13)} {passage}\n{random_text(-seed, 5)}"
            for seed in range(10, 40)
        ),
        *[random_text(3, 60)] * 12,
        *(
            replace_words(random_text(4, 90), {position})
            for position in (0, 19, 20, 44, 70)
        ),
        *("la " * count for count in (17, 19, 20, 21, 400)),
        *["é\U0001f34b\x00  x\t" * 30] * 2,
        long_text,
        long_text[100_000:150_000],
        *[None, "", " \n ", "short", "short"],
    ]
    random.Random(5).shuffle(texts)
    documents = [(7 * i - 90, text) for i, text in enumerate(texts)]
    return [*documents, (None, passage), *[(2**40, random_text(6, 30))] * 2]
