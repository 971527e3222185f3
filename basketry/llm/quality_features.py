"""Feature extraction for the quality model: hashed words, hashed metadata and text structure statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from basketry.llm import arrays
from basketry.llm.sparse import SparseRows

_HASH_BITS = 13
_METADATA_FEATURES = 1 << 10
_METADATA_VALUE = 0.25
_OUTLIER_DEVIATIONS = 6

# ASCII character classes whose relative frequencies are used as features.
_SENTENCE_TERMINATORS = ".?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_TERMINATORS,
    ",;:",
    "!",
    "|/\\<>[]{}",
    "#$%&*+=@^_~`",
)

NUM_HASHED_FEATURES = (1 << _HASH_BITS) + _METADATA_FEATURES
NUM_STATISTICS = len(_CHARACTER_CLASSES) + 9


def extract_text_features(
    texts: pa.Array, metadata: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Return the hashed features and statistics for each text. ``metadata`` holds one list of hashes per text."""
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.split_words(data, offsets)
    lines = arrays.split_words(data, offsets, inside=data != ord("\n"))
    word_counts = _counts(words.hashes, words.offsets, 32)
    line_counts = _counts(lines.hashes, lines.offsets, 32)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_rows(
            np.add, values.astype(np.int64), words.offsets
        ) / np.maximum(n_words, 1)

    ends_sentence = np.isin(
        data[lines.ends - 1], list(_SENTENCE_TERMINATORS.encode())
    ).astype(np.int64)
    max_word_counts = arrays.reduce_rows(
        np.maximum, word_counts.values, word_counts.offsets
    )
    statistics = [
        np.log1p(n_words),
        np.log1p(n_words / np.maximum(n_lines, 1)),
        np.log1p(average_over_words(words.ends - words.starts)),
        average_over_words(words.ends - words.starts <= 3),
        average_over_words(
            (words.hashes == np.roll(words.hashes, -1)) & (words.room() > 1)
        ),
        np.diff(word_counts.offsets) / np.maximum(n_words, 1),
        np.maximum(max_word_counts - 1, 0) / np.maximum(n_words, 1),
        (n_lines - np.diff(line_counts.offsets)) / np.maximum(n_lines, 1),
        arrays.reduce_rows(np.add, ends_sentence, lines.offsets)
        / np.maximum(n_lines, 1),
    ]
    hashed = _counts(words.hashes, words.offsets, _HASH_BITS)
    hashed = hashed._replace(values=np.sqrt(hashed.values)).normalised()
    metadata_ids = arrays.flatten_lists(metadata)[0].reshape(
        len(texts), -1
    ) % _METADATA_FEATURES + (1 << _HASH_BITS)
    hashed = _append_features(
        hashed, metadata_ids, np.full(metadata_ids.shape, _METADATA_VALUE)
    )
    return hashed, np.column_stack(
        [*statistics, _character_class_ratios(data, offsets)]
    )


def combine_features(hashed: SparseRows, standardised_stats: np.ndarray) -> SparseRows:
    """Append the clipped, standardised statistics to the hashed features, returning one sparse row per text."""
    feature_ids = np.broadcast_to(
        NUM_HASHED_FEATURES + np.arange(NUM_STATISTICS), standardised_stats.shape
    )
    return _append_features(
        hashed,
        feature_ids,
        standardised_stats.clip(-_OUTLIER_DEVIATIONS, _OUTLIER_DEVIATIONS),
    )


def _counts(hashes: np.ndarray, offsets: np.ndarray, bits: int) -> SparseRows:
    keys = (
        arrays.offsets_to_row_indices(offsets).astype(np.uint64) << bits
        | hashes >> 64 - bits
    )
    return SparseRows.counted(keys, len(offsets) - 1, bits)


def _character_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup.take(data)
    class_positions = (
        np.flatnonzero(byte_classes == class_id)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    )
    counts = np.column_stack(
        [np.diff(np.searchsorted(positions, offsets)) for positions in class_positions]
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _append_features(
    rows: SparseRows, feature_ids: np.ndarray, values: np.ndarray
) -> SparseRows:
    """Append a fixed number of features to each sparse row."""
    ends = np.repeat(rows.offsets[1:], feature_ids.shape[1])
    offsets = rows.offsets + feature_ids.shape[1] * np.arange(len(rows.offsets))
    return SparseRows(
        offsets,
        np.insert(rows.features, ends, feature_ids.ravel()),
        np.insert(rows.values, ends, values.ravel()),
    )
