"""Deduplicate word sequences using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block. Only those blocks are
indexed, and the block-length n-gram at every position probes the index. Each hit is extended left and right to every
window containing it, and extensions that match those of an earlier block are merged into maximal repeats.
Extensions are looked up by 64-bit fingerprint, so a block shared by a million documents costs a million lookups
rather than a pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from basketry.llm import arrays
from basketry.llm.corpus import select_id_and_text
from basketry.llm.repeats import (
    Matches,
    Shard,
    plan_removal,
    remove_repeats,
    build_spans,
)

_NO_WINDOW = 0


def remove_repeated_words(
    documents: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id or starts earlier in the same document. Words are
    split on space and U+0009 to U+000D and compared without normalisation; windows are matched against the original
    input. Returns the id, n_words, n_removed, spans (maximal removed ranges as zero-based word indices, end exclusive)
    and kept (the remaining words, joined by a space). Null text has no words, rows with a null id are dropped, and
    other columns are ignored. Rows with duplicate ids each produce a result and are treated as ordered by text.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_id_and_text(documents, id_column, text_column)
    return remove_repeats(texts, _BlockMatcher(window)).withColumnRenamed(
        "id", id_column
    )


class _BlockMatcher:
    schema = "id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept string"

    def __init__(self, window: int) -> None:
        self.window = window
        self.block = (window + 1) // 2
        self.record = np.dtype(
            [
                ("position", "u4"),
                ("id", "i8"),
                ("indexed", "?"),
                ("extended", "u8", (self.block,)),
            ]
        )

    def places(self, shard: Shard) -> _Probes:
        return _Probes(self, shard)

    def match(self, records: np.ndarray) -> Matches:
        order = np.lexsort((records["position"], records["id"]))
        block_idx = np.flatnonzero(records["indexed"][order])
        is_match = np.zeros((len(records), self.block), bool)
        for shift in range(self.block if len(block_idx) else 0):
            hashes = records["extended"][order, shift]
            indexed_hashes, first_idx = np.unique(hashes[block_idx], return_index=True)
            lookup_idx = np.minimum(
                np.searchsorted(indexed_hashes, hashes), len(indexed_hashes) - 1
            )
            is_later = block_idx[first_idx[lookup_idx]] < np.arange(len(order))
            is_match[order, shift] = (
                (indexed_hashes[lookup_idx] == hashes)
                & is_later
                & (hashes != _NO_WINDOW)
            )

        hits = np.flatnonzero(is_match.any(axis=1))
        min_shift = is_match[hits].argmax(axis=1)
        max_shift = self.block - 1 - is_match[hits, ::-1].argmax(axis=1)
        positions = records["position"][hits]
        spans = build_spans(positions - max_shift, positions - min_shift + self.window)
        return Matches(
            spans, hits, (is_match | (records["extended"] == _NO_WINDOW)).all(axis=1)
        )

    def split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probe_idx, shift = np.nonzero(records["extended"] != _NO_WINDOW)
        starts, first_idx = np.unique(
            records["position"][probe_idx] - shift, return_index=True
        )
        # Rehash so that a window also shuffled under a non-hot key is not flagged as a duplicate of itself.
        keys = arrays.mix64(records["extended"][probe_idx[first_idx], shift[first_idx]])
        windows = np.zeros(len(starts), self.record)
        windows["position"], windows["id"], windows["indexed"] = (
            starts,
            records["id"][probe_idx[first_idx]],
            True,
        )
        windows["extended"][:, 0] = keys
        return keys, windows

    def cut(self, shard: Shard, spans: np.ndarray) -> tuple:
        words = arrays.split_words(shard.data, shard.offsets)
        removal = plan_removal(spans, words.offsets)
        counts = np.diff(words.offsets)
        boundaries = np.append(
            np.column_stack([words.starts, words.ends]), len(shard.data)
        )
        kept_words = arrays.binary_array(shard.data, boundaries).take(
            2 * np.flatnonzero(removal.stays)
        )
        texts = pc.binary_join(
            arrays.list_array(
                kept_words, arrays.lengths_to_offsets(counts - removal.counts)
            ),
            b" ",
        )
        return shard.ids, counts, removal.counts, removal.runs, texts.cast(pa.string())


class _Probes:
    """All block-length word n-grams in a shard. Those starting at a multiple of the block length are indexed."""

    def __init__(self, matcher: _BlockMatcher, shard: Shard) -> None:
        self._matcher, self._ids = matcher, shard.ids
        self._words = words = arrays.split_words(shard.data, shard.offsets)
        self._positions = np.flatnonzero(words.room() >= matcher.block)
        self.keys = words.grams(matcher.block)[self._positions]
        self.indexed = (
            arrays.concat_ranges(0, np.diff(words.offsets))[self._positions]
            % matcher.block
            == 0
        )
        self._windows: np.ndarray | None = None

    def records(self, indices: np.ndarray) -> np.ndarray:
        window = self._matcher.window
        block_size = self._matcher.block
        positions = self._positions[indices]
        if self._windows is None:
            window_hashes = np.where(
                self._words.room() >= window, self._words.grams(window), _NO_WINDOW
            )
            self._windows = np.pad(
                window_hashes, (block_size - 1, 1), constant_values=_NO_WINDOW
            )
        records = np.empty(len(indices), self._matcher.record)
        records["position"], records["indexed"] = positions, self.indexed[indices]
        records["id"] = self._ids[
            np.searchsorted(self._words.offsets, positions, "right") - 1
        ]
        records["extended"] = sliding_window_view(self._windows, block_size)[
            positions, ::-1
        ]
        return records
