"""Executor-side sequential pattern counting: build one bitmap per item from each Arrow batch of sequences.

Sequences are concatenated, with one bit per event and a sentinel bit after each sequence. Adding the mask of all
events carries into the sentinel bit only for sequences with a set bit, and leaves the event bits after the first set
bit unchanged. Bitmaps are Python integers, so carries propagate across words and sequences can have any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import groupby
from operator import and_

import numpy as np
import pyarrow as pa

COUNT_SCHEMA = "pattern array<array<bigint>>, support_count bigint"

_BITS_IN_CACHE = 1 << 29


def count(
    patterns: pa.ListArray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count pattern support in the ``sequence`` column and yield ``COUNT_SCHEMA`` rows.

    Consecutive patterns that differ only in their last itemset reuse the prefix match.
    """
    pattern_list = patterns.to_pylist()
    totals = np.zeros(len(patterns), np.int64)
    for batch in batches:
        totals += np.fromiter(
            _counts(pattern_list, batch["sequence"]), np.int64, len(pattern_list)
        )
    matched_ids = np.flatnonzero(totals)
    yield pa.record_batch(
        {"pattern": patterns.take(matched_ids), "support_count": totals[matched_ids]}
    )


def _counts(
    patterns: Sequence[list[list[int]]], sequences: pa.ListArray
) -> Iterator[int]:
    events = sequences.flatten()
    num_bits = len(events) + len(sequences)
    event_offsets = np.arange(len(events)) + np.repeat(
        np.arange(len(sequences)), sequences.value_lengths().to_numpy()
    )
    item_ids = events.flatten().to_numpy()
    order = np.argsort(item_ids)
    item_ids, offsets = (
        item_ids[order],
        np.repeat(event_offsets, events.value_lengths().to_numpy())[order],
    )

    @lru_cache(_BITS_IN_CACHE // max(num_bits, 1))
    def get_item_bitmap(item: int) -> int:
        return _build_bitmap(
            offsets[item_ids.searchsorted(item) : item_ids.searchsorted(item, "right")],
            num_bits,
        )

    event_mask = _build_bitmap(event_offsets, num_bits)
    sentinel_mask = event_mask ^ ((1 << num_bits) - 1)
    for prefix, prefix_group in groupby(patterns, lambda pattern: pattern[:-1]):
        suffix_mask = event_mask
        for itemset in prefix:
            matches = reduce(and_, map(get_item_bitmap, itemset), suffix_mask)
            suffix_mask = event_mask & ~(matches ^ (matches + event_mask))
        for pattern in prefix_group:
            matches = reduce(and_, map(get_item_bitmap, pattern[-1]), suffix_mask)
            yield ((matches + event_mask) & sentinel_mask).bit_count()


def _build_bitmap(offsets: np.ndarray, num_bits: int) -> int:
    bits = np.zeros(num_bits, bool)
    bits[offsets] = True
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
