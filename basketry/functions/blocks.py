"""Executor-side processing of Arrow batches of baskets: build one bitmap per item and intersect the bitmaps.

Each 64-bit word covers 64 baskets. This step uses NumPy because Spark's row-wise expressions cannot vectorize
operations over whole matrices of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = "weight bigint, baskets bigint, items binary, words binary"

# Together these limit the bitmaps of a block to 64 MB.
BLOCK_ROWS = 1 << 14
BLOCK_ITEMS = 1 << 15

_WORDS_IN_CACHE = 1 << 15
_CONDITIONS_PER_CHUNK = 1 << 9


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def build_item_bitmaps(
    batch: pa.RecordBatch, vocabulary: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary indices of the items present in ``items``, and a basket bitmap for each.

    Vocabulary columns other than ``item`` are additional join keys that must match the basket's values.
    """
    rows = _item_basket_indices(batch)
    group_columns = {
        name: batch[name].take(rows)
        for name in vocabulary.column_names
        if name != "item"
    }
    exploded = pa.table({**group_columns, "item": batch["items"].flatten()})
    join_keys = exploded.column_names
    lookup = (
        vocabulary.select(join_keys)
        .cast(exploded.schema)
        .append_column("_number", [np.arange(len(vocabulary))])
    )
    joined = exploded.append_column("_row", rows).join(
        lookup, join_keys, join_type="inner", use_threads=False
    )
    item_ids, rows = joined["_number"].to_numpy(), joined["_row"].to_numpy()

    is_present = np.bincount(item_ids) > 0
    bitmaps = np.zeros((is_present.sum(), (batch.num_rows + 63) // 64), np.uint64)
    word_offsets = (is_present.cumsum() - 1)[item_ids] * bitmaps.shape[1] + rows // 64
    np.bitwise_or.at(
        bitmaps.ravel(), word_offsets, np.uint64(1) << (rows % 64).astype(np.uint64)
    )
    return np.flatnonzero(is_present).astype(np.int32), bitmaps


def find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position within the row of every set bit in a matrix of 64-bit words."""
    rows, cols = np.nonzero(words)
    bits = np.flatnonzero(
        np.unpackbits(
            words[rows, cols].astype("<u8").view(np.uint8), bitorder="little"
        ).view(bool)
    )
    return rows[bits // 64], cols[bits // 64] * 64 + bits % 64


def masks_to_items(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add an ``items`` column with the set bit positions of each ``mask``. All masks must have the same word count."""
    rows, positions = find_set_bits(
        batch["mask"].flatten().to_numpy().reshape(batch.num_rows, -1)
    )
    offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    return batch.append_column("items", pa.ListArray.from_arrays(offsets, positions))


def pack_blocks(
    vocabulary: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``BLOCK_SCHEMA`` row per block: the weight per basket, non-empty basket count, item IDs and bitmaps."""
    for weight, batch in chain.from_iterable(
        map(_split_by_weight, slice_batches(batches))
    ):
        item_ids, bitmaps = build_item_bitmaps(batch, vocabulary)
        basket_indices = _item_basket_indices(batch).filter(
            batch["items"].flatten().is_valid()
        )
        block_stats = {
            "weight": [weight],
            "baskets": [np.count_nonzero(np.bincount(basket_indices))],
        }
        yield pa.record_batch(
            {**block_stats, "items": [item_ids.tobytes()], "words": [bitmaps.tobytes()]}
        )


def count(
    levels: Sequence[np.ndarray], blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (candidate, support_count) rows for these blocks. Each level has one row of item IDs per candidate."""
    totals = np.zeros(sum(map(len, levels)), np.int64)
    for batch in blocks:
        for block in batch.to_pylist():
            totals += block["weight"] * np.concatenate(
                [_count_level(level, block) for level in levels]
            )
    matched_ids = np.flatnonzero(totals)
    yield pa.record_batch(
        {"candidate": matched_ids, "support_count": totals[matched_ids]}
    )


class RuleBitmaps:
    """Rules over at most ``BLOCK_ITEMS`` distinct items, encoded as row indices into a block's bitmap matrix.

    The last bitmap matches every basket and is added as a condition to each rule, which allows empty antecedents.
    The second-to-last bitmap matches no basket and represents a null ``item``.
    """

    def __init__(self, antecedents: pa.ListArray, items: pa.Array) -> None:
        self.vocabulary = (
            pa.concat_arrays([antecedents.flatten(), items]).drop_null().unique()
        )
        self.outcomes = (
            pc.index_in(items, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        lengths = antecedents.value_lengths().to_numpy()
        offsets = lengths.cumsum() - lengths
        self._conditions = np.insert(
            pc.index_in(antecedents.flatten(), self.vocabulary).to_numpy(), offsets, -1
        )
        self._first_condition = offsets + np.arange(len(offsets))

    def held(self, batch: pa.RecordBatch) -> np.ndarray:
        item_ids, words = build_item_bitmaps(batch, pa.table({"item": self.vocabulary}))
        bitmaps = np.zeros((len(self.vocabulary) + 2, words.shape[1]), np.uint64)
        bitmaps[item_ids] = words
        bitmaps[-1] = np.packbits(
            np.arange(64 * words.shape[1]) < batch.num_rows, bitorder="little"
        ).view("<u8")
        return bitmaps

    def unmet(self, bitmaps: np.ndarray) -> np.ndarray:
        """Return a bitmap per rule of the baskets that contain its antecedent but not its consequent item."""
        return (
            np.bitwise_and.reduceat(bitmaps[self._conditions], self._first_condition)
            & ~bitmaps[self.outcomes]
        )

    def first_unmet(self, bitmaps: np.ndarray, limit: int) -> np.ndarray:
        """Return each basket's first ``limit`` unmet rules, deduplicated by consequent item.

        The result has three rows: rule indices, basket indices and 1-based ranks. Items already recommended to a
        basket, and baskets that have reached the limit, are masked out before later matches are unpacked.
        """
        excluded = bitmaps.copy()
        match_counts = np.zeros(64 * bitmaps.shape[1], np.int64)
        matches = []
        for start, antecedent_bitmaps in self._met_in_steps(bitmaps):
            consequents = self.outcomes[start : start + len(antecedent_bitmaps)]
            below_limit = np.packbits(match_counts < limit, bitorder="little").view(
                "<u8"
            )
            rules, rows = find_set_bits(
                antecedent_bitmaps & below_limit & ~excluded[consequents]
            )
            first_indices = np.unique(
                rows * len(bitmaps) + consequents[rules], return_index=True
            )[1]
            first_indices = first_indices[
                np.lexsort((rules[first_indices], rows[first_indices]))
            ]
            rules = rules[first_indices]
            rows = rows[first_indices]
            ranks = (
                match_counts[rows]
                + np.arange(len(rows))
                - np.searchsorted(rows, rows)
                + 1
            )
            matches.append(np.stack([start + rules, rows, ranks])[:, ranks <= limit])
            np.add.at(match_counts, rows, 1)
            np.bitwise_or.at(
                excluded,
                (consequents[rules], rows // 64),
                np.uint64(1) << (rows % 64).astype(np.uint64),
            )
        return np.hstack(matches)

    def _met_in_steps(self, bitmaps: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of rules, yield its first rule index and a bitmap of matching baskets per antecedent."""
        starts = np.unique(
            self._first_condition // _CONDITIONS_PER_CHUNK, return_index=True
        )[1]
        chunks = np.split(self._conditions, self._first_condition[starts[1:]])
        for start, offsets, item_ids in zip(
            starts, np.split(self._first_condition, starts[1:]), chunks, strict=True
        ):
            yield start, np.bitwise_and.reduceat(
                bitmaps[item_ids], offsets - offsets[0]
            )


def _split_by_weight(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a batch into blocks with power-of-two weights. A row goes into one block per set bit of ``_copies``."""
    if "_copies" not in batch.column_names:
        yield 1, batch
        return
    copies = batch["_copies"].fill_null(0).to_numpy()
    for bit in range(int(copies.max()).bit_length()):
        if len(rows := np.flatnonzero(copies >> bit & 1)):
            yield 1 << bit, batch.take(rows)


def _count_level(level: np.ndarray, block: dict) -> np.ndarray:
    if level.shape[1] == 0:
        return np.full(len(level), block["baskets"])
    counts = np.zeros(len(level), np.int64)
    item_ids = np.frombuffer(block["items"], np.int32)
    if len(item_ids) == 0:
        return counts
    bitmaps = np.frombuffer(block["words"], np.uint64).reshape(len(item_ids), -1)
    bitmap_index_by_item = np.full(BLOCK_ITEMS, -1, np.int32)
    bitmap_index_by_item[item_ids] = np.arange(len(item_ids))
    bitmap_indices = bitmap_index_by_item[level.T]
    eligible_candidates = np.flatnonzero((bitmap_indices >= 0).all(axis=0))
    chunk_size = _WORDS_IN_CACHE // bitmaps.shape[1]
    for start in range(0, len(eligible_candidates), chunk_size):
        chunk = eligible_candidates[start : start + chunk_size]
        intersection = bitmaps[bitmap_indices[0, chunk]]
        for indices in bitmap_indices[1:]:
            intersection &= bitmaps[indices[chunk]]
        counts[chunk] = np.bitwise_count(intersection).sum(axis=1, dtype=np.uint16)
    return counts


def _item_basket_indices(batch: pa.RecordBatch) -> pa.Array:
    return pa.array(
        np.repeat(
            np.arange(batch.num_rows),
            batch["items"].value_lengths().fill_null(0).to_numpy(),
        )
    )
