"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

import numpy as np

from basketry.llm import arrays

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the score into its high bits and the alignment's start column into its low 32 bits,
# so taking a maximum also propagates the start column.
_SCORE_UNIT = 1 << 32
_CELLS_PER_BATCH = 1 << 16


def align(
    items: np.ndarray,
    item_bounds: np.ndarray,
    passages: np.ndarray,
    passage_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score of each pair's best local alignment, and its start and end positions in the passage.

    Row i of the bounds gives the start and end of the i-th pair's words in the flat arrays. Both sequences must be
    non-empty.
    """
    item_lengths = np.diff(item_bounds).ravel()
    passage_lengths = np.diff(passage_bounds).ravel()
    order = np.lexsort((passage_lengths, item_lengths))
    best_cells, ends = np.zeros((2, len(order)), np.int64)
    for batch_slice in arrays.slice_by_weight(passage_lengths[order], _CELLS_PER_BATCH):
        length_buckets = np.log2(item_lengths[order[batch_slice]]).astype(int)
        for pair_idx in np.split(
            order[batch_slice], arrays.run_offsets(length_buckets)[1:-1]
        ):
            best_cells[pair_idx], ends[pair_idx] = _align_padded(
                _pad_sequences(items, item_bounds[pair_idx], -1),
                _pad_sequences(passages, passage_bounds[pair_idx], -2),
            )
    return best_cells // _SCORE_UNIT, best_cells % _SCORE_UNIT, ends


def _pad_sequences(words: np.ndarray, bounds: np.ndarray, pad_value: int) -> np.ndarray:
    indices = bounds[:, :1] + np.arange(np.diff(bounds).max())
    return np.where(
        indices < bounds[:, 1:], words.take(indices, mode="clip"), pad_value
    )


def _align_padded(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best packed cell and its end column for each padded pair.

    All scoring matrices are computed together, row by row. With a linear gap penalty, gaps along a row reduce to a
    cumulative maximum.
    """
    columns = np.arange(passages.shape[1] + 1)
    pair_idx = np.arange(len(passages))
    gap_penalties = GAP * _SCORE_UNIT * columns
    row = np.tile(columns, (len(passages), 1))
    best_cells, ends = np.zeros((2, len(passages)), np.int64)
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + GAP * _SCORE_UNIT), columns[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        max_cols = row.argmax(axis=1)
        is_better = row[pair_idx, max_cols] // _SCORE_UNIT > best_cells // _SCORE_UNIT
        best_cells = np.where(is_better, row[pair_idx, max_cols], best_cells)
        ends = np.where(is_better, max_cols, ends)
    return best_cells, ends
