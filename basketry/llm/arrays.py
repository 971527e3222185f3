"""numpy helpers for the code that runs inside tasks: ragged rows, words and 64-bit fingerprints.

Rows of differing length are held as Arrow holds them: one flat array, and offsets at which each row begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slice of this size and the arrays made from it stay in the processor's cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 12

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length says, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce every row to one value, which is zero for an empty row."""
    filled = np.flatnonzero(np.diff(offsets))
    reduced = operation.reduceat(values, offsets[filled])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[filled] = reduced
    return result


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive portions, each of which weighs less than ``limit`` without its last row."""
    for begin, end in pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit)):
        yield slice(int(begin), int(end))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Portions of whole texts, with about SLICE_BYTES bytes and at most SLICE_ROWS rows."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS), SLICE_BYTES)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binary values. Null counts as empty."""
    values = _combine_chunks(values.cast(pa.large_binary()).fill_null(b""))
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, stored_offsets, data = values.buffers()
    first = np.frombuffer(stored_offsets, np.int64, values.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, offsets[-1], first), offsets


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets of lists of numbers."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, the first byte lowest. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


class TokenizedTexts(NamedTuple):
    """The words of some texts: where each lies in their bytes, its fingerprint, and the offsets of the texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def room(self) -> np.ndarray:
        """How many words are left in its text from each word on."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )

    def grams(self, width: int) -> np.ndarray:
        """The fingerprint of the ``width`` words from each word on. It means nothing where there is less room."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        grams = self.hashes.copy()
        for shift in range(1, width):
            grams *= ODD_MULTIPLIER
            grams ^= padded[shift : shift + len(grams)]
        return mix64(grams)


def split_words(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None
) -> TokenizedTexts:
    """The runs of bytes marked ``inside``, by default all but space and U+0009 to U+000D. No word spans two texts."""
    if inside is None:
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return TokenizedTexts(
        starts,
        ends,
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    lanes = uint64_windows(data)

    def hashed(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[at] & LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.astype(np.uint64) * ODD_MULTIPLIER
        )

    hashes = hashed(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    spans = np.repeat(long, further)
    depths = 8 * concat_ranges(1, further)
    hashes[long] += reduce_rows(
        np.add,
        hashed(starts[spans] + depths, lengths[spans] - depths),
        lengths_to_offsets(further),
    )
    return hashes


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
