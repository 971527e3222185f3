"""Compressed sparse row (CSR) matrices of hashed features, used by both classifiers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketry.llm import arrays

SPARSE_COLUMNS = "features array<int>, values array<float>"


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @staticmethod
    def counted(keys: np.ndarray, n_rows: int, n_bits: int) -> SparseRows:
        """Count feature occurrences per row from keys packed as ``row << n_bits | feature``."""
        keys = np.sort(keys)
        runs = arrays.run_offsets(keys)
        distinct = keys[runs[:-1]]
        offsets = np.searchsorted(
            distinct >> n_bits, np.arange(n_rows + 1, dtype=keys.dtype)
        )
        return SparseRows(
            offsets,
            (distinct & (1 << n_bits) - 1).astype(np.int32),
            np.diff(runs).astype(np.float32),
        )

    @staticmethod
    def from_arrow(table: pa.Table) -> SparseRows:
        features, offsets = arrays.flatten_lists(table["features"])
        return SparseRows(offsets, features, arrays.flatten_lists(table["values"])[0])

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        values = self.values.astype(np.float32)
        return arrays.list_array(self.features, self.offsets), arrays.list_array(
            values, self.offsets
        )

    def take(self, row_idx: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = arrays.concat_ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.features[entry_idx],
            self.values[entry_idx],
        )

    def compacted(self) -> tuple[np.ndarray, SparseRows]:
        """Return the active features and the rows reindexed to positions in that array."""
        active_features, inverse = np.unique(self.features, return_inverse=True)
        return active_features, self._replace(features=inverse)

    def normalised(self) -> SparseRows:
        """Scale each row to unit L2 norm, leaving zero rows unchanged."""
        norms = np.sqrt(arrays.reduce_rows(np.add, self.values**2, self.offsets))
        return self._replace(
            values=self.values
            / np.repeat(np.maximum(norms, 1e-12), np.diff(self.offsets))
        )

    def times(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum ``(weight * value) ** power`` per row. Weights of shape (k, features) give shape (k, rows)."""
        terms = (
            (vector.take(self.features) * self.values) ** power for vector in weights
        )
        return np.array(
            [arrays.reduce_rows(np.add, term, self.offsets) for term in terms]
        )

    def transposed_times(
        self, factors: np.ndarray, n_features: int, power: int = 1
    ) -> np.ndarray:
        """Sum ``factor * value ** power`` per feature. Factors of shape (k, rows) give shape (k, n_features)."""
        values = self.values**power
        lengths = np.diff(self.offsets)
        return np.array(
            [
                np.bincount(self.features, np.repeat(x, lengths) * values, n_features)
                for x in factors
            ]
        )
