"""In-memory candidate itemsets, for sets small enough to send to every task. Larger sets stay in DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A downward-closed collection (all subsets included) of this many itemsets takes at most 20 MB.
CANDIDATE_LIMIT = 1 << 19


@dataclass(frozen=True)
class Candidates:
    """Itemsets encoded as ascending item IDs: one sorted matrix per length, with rows indexed across all levels."""

    levels: tuple[np.ndarray, ...]

    @classmethod
    def singles(cls, item_count: int) -> Candidates:
        return cls((np.arange(item_count, dtype=np.int32).reshape(-1, 1),))

    @classmethod
    def of(cls, itemsets: pa.ListArray, items: pa.Array) -> Candidates:
        """Build candidates from sorted ``itemsets``, encoding each item as its index in the sorted ``items``."""
        item_ids = pc.index_in(itemsets.flatten(), items).to_numpy()
        lengths = itemsets.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        levels = [
            item_ids[starts[lengths == length, None] + np.arange(length)]
            for length in np.union1d(lengths, [1])
        ]
        return cls(
            tuple(
                level[np.lexsort(level.T[::-1])] if level.size else level
                for level in levels
            )
        )

    def __len__(self) -> int:
        return sum(map(len, self.levels))

    def as_lists(self) -> pa.ListArray:
        lengths = np.concatenate(
            [[0], *(np.full(len(level), level.shape[1]) for level in self.levels)]
        )
        return pa.ListArray.from_arrays(
            lengths.cumsum(), np.concatenate([level.ravel() for level in self.levels])
        )

    def only(self, ids: np.ndarray) -> Candidates:
        masks = np.split(
            np.isin(np.arange(len(self)), ids),
            np.cumsum([len(level) for level in self.levels[:-1]]),
        )
        return Candidates(
            tuple(level[mask] for level, mask in zip(self.levels, masks, strict=True))
        )

    def is_final(self, max_length: float) -> bool:
        return len(self.levels[-1]) < 2 or self.levels[-1].shape[1] >= max_length

    def extended(self, item_groups: np.ndarray, limit: int) -> Candidates | None:
        """Return the candidates with the next Apriori level added, or None if the total could exceed ``limit``.

        The new level contains the itemsets, each within a single group, whose subsets are all in the previous level.
        """
        level = self.levels[-1]
        prefixes = np.column_stack([item_groups[level[:, 0]], level[:, :-1]])
        prefix_ids = np.diff(prefixes, axis=0, prepend=-1).any(axis=1).cumsum()
        prefix_ends = np.searchsorted(prefix_ids, prefix_ids, side="right")
        pair_counts = prefix_ends - np.arange(len(level)) - 1
        if len(self) + pair_counts.sum() > limit:
            return None
        right_indices = np.arange(pair_counts.sum()) + np.repeat(
            prefix_ends - pair_counts.cumsum(), pair_counts
        )
        joined = np.column_stack(
            [np.repeat(level, pair_counts, axis=0), level[right_indices, -1]]
        )
        # Subsets are compared by hash. A collision only keeps an extra candidate, which support counting then rejects.
        hash_weights = np.random.default_rng(0).integers(1 << 62, size=level.shape[1])
        for position in range(level.shape[1] - 1):
            joined = joined[
                np.isin(
                    np.delete(joined, position, axis=1) @ hash_weights,
                    level @ hash_weights,
                )
            ]
        return Candidates((*self.levels, joined))
