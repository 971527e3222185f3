"""Shingling, MinHash half-keys and exact Jaccard comparison for the documents within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm import arrays


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and the row offsets. Short texts are padded to one shingle."""
    words = arrays.split_words(*arrays.flatten_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded = words._replace(
        hashes=np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0),
        offsets=arrays.lengths_to_offsets(word_counts + padding),
    )
    shingles = padded.grams(shingle_size)[padded.room() >= shingle_size]
    offsets = arrays.lengths_to_offsets(
        np.maximum(word_counts + padding - shingle_size + 1, 0)
    )
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[arrays.run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], arrays.lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored LSH banding with two collections of ``half_keys`` keys, each combining ``hashes_per_half`` minhashes.

    Each pair of a left and a right half-key forms the key of one hash table. The defaults give 256 tables of four
    minhashes while computing only 64 minhashes, compared with 1,024 for independent bands.
    """

    half_keys: int = 16
    hashes_per_half: int = 2
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability at this Jaccard similarity (1.6e-7 at 0.8 with the defaults)."""
        side_miss_prob = (1 - similarity**self.hashes_per_half) ** self.half_keys
        return side_miss_prob * (2 - side_miss_prob)

    def halves(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of half-keys per shingle set. Left half-keys are even and right half-keys are odd."""
        shape = (2 * self.half_keys, self.hashes_per_half)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=shape, dtype=np.uint64
            )
            | 1
        )
        keys = np.zeros((len(multipliers), len(offsets) - 1), np.uint64)
        for key_idx, permutations in enumerate(multipliers):
            for multiplier in permutations:
                minhashes = arrays.reduce_rows(
                    np.minimum, shingles * multiplier, offsets
                )
                keys[key_idx] = arrays.mix64(keys[key_idx] ^ minhashes)
            keys[key_idx] = keys[key_idx] << 1 | key_idx % 2
        return keys.T


def find_spanning_edges(
    shingles: np.ndarray, offsets: np.ndarray, components: np.ndarray, min_pct: int
) -> np.ndarray:
    """Return a minimal set of component edges connecting all sets with Jaccard similarity >= ``min_pct`` percent.

    Each set is encoded as its difference from the majority set, which preserves pairwise symmetric differences.
    Shingles common to near-duplicates, or to documents sharing a passage, then add no comparison cost.
    """
    sizes, n_sets = np.diff(offsets), len(components)
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    majority = np.flatnonzero(2 * doc_freqs > n_sets)[:, None] * n_sets + np.arange(
        n_sets
    )
    deltas = np.setxor1d(
        codes * n_sets + arrays.offsets_to_row_indices(offsets),
        majority.ravel(),
        assume_unique=True,
    )
    codes, set_ids = np.divmod(deltas, n_sets)
    posting_offsets = arrays.lengths_to_offsets(np.bincount(codes))
    delta_sizes = np.bincount(set_ids, minlength=n_sets)
    codes_by_set = np.split(codes[np.argsort(set_ids)], np.cumsum(delta_sizes)[:-1])

    labels, first_rows, component_sizes = np.unique(
        components, return_index=True, return_counts=True
    )
    largest_component_row = first_rows[component_sizes.argmax()]
    components = components.copy()
    edges = []
    for row, delta in enumerate(codes_by_set):
        # Skip the largest component: each of its outgoing edges is found from the other endpoint.
        if components[row] == components[largest_component_row]:
            continue
        hits = set_ids[
            arrays.concat_ranges(
                posting_offsets[delta],
                posting_offsets[delta + 1] - posting_offsets[delta],
            )
        ]
        sym_diff = (
            delta_sizes[row] + delta_sizes - 2 * np.bincount(hits, minlength=n_sets)
        )
        intersection = (sizes[row] + sizes - sym_diff) // 2
        connected = np.unique(
            components[100 * intersection >= min_pct * (intersection + sym_diff)]
        )
        if len(connected) > 1:
            edges.extend((connected[0], other) for other in connected[1:])
            components[arrays.isin_sorted(components, connected)] = connected[0]
    return np.array(edges, labels.dtype).reshape(-1, 2)
