"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays, computed within a single task."""

from __future__ import annotations

import numpy as np

from basketry.llm.arrays import LOW_BYTE_MASKS, uint64_windows

# Each sort key packs up to seven bytes of a suffix followed by the byte count, so that a prefix sorts first.
_BYTES_PER_PASS = 7


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending sort order of the given suffixes and each one's LCP length with its predecessor.

    Each pass compares the next bytes of the suffixes that are still tied, and sorts only groups that are out of order.
    """
    windows = uint64_windows(data)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied, depth = order.copy(), 0
    is_group_start = tied == 0
    while len(tied):
        suffixes = order[tied]
        n_bytes = np.minimum(lengths[suffixes] - depth, _BYTES_PER_PASS)
        keys = (
            windows[starts[suffixes] + depth] & LOW_BYTE_MASKS[n_bytes]
        ).byteswap() | n_bytes.astype(np.uint64)
        dst, src = _argsort_unsorted_groups(keys, is_group_start)
        order[tied[dst]], keys[dst], n_bytes[dst] = (
            suffixes[src],
            keys[src],
            n_bytes[src],
        )

        splits = (
            np.flatnonzero(
                ((keys[1:] != keys[:-1]) | (n_bytes[1:] < _BYTES_PER_PASS))
                & ~is_group_start[1:]
            )
            + 1
        )
        equal_bytes = 8 - np.searchsorted(
            LOW_BYTE_MASKS, keys[splits] ^ keys[splits - 1]
        )
        lcp[tied[splits]] = depth + np.minimum(
            equal_bytes, np.minimum(n_bytes[splits], n_bytes[splits - 1])
        )
        is_group_start[splits] = True
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        is_group_start = is_group_start[still_tied]
        depth = depth + _BYTES_PER_PASS
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for suffixes in ascending order, each one's maximum LCP length with any suffix at a smaller position.

    The best match is the nearest suffix with a smaller position on either side in sort order. Factors shorter than
    ``min_length`` bytes are reported as 0. ``min_length`` must be positive.
    """
    lcp_before = _lcp_with_previous_smaller(positions, lcp, min_length)
    lcp_after = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(lcp_before, lcp_after)


def _argsort_unsorted_groups(
    keys: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the destination and source indices that sort each group by key, skipping groups already sorted."""
    group_ids = np.cumsum(is_group_start)
    is_unsorted = np.zeros(group_ids[-1] + 1, bool)
    is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
    indices = np.flatnonzero(is_unsorted[group_ids])
    key_order = indices[np.argsort(keys[indices])]
    return indices, key_order[np.argsort(group_ids[key_order], kind="stable")]


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Use pointer jumping to find each suffix's LCP with the nearest preceding suffix that has a smaller position."""
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(
        active := active[
            (lcp[active] >= min_length)
            & (positions[pointers[active]] >= positions[active])
        ]
    ):
        targets = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[targets]),
            pointers[targets],
        )
    return np.where(lcp >= min_length, lcp, 0)
