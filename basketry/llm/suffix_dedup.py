"""Deduplicate byte strings across documents using longest previous factor (LPF) arrays.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned by minimiser: the
smallest n-gram hash within their first ``min_length`` bytes. Suffixes that share those bytes have the same minimiser,
so a per-partition suffix array finds all of their matches. Adjacent suffixes usually share a minimiser and are
shuffled together as one chunk of text. Matching compares the actual bytes, not hashes.
"""

from __future__ import annotations

import numpy as np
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
from basketry.llm.suffix_arrays import longest_previous_factors, build_suffix_array

_SUFFIXES_PER_BATCH = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte in a substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns the id, n_bytes, n_removed, spans (maximal removed ranges as UTF-8 offsets, end exclusive) and kept (the
    remaining bytes; binary, since a span may split a character). Matches are found in the original input and never
    cross document boundaries. Null text is treated as empty, rows with a null id are dropped, and other columns are
    ignored. Rows with duplicate ids each produce a result and are not deduplicated against each other. Empty input
    produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_id_and_text(documents, id_column, text_column)
    return remove_repeats(texts, _SuffixMatcher(min_length)).withColumnRenamed(
        "id", id_column
    )


class _SuffixMatcher:
    schema = "id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

    def __init__(self, min_length: int) -> None:
        self.min_length = min_length
        self.gram = max(1, (min_length - 1) // 2)
        self.most_suffixes = min_length - self.gram + 1
        self.piece_bytes = self.most_suffixes + min_length - 1
        self.record = np.dtype(
            [
                ("part", "u1"),
                ("start", "u4"),
                ("id", "i8"),
                ("suffixes", "i4"),
                ("text", "u1", (self.piece_bytes,)),
            ]
        )

    def places(self, shard: Shard) -> _MinimiserRuns:
        return _MinimiserRuns(self, shard)

    def match(self, records: np.ndarray) -> Matches:
        order = np.argsort(records["part"], kind="stable")
        bucket_offsets = arrays.run_offsets(records["part"][order])
        suffix_counts = arrays.reduce_rows(
            np.add, records["suffixes"][order], bucket_offsets
        )
        spans = [build_spans(order[:0], order[:0])]
        sources = [order[:0]]
        covered = np.zeros(len(records), bool)
        for batch in arrays.slice_by_weight(suffix_counts, _SUFFIXES_PER_BATCH):
            record_idx = order[bucket_offsets[batch.start] : bucket_offsets[batch.stop]]
            is_skewed = suffix_counts[batch].sum() > 8 * _SUFFIXES_PER_BATCH
            matches = (self._match_distinct if is_skewed else self._match_pieces)(
                records.take(record_idx)
            )
            spans.append(matches.spans)
            sources.append(record_idx[matches.sources])
            covered[record_idx] = matches.covered
        return Matches(np.concatenate(spans), np.concatenate(sources), covered)

    def split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = records["suffixes"].astype(np.int64)
        chunk_idx = np.repeat(np.arange(len(records)), counts)
        shift = arrays.concat_ranges(0, counts)
        substrings = sliding_window_view(records["text"], self.min_length, axis=1)[
            chunk_idx, shift
        ]
        keys = np.zeros(len(chunk_idx), np.uint64)
        for lane in (
            np.pad(substrings, ((0, 0), (0, -self.min_length % 8))).view(np.uint64).T
        ):
            keys = arrays.mix64(keys ^ lane)
        suffix_records = np.zeros(len(chunk_idx), self.record)
        suffix_records["part"], suffix_records["id"] = (
            keys >> 8 & 0xFF,
            records["id"][chunk_idx],
        )
        suffix_records["start"], suffix_records["suffixes"] = (
            records["start"][chunk_idx] + shift,
            1,
        )
        suffix_records["text"][:, : self.min_length] = substrings
        return keys, suffix_records

    def _match_distinct(self, chunks: np.ndarray) -> Matches:
        """Match a document's identical chunks once and reuse the result, so long periodic text needs few suffixes."""
        starts, chunks["start"] = chunks["start"].copy(), 0
        distinct, inverse = np.unique(
            chunks.view(f"V{chunks.itemsize}"), return_inverse=True
        )
        matches = self._match_pieces(distinct.view(self.record))
        offsets = np.searchsorted(matches.sources, np.arange(len(distinct) + 1))
        counts = np.diff(offsets)[inverse]
        spans = matches.spans[arrays.concat_ranges(offsets[inverse], counts)]
        sources = np.repeat(np.arange(len(chunks)), counts)
        spans["start"] += starts[sources]
        return Matches(spans, sources, matches.covered[inverse])

    def _match_pieces(self, chunks: np.ndarray) -> Matches:
        counts = chunks["suffixes"].astype(np.int64)
        offsets = arrays.lengths_to_offsets(counts)
        chunk_idx = arrays.offsets_to_row_indices(offsets)
        shift = arrays.concat_ranges(0, counts)
        order, lcp = self._suffix_array(chunks, offsets)
        lpf = np.empty_like(lcp)
        lpf[order] = longest_previous_factors(
            chunks["id"][chunk_idx[order]], lcp, self.min_length
        )

        is_repeat = lpf > 0
        continues_run = np.append(
            is_repeat & np.roll(is_repeat, 1) & (shift > 0), False
        )
        first = np.flatnonzero(is_repeat & ~continues_run[:-1])
        last = np.flatnonzero(is_repeat & ~continues_run[1:])
        chunk_starts = chunks["start"][chunk_idx[first]]
        spans = build_spans(
            chunk_starts + shift[first], chunk_starts + shift[last] + lpf[last]
        )
        return Matches(
            spans,
            chunk_idx[first],
            arrays.reduce_rows(np.logical_and, is_repeat, offsets),
        )

    def _suffix_array(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the suffix and LCP arrays, sorting identical chunks only once.

        Copies of a suffix are adjacent in the result, with an LCP equal to their full length.
        """
        texts = np.pad(chunks["text"], ((0, 0), (0, -self.piece_bytes % 8)))
        counts = np.diff(offsets)
        contents = np.column_stack([texts.view(np.uint64), counts.astype(np.uint64)])
        hash_order = np.argsort(
            contents @ (arrays.mix64(np.arange(contents.shape[1], dtype=np.uint64)) | 1)
        )
        bounds = np.flatnonzero(
            np.concatenate(
                [[True], np.diff(contents[hash_order], axis=0).any(axis=1), [True]]
            )
        )
        first_idx = hash_order[bounds[:-1]]
        group = np.repeat(np.arange(len(first_idx)), counts[first_idx])
        shift = arrays.concat_ranges(0, counts[first_idx])
        lengths = counts[first_idx][group] - shift + self.min_length - 1
        order, distinct_lcp = build_suffix_array(
            texts.ravel(), first_idx[group] * texts.shape[1] + shift, lengths
        )

        copies = np.diff(bounds)[group[order]]
        lcp = np.repeat(lengths[order], copies)
        lcp[arrays.lengths_to_offsets(copies)[:-1]] = distinct_lcp
        return (
            offsets[hash_order][arrays.concat_ranges(bounds[group[order]], copies)]
            + np.repeat(shift[order], copies),
            lcp,
        )

    def cut(self, shard: Shard, spans: np.ndarray) -> tuple:
        removal = plan_removal(spans, shard.offsets)
        sizes = np.diff(shard.offsets)
        kept_bytes = arrays.binary_array(
            shard.data[removal.stays], arrays.lengths_to_offsets(sizes - removal.counts)
        )
        return shard.ids, sizes, removal.counts, removal.runs, kept_bytes


class _MinimiserRuns:
    """A shard's suffixes of at least ``min_length`` bytes, grouped into short consecutive runs by minimiser."""

    def __init__(self, matcher: _SuffixMatcher, shard: Shard) -> None:
        self._matcher, self._shard = matcher, shard
        limits = np.maximum(
            shard.offsets[1:] - matcher.min_length + 1, shard.offsets[:-1]
        )
        n_suffixes = max(0, len(shard.data) - matcher.min_length + 1)
        starts, minimisers = self._runs(
            n_suffixes, np.column_stack([shard.offsets[:-1], limits]).ravel()
        )
        row_idx = arrays.offsets_to_row_indices(np.searchsorted(starts, shard.offsets))
        counts = np.where(
            starts < limits[row_idx], np.diff(starts, append=n_suffixes), 0
        )

        # Periodic text can have the same minimiser indefinitely, so a run may need several chunks.
        n_chunks = -(-counts // matcher.most_suffixes)
        run = np.repeat(np.arange(len(starts)), n_chunks)
        shift = arrays.concat_ranges(0, n_chunks) * matcher.most_suffixes
        self._starts = starts[run] + shift
        self._rows = row_idx[run]
        self._counts = np.minimum(counts[run] - shift, matcher.most_suffixes)
        self.keys = arrays.mix64(minimisers[run])
        self.indexed = np.ones(len(run), bool)

    def records(self, indices: np.ndarray) -> np.ndarray:
        width = self._matcher.piece_bytes
        starts = self._starts[indices]
        counts = self._counts[indices]
        records = np.empty(len(indices), self._matcher.record)
        records["part"], records["id"] = (
            self.keys[indices] >> 8 & 0xFF,
            self._shard.ids[self._rows[indices]],
        )
        records["start"], records["suffixes"] = starts, counts
        records["text"] = sliding_window_view(
            np.pad(self._shard.data, (0, width)), width
        )[starts]
        records["text"] *= (
            np.arange(width) < (counts + self._matcher.min_length - 1)[:, None]
        )
        return records

    def _runs(
        self, n_suffixes: int, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's start and minimiser. A new run starts at every boundary or change of minimiser."""
        starts = [np.zeros(0, np.int64)]
        minimisers = [np.zeros(0, np.uint64)]
        for start in range(0, n_suffixes, _SUFFIXES_PER_BATCH):
            end = min(start + _SUFFIXES_PER_BATCH, n_suffixes)
            batch_minimisers = self._minimisers(
                self._shard.data[start : end + self._matcher.min_length - 1]
            )
            is_run_start = np.append(
                True, batch_minimisers[1:] != batch_minimisers[:-1]
            )
            is_run_start[
                boundaries[slice(*np.searchsorted(boundaries, [start, end]))] - start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            starts.append(run_starts + start)
            minimisers.append(batch_minimisers[run_starts])
        return np.concatenate(starts), np.concatenate(minimisers)

    def _minimisers(self, data: np.ndarray) -> np.ndarray:
        gram_size = self._matcher.gram
        window_size = self._matcher.most_suffixes
        lanes = arrays.uint64_windows(data).copy()
        hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
        for offset in range(0, gram_size, 8):
            hashes ^= hashes >> 29
            hashes += (
                lanes[offset : offset + len(hashes)]
                & arrays.LOW_BYTE_MASKS[min(gram_size - offset, 8)]
            )
            hashes *= arrays.ODD_MULTIPLIER
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes
