"""Spark job shared by the two passage deduplication operators, which differ in their matching strategy.

1. Documents are hash-partitioned by id into shards of a few megabytes. This is the only shuffle of the texts, and all
   three steps that need them reuse it.
2. Each shard emits its distinct keys, four bytes each, and receives those it shares with another shard. Identical
   passages are guaranteed to share a key, so text without a shared key needs no cross-shard comparison.
3. Each shard matches locally, then forwards only the unmatched records that have a shared key.
4. Forwarded records are grouped by key and matched. Duplicate spans are routed back to their shards and removed.

A line that appears in many documents with different surrounding words stays unmatched in all of them, which would skew
those records onto a single task. Step 2 therefore also estimates key frequencies. Records with a hot key are split into
individual windows, each keyed by its full content: distinct windows spread across tasks, and identical ones have
already been deduplicated within their shard.

Records for the same group are packed into one binary value, since a Spark row would be several times a record's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.llm import arrays

SHARD_BYTES = 8 << 20
HOT_KEY_PLACES = 1 << 17
# To estimate key frequencies, a shard emits one extra copy of a key for roughly every this many occurrences.
PLACES_PER_ECHO = 512
SPAN = np.dtype([("start", "u4"), ("length", "u4")])

_ROW_BYTES = 32
_SPLIT_AT_ONCE = 1 << 14
_PARCEL = "receiver int, sender int, settled boolean, records binary"


class Shard(NamedTuple):
    """Documents sorted by id, with their bytes concatenated into one buffer."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class KeyedPositions(Protocol):
    """Candidate match positions within a shard."""

    keys: np.ndarray
    indexed: np.ndarray

    def records(self, positions: np.ndarray) -> np.ndarray:
        """Return self-contained records for matching these positions outside the shard."""


class Matches(NamedTuple):
    """Spans that duplicate earlier text, the source record of each span, and the fully covered records."""

    spans: np.ndarray
    sources: np.ndarray
    covered: np.ndarray


class Matcher(Protocol):
    """A duplicate matching strategy. Two positions can match only if their keys are equal and one is indexed."""

    record: np.dtype
    schema: str

    def places(self, shard: Shard) -> KeyedPositions: ...

    def match(self, records: np.ndarray) -> Matches: ...

    def split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split one shard's records into a key and a record per window. Identical windows get the same key."""

    def cut(self, shard: Shard, spans: np.ndarray) -> Sequence:
        """Remove the spans from the shard's documents and return the columns defined by ``schema``."""


def remove_repeats(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Remove duplicate passages from a DataFrame with ``id`` and ``text`` columns."""
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(matcher.schema))

    def emit_keys(group: tuple, documents: pa.Table) -> pa.Table:
        positions = matcher.places(_shard(documents))
        flagged_keys = np.sort(
            _to_routing_keys(positions.keys, n_shards) | positions.indexed
        )
        runs = arrays.run_offsets(flagged_keys >> 1)
        # Cap the counts so that one long periodic text can't make its keys hot, as splitting would not spread its load.
        counts = np.minimum(np.diff(runs), len(documents))
        emitted_keys = np.repeat(
            flagged_keys[runs[1:] - 1],
            1 + np.diff(arrays.lengths_to_offsets(counts) // PLACES_PER_ECHO),
        )
        return _pack_messages(group, emitted_keys >> 32, emitted_keys.astype(np.uint32))

    def match_within_shard(
        group: tuple, documents: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        positions = matcher.places(_shard(documents))
        keys = _to_routing_keys(positions.keys, n_shards)
        order = np.argsort(keys)
        local_candidates = order[
            _has_candidate_match(keys[order], positions.indexed[order])
        ]
        matches = matcher.match(positions.records(local_candidates))
        buckets, low_bits = _unpack(parcels, np.dtype(np.uint32))
        shared_keys = np.sort(buckets.astype(np.uint64) << 32 | low_bits)
        should_forward = np.zeros(len(keys), bool)
        should_forward[order] = arrays.isin_sorted(keys[order], shared_keys >> 1 << 1)
        should_forward[local_candidates[matches.covered]] = False
        forward_indices = np.flatnonzero(should_forward)
        is_hot = np.isin(keys[forward_indices] | 1, shared_keys[shared_keys & 1 == 1])
        cold_indices = forward_indices[~is_hot]
        hot_indices = forward_indices[is_hot]
        resolved_messages = _pack_messages(
            group,
            np.full(len(matches.spans), group[0].as_py()),
            matches.spans,
            settled=True,
        )
        window_messages = split_hot_records(
            group, positions, hot_indices[np.argsort(keys[hot_indices])]
        )
        return pa.concat_tables(
            [
                resolved_messages,
                _pack_messages(
                    group, keys[cold_indices] >> 32, positions.records(cold_indices)
                ),
                *window_messages,
            ]
        )

    def split_hot_records(
        group: tuple, positions: KeyedPositions, hot_indices: np.ndarray
    ) -> Iterator[pa.Table]:
        for start in range(0, len(hot_indices), _SPLIT_AT_ONCE):
            keys, windows = matcher.split(
                positions.records(hot_indices[start : start + _SPLIT_AT_ONCE])
            )
            is_first = ~matcher.match(windows).covered
            yield _pack_messages(
                group,
                _to_routing_keys(keys[is_first], n_shards) >> 32,
                windows[is_first],
            )

    def match_across_shards(group: tuple, parcels: pa.Table) -> pa.Table:
        if group[1].as_py():
            return parcels
        shard_ids, records = _unpack(parcels, matcher.record)
        matches = matcher.match(records)
        return _pack_messages(
            group, shard_ids[matches.sources], matches.spans, settled=True
        )

    def remove_spans(documents: pa.Table, parcels: pa.Table) -> pa.Table:
        return pa.table(
            list(matcher.cut(_shard(documents), _unpack(parcels, SPAN)[1])),
            schema=arrow_schema,
        )

    def group_by_shard():
        return texts.selectExpr(
            f"int(pmod(xxhash64(id), {n_shards})) AS shard", "id", "text"
        ).groupBy("shard")

    shared_keys_df = (
        group_by_shard()
        .applyInArrow(emit_keys, _PARCEL)
        .groupBy("receiver")
        .applyInArrow(_find_shared_keys, _PARCEL)
    )
    local_results_df = (
        group_by_shard()
        .cogroup(shared_keys_df.groupBy("receiver"))
        .applyInArrow(match_within_shard, _PARCEL)
    )
    spans_df = local_results_df.groupBy("receiver", "settled").applyInArrow(
        match_across_shards, _PARCEL
    )
    return (
        group_by_shard()
        .cogroup(spans_df.groupBy("receiver"))
        .applyInArrow(remove_spans, matcher.schema)
    )


def build_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), SPAN)
    spans["start"], spans["length"] = starts, ends - starts
    return spans


class RemovalPlan(NamedTuple):
    """A keep mask over a shard's bytes or words, plus each document's removal count and merged removed spans."""

    stays: np.ndarray
    counts: np.ndarray
    runs: pa.Array


def plan_removal(spans: np.ndarray, offsets: np.ndarray) -> RemovalPlan:
    """Build a removal plan by merging overlapping or adjacent spans within each document."""
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    max_ends = np.maximum.accumulate(starts + spans["length"])
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    row_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    runs = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return RemovalPlan(
        keep_mask,
        arrays.reduce_rows(np.add, ends - starts, row_offsets),
        arrays.list_array(runs, row_offsets),
    )


def _shard(documents: pa.Table) -> Shard:
    """Build a shard in a deterministic order so that positions are consistent across steps."""
    documents = documents.sort_by([("id", "ascending"), ("text", "ascending")])
    return Shard(documents["id"].to_numpy(), *arrays.flatten_bytes(documents["text"]))


def _to_routing_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket into the upper half and 31 key bits into the lower. A collision only costs a comparison."""
    return ((keys >> 32) * n_buckets >> 32) << 32 | keys & 0xFFFFFFFE


def _has_candidate_match(sorted_keys: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once and have at least one indexed occurrence."""
    runs = arrays.run_offsets(sorted_keys)
    counts = np.diff(runs)
    return np.repeat(
        (counts > 1) & (np.diff(arrays.lengths_to_offsets(indexed)[runs]) > 0), counts
    )


def _find_shared_keys(group: tuple, parcels: pa.Table) -> pa.Table:
    """Send each shard the keys it shares with others. The lowest bit becomes a hot-key flag, equal across shards."""
    shard_ids, flagged_keys = _unpack(parcels, np.dtype(np.uint32))
    key_shard_pairs = np.sort(
        flagged_keys.astype(np.uint64) << 32 | shard_ids.astype(np.uint64)
    )
    pair_offsets = arrays.run_offsets(key_shard_pairs)
    unique_pairs = key_shard_pairs[pair_offsets[:-1]]
    runs = arrays.run_offsets(unique_pairs >> 33)
    extra_copies = np.diff(pair_offsets[runs] - runs)
    replies = unique_pairs >> 33 << 1 | np.repeat(
        extra_copies * PLACES_PER_ECHO >= HOT_KEY_PLACES, np.diff(runs)
    )
    is_shared = _has_candidate_match(unique_pairs >> 33, (unique_pairs >> 32 & 1) == 1)
    return _pack_messages(
        group,
        unique_pairs[is_shared] & 0xFFFFFFFF,
        replies[is_shared].astype(np.uint32),
    )


def _pack_messages(
    group: tuple, receivers: np.ndarray, records: np.ndarray, settled: bool = False
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    runs = arrays.run_offsets(receivers[order])
    return pa.table(
        {
            "receiver": receivers[order[runs[:-1]]].astype(np.int32),
            "sender": np.full(len(runs) - 1, group[0].as_py(), np.int32),
            "settled": np.full(len(runs) - 1, settled),
            "records": arrays.binary_array(
                records.take(order).view(np.uint8), runs * records.itemsize
            ),
        }
    )


def _unpack(parcels: pa.Table, record: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed messages into parallel arrays of sender ids and records."""
    data, offsets = arrays.flatten_bytes(parcels["records"])
    return np.repeat(
        parcels["sender"].to_numpy(), np.diff(offsets) // record.itemsize
    ), data.view(record)
