"""Bitmap-based support counting for a bounded candidate set (Count Distribution, after Agrawal and Shafer).

Each task packs its baskets into one bitmap per item and intersects the bitmaps. Spark sums the partial counts in a
shuffle whose size depends only on the candidates. Baskets are never expanded into pairs and there are no hot keys,
so long baskets, popular items and duplicates add no extra cost. Callers fall back to joins when there are too many
candidates or items to send to every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, AtomicType, StructType

from basketry.functions import blocks, lattice
from basketry.functions.lattice import Candidates
from basketry.operators.baskets import Baskets
from basketry.sources.scratch import Materialized, checkpoint

# Higher levels are counted speculatively, before lower levels are known, while that is cheaper than another job.
# These limits cap the extra candidates and the extra basket-candidate containment checks per core.
_CANDIDATES_AHEAD = 1 << 15
_TESTS_AHEAD = 1 << 32


class LevelSearchResult(NamedTuple):
    """Itemsets found by a level-wise search, complete up to the ``length`` reached within the candidate limit."""

    itemsets: DataFrame | None
    length: float

    @property
    def complete(self) -> bool:
        return self.length == math.inf


NO_LEVELS = LevelSearchResult(None, 0)


class PackedBaskets:
    """Baskets restricted to a ``vocabulary``: a sorted table of group columns, item and per-group statistics.

    The vocabulary is sent to every task, so it must be size-checked by ``mine_packed`` or ``collect_candidates``.
    """

    def __init__(self, baskets: Baskets, vocabulary: pa.Table) -> None:
        self._baskets = baskets
        self._vocabulary = vocabulary
        self._groups = _assign_group_ids(vocabulary, baskets.by)
        keys = vocabulary.select([*baskets.by, "item"])
        if baskets.key:
            bit_positions = [
                np.arange(len(keys)) - np.searchsorted(self._groups, self._groups)
            ]
            rows = _aggregate_bitmasks(
                baskets, keys.append_column("_place", bit_positions)
            )
            keys = keys.set_column(len(baskets.by), "item", bit_positions)
            self._to_blocks = lambda batches: blocks.pack_blocks(
                keys, map(blocks.masks_to_items, batches)
            )
        else:
            weight_columns = [f"{baskets.weight} AS _copies"] if baskets.copies else []
            rows = baskets.frame.selectExpr(*baskets.by, "items", *weight_columns)
            self._to_blocks = partial(blocks.pack_blocks, keys)
        # Sort by group so that each block needs the bitmaps and candidates of only a few groups.
        self._rows = rows.sortWithinPartitions(*baskets.by) if baskets.by else rows

    def count(self, candidates: Candidates, at_least: int = 0) -> DataFrame:
        """Return candidate, itemset, support_count and the vocabulary's group columns for counts >= ``at_least``."""
        levels = candidates.levels
        to_blocks = self._to_blocks
        partial_counts = self._rows.mapInArrow(
            lambda batches: blocks.count(levels, to_blocks(batches)),
            "candidate bigint, support_count bigint",
        )
        if at_least == 0:
            zero_counts = self._rows.sparkSession.range(
                0, len(candidates), 1, 1
            ).selectExpr("id", "0L")
            partial_counts = partial_counts.union(zero_counts)
        totals = partial_counts.groupBy("candidate").agg(
            expr("sum(support_count) AS support_count")
        )
        return _decode_candidates(
            totals.where(f"support_count >= {at_least}"),
            candidates.as_lists(),
            self._vocabulary,
        )

    def search(
        self,
        seeds: Candidates,
        keep: Callable[[DataFrame], DataFrame],
        at_least: int,
        max_length: float,
    ) -> LevelSearchResult:
        """Search level by level from ``seeds``, returning the rows of ``count`` that pass the ``keep`` filter.

        ``keep`` must be downward closed: if it retains an itemset, it must also retain its subsets.
        """
        group_ids = self._groups
        spark = self._rows.sparkSession
        check_budget = _TESTS_AHEAD * spark.sparkContext.defaultParallelism
        lookahead = min(_CANDIDATES_AHEAD, check_budget // max(self._baskets.count, 1))

        def advance_level(current: Candidates) -> Candidates | None:
            return (
                current
                if current.is_final(max_length)
                else current.extended(group_ids, lattice.CANDIDATE_LIMIT)
            )

        if (candidates := advance_level(seeds)) is None:
            return NO_LEVELS
        while True:
            limit = min(len(candidates) + lookahead, lattice.CANDIDATE_LIMIT)
            while not candidates.is_final(max_length) and (
                extended := candidates.extended(group_ids, limit)
            ):
                candidates = extended
            if candidates.is_final(max_length):
                return LevelSearchResult(
                    keep(self.count(candidates, at_least)), math.inf
                )
            self._store_blocks()
            retained = (
                keep(self.count(candidates, at_least))
                .select("candidate", "support_count")
                .toArrow()
            )
            if (
                next_candidates := advance_level(
                    candidates.only(retained["candidate"].to_numpy())
                )
            ) is None:
                itemsets = _decode_candidates(
                    spark.createDataFrame(retained),
                    candidates.as_lists(),
                    self._vocabulary,
                )
                return LevelSearchResult(itemsets, candidates.levels[-1].shape[1])
            candidates = next_candidates

    def _store_blocks(self) -> None:
        """Checkpoint the bitmap blocks so later counts read one bit per item and basket instead of the input."""
        if self._to_blocks is not iter:
            self._rows = checkpoint(
                self._rows.mapInArrow(self._to_blocks, blocks.BLOCK_SCHEMA)
            )
            self._to_blocks = iter


def mine_packed(
    baskets: Baskets, shortlist: Materialized, max_length: float
) -> LevelSearchResult:
    """Mine frequent itemsets as (``by``, itemset, support_count, support) while the candidates fit in a task."""
    all_atomic = all(
        isinstance(field.dataType, AtomicType) for field in shortlist.frame.schema
    )
    if not all_atomic or not shortlist.broadcastable:
        return NO_LEVELS
    vocabulary = shortlist.frame.drop("mentions").toArrow()
    if len(vocabulary) == 0:
        return LevelSearchResult(baskets.no_itemsets(), math.inf)
    vocabulary = vocabulary.sort_by(
        [(name, "ascending") for name in (*baskets.by, "item")]
    )
    group_sizes = np.bincount(_assign_group_ids(vocabulary, baskets.by))
    if (
        len(vocabulary) > blocks.BLOCK_ITEMS
        or (group_sizes * (group_sizes + 1) // 2).sum() > lattice.CANDIDATE_LIMIT
    ):
        return NO_LEVELS
    itemsets, length = PackedBaskets(baskets, vocabulary).search(
        Candidates.singles(len(vocabulary)),
        keep=lambda counts: counts.where("support_count >= min_count"),
        at_least=pc.min(vocabulary["min_count"]).as_py(),
        max_length=max_length,
    )
    output_columns = (
        "itemset",
        "support_count",
        "support_count / basket_count AS support",
    )
    return LevelSearchResult(itemsets.selectExpr(*baskets.by, *output_columns), length)


def collect_candidates(itemsets: Materialized) -> tuple[pa.Table, Candidates] | None:
    """Collect distinct, sorted itemsets as (vocabulary, candidates). Return None if too many or items are non-atomic."""
    item_type = itemsets.frame.schema["itemset"].dataType.elementType
    if (
        not itemsets.broadcastable
        or itemsets.rows > lattice.CANDIDATE_LIMIT
        or not isinstance(item_type, AtomicType)
    ):
        return None
    collected = itemsets.frame.select("itemset").toArrow()["itemset"].combine_chunks()
    items = collected.flatten().unique().sort()
    return (
        (pa.table({"item": items}), Candidates.of(collected, items))
        if len(items) <= blocks.BLOCK_ITEMS
        else None
    )


def _assign_group_ids(vocabulary: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Return each item's group ID, numbered consecutively from 0."""
    is_group_start = np.zeros(len(vocabulary), bool)
    for name in by:
        values = (
            vocabulary[name].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start.cumsum()


def _aggregate_bitmasks(baskets: Baskets, bit_positions: pa.Table) -> DataFrame:
    """Aggregate long-form rows into (``by``, mask) with one bit per vocabulary item, regardless of basket size."""
    words = range(pc.max(bit_positions["_place"]).as_py() // 64 + 1)
    mask_sql = ", ".join(
        f"bit_or(if(_place div 64 = {word}, shiftleft(1L, int(_place % 64)), 0L))"
        for word in words
    )
    return (
        baskets.frame.join(
            broadcast(baskets.frame.sparkSession.createDataFrame(bit_positions)),
            [*baskets.by, "item"],
        )
        .groupBy(*baskets.by, *baskets.key)
        .agg(expr(f"array({mask_sql}) AS mask"))
        .selectExpr(*baskets.by, "mask")
    )


def _decode_candidates(
    totals: DataFrame, itemsets: pa.ListArray, vocabulary: pa.Table
) -> DataFrame:
    """Add the itemset and group columns for each ``candidate`` ID, decoded from the vocabulary."""
    fields = from_arrow_schema(vocabulary.schema, prefer_timestamp_ntz=True)
    group_columns = [name for name in fields.names if name != "item"]
    schema = StructType([*totals.schema, *(fields[name] for name in group_columns)])

    def add_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        item_indices = itemsets.take(batch["candidate"])
        for name in group_columns:
            batch = batch.append_column(
                name,
                vocabulary[name]
                .combine_chunks()
                .take(pc.list_element(item_indices, 0)),
            )
        items = vocabulary["item"].combine_chunks().take(item_indices.values)
        return batch.append_column(
            "itemset", pa.ListArray.from_arrays(item_indices.offsets, items)
        )

    return totals.mapInArrow(
        lambda batches: map(add_columns, batches),
        schema.add("itemset", ArrayType(fields["item"].dataType)),
    )
