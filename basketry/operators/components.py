"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.joins import lookup_join
from basketry.sources.scratch import Materialized, store, workspace

LINKS_PER_TASK = 250_000


def find_connected_components(edges: Materialized) -> Materialized:
    """Return (item, root) for the edges (first, second), with one root per component, using graph contraction.

    Each task finds the components within its partition and picks the item with the lowest random priority as the
    root. An item that appears in several partitions takes its lowest-priority root, and new edges connect that root
    to its other roots. Each iteration eliminates a constant fraction of the items, so even a long chain converges
    in a logarithmic number of iterations. Edges are partitioned by both endpoints to avoid skew from high-degree items.
    """
    roots = None
    with workspace(edges.frame.sparkSession) as scratch:
        for iteration in count():
            num_partitions = max(1, math.ceil(edges.rows / LINKS_PER_TASK))
            if num_partitions == 1:
                final_roots = store(
                    _find_local_roots(edges.frame.repartition(1), seed=iteration)
                )
                return (
                    final_roots
                    if roots is None
                    else store(_update_roots(roots, final_roots))
                )
            local_roots = scratch.store(
                _find_local_roots(
                    edges.frame.repartition(num_partitions, "first", "second"),
                    seed=iteration,
                )
            ).frame
            min_root = expr(
                f"min(struct(xxhash64({iteration}, root), root)).root AS root"
            )
            merged_roots = scratch.store(local_roots.groupBy("item").agg(min_root))
            roots = (
                merged_roots.frame
                if roots is None
                else scratch.store(_update_roots(roots, merged_roots)).frame
            )
            root_edges = local_roots.selectExpr("item", "root AS other").join(
                merged_roots.frame.hint("merge"), "item"
            )
            root_edges = root_edges.selectExpr(
                "other AS item", "root AS other"
            ).distinct()
            edges = scratch.store(
                lookup_join(root_edges, merged_roots, ["item"])
                .where("root != other")
                .selectExpr(
                    "least(root, other) AS first", "greatest(root, other) AS second"
                )
                .distinct()
            )


def _update_roots(roots: DataFrame, new_roots: Materialized) -> DataFrame:
    joined = lookup_join(
        roots, new_roots.select("item AS root", "root AS new_root"), ["root"], "left"
    )
    return joined.selectExpr("item", "coalesce(new_root, root) AS root")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    prioritised = edges.selectExpr(
        "*",
        *(f"xxhash64({seed}, {col}) AS {col}_priority" for col in ("first", "second")),
    )
    return prioritised.mapInArrow(
        _union_find_partition, edges.selectExpr("first AS item", "first AS root").schema
    )


def _union_find_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield (item, root) for one partition's edges, repeating union by lowest priority and path compression."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays([*edges["first"].chunks, *edges["second"].chunks])
    priorities = pa.concat_arrays(
        [*edges["first_priority"].chunks, *edges["second_priority"].chunks]
    )
    items = endpoints.take(pc.sort_indices(priorities)).unique()
    src, dst = pc.index_in(endpoints, items).to_numpy().reshape(2, -1)
    root = np.arange(len(items))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"item": items, "root": items.take(root)})
