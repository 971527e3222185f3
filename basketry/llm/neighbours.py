"""Approximate nearest neighbour search by inner product, using query-aware LSH (Huang et al., 2015).

Vectors are hash-partitioned into shards, and each shard is searched with one block of queries at a time. A shard's
index holds one sorted array per random projection. Each query defines a window around its projected value in every
array, and vectors that collide with enough windows become candidates and are scored exactly. The windows are widened
instead of rehashing at a larger radius (virtual rehashing), until the radius contains k verified candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from basketry.llm.arrays import flatten_lists
from basketry.operators.joins import get_shuffle_partitions
from basketry.sources.scratch import Materialized, store

SHARD_VECTORS = 16_384
SHARD_COMPONENTS = 1 << 21
BLOCK_QUERIES = 4_096

# Number of pages per sorted array, chosen so that a vector's page index fits in one byte.
_PAGES = 256
_SMALLEST_RADIUS = 1e-6
# Number of queries per block that run first. The rest start from a radius that was large enough for most of them.
_PILOT_QUERIES = 16
# If too few vectors reach the collision threshold, it is lowered to yield this many candidates per neighbour.
_VERIFIED_PER_NEIGHBOUR = 4


@dataclass(frozen=True)
class CollisionCountingConfig:
    """LSH parameters. Windows extend ``half_width`` radii each way, and the radius grows by a factor of ``growth``.

    ``miss_chance`` is the false negative probability for a vector exactly at the radius; it is lower for closer ones.
    """

    projections: int = 192
    half_width: float = 1.6
    growth: float = 2.0
    miss_chance: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.projections < 256 or self.growth <= 1:
            raise ValueError("projections must be from 1 to 255, and growth above 1")

    @property
    def threshold(self) -> int:
        prob = 2 * NormalDist().cdf(self.half_width) - 1
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return max(0, math.ceil(collision_dist.inv_cdf(self.miss_chance)))


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    config: CollisionCountingConfig | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, as query_id, rank, ``id_column`` and score.

    Scores are exact, in double precision, and ties are broken by ascending id. A query is searched against all vectors
    of the same dimension except the one with its own id, and all of them are returned if there are at most ``k``. Rows
    are dropped if the id or vector is null, or the vector is zero or has a null or non-finite component. Duplicate ids
    are resolved by keeping the vector that sorts last. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    config = config or CollisionCountingConfig()
    query_data, index_data = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    n_shards = _parts(index_data, SHARD_VECTORS)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        _parts(query_data, BLOCK_QUERIES),
        min(math.ceil(n_cores / n_shards), math.ceil(query_data.rows / 64)),
    )

    def assign_tiles(
        rows: Materialized,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        tile_exprs = (
            f"int(pmod(xxhash64(id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        return rows.frame.selectExpr(
            "*",
            "size(vector) AS length",
            *tile_exprs,
            f"{bucket_col == 'block'} AS is_query",
        )

    tile_keys = ("length", "shard", "block")
    tiled_df = assign_tiles(
        index_data, "shard", n_shards, "block", n_blocks
    ).unionByName(assign_tiles(query_data, "block", n_blocks, "shard", n_shards))
    tiles = tiled_df.repartition(get_shuffle_partitions(tiled_df), *tile_keys).groupBy(
        *tile_keys
    )
    candidates_df = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k, config),
        "query_id bigint, id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked_df.where(col("rank") <= k)


def _prepare_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> Materialized:
    rows = rows.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    rows = rows.where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
    return store(
        rows.groupBy("id").agg(F.max("vector").alias("vector")),
        components="sum(size(vector))",
    )


def _parts(rows: Materialized, most_rows: int) -> int:
    return max(
        1,
        math.ceil(rows.rows / most_rows),
        math.ceil(rows.measures["components"] / SHARD_COMPONENTS),
    )


class _SortedProjections:
    def __init__(self, points: np.ndarray, config: CollisionCountingConfig) -> None:
        dimensions = points.shape[1]
        rng = np.random.default_rng(config.seed)
        # Orthogonal directions give collision counts with lower variance than independent directions do.
        shape = (
            math.ceil(config.projections / dimensions),
            dimensions,
            min(dimensions, config.projections),
        )
        bases = np.linalg.qr(rng.standard_normal(shape)).Q
        self.directions = np.hstack(list(bases))[:, : config.projections].T * math.sqrt(
            dimensions
        )
        self._values = self.directions @ points.T
        self._pages = np.empty(self._values.shape, np.uint8)
        self._page_at = np.minimum(
            np.arange(len(points) + 1) * _PAGES // len(points), _PAGES - 1
        ).astype(np.uint8)
        for values, pages in zip(self._values, self._pages, strict=True):
            pages[np.argsort(values)] = self._page_at[:-1]
            values.sort()

    def pages_at(self, values: np.ndarray) -> np.ndarray:
        """Return each value's page index in its sorted array. ``values`` has shape (projections, queries)."""
        return self._page_at[
            np.array(
                [
                    np.searchsorted(*pair)
                    for pair in zip(self._values, values, strict=True)
                ]
            )
        ]

    def collisions(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Count the arrays where each vector's page is in [first, last]. Earlier pages wrap around to large values."""
        counts, first, spans = (
            np.zeros(self._pages.shape[1], np.uint8),
            first[:, None],
            (last - first)[:, None],
        )
        for start in range(0, len(first), 32):
            chunk = slice(start, start + 32)
            counts += (
                (self._pages[chunk] - first[chunk] <= spans[chunk])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
        return counts


def _to_unit_sphere(
    vectors: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map to unit vectors with one extra dimension, so that the nearest has the largest original inner product."""
    points = vectors / np.abs(vectors).max()
    query_points = queries / np.abs(queries).max(axis=1, keepdims=True)
    squared_norms = (points**2).sum(axis=1)
    points = np.column_stack(
        [points, np.sqrt(squared_norms.max() - squared_norms)]
    ) / math.sqrt(squared_norms.max())
    return points, np.pad(
        query_points / np.linalg.norm(query_points, axis=1, keepdims=True),
        ((0, 0), (0, 1)),
    )


def _search_top_k(
    vectors: np.ndarray,
    queries: np.ndarray,
    excluded_rows: np.ndarray,
    k: int,
    config: CollisionCountingConfig,
) -> list[np.ndarray]:
    """Return each query's approximate top-k row indices. ``excluded_rows`` holds one row to skip per query, or -1."""
    points, query_points = _to_unit_sphere(vectors, queries)
    index = _SortedProjections(points, config)
    threshold = config.threshold
    centres = index.directions @ query_points.T
    min_candidates = min(len(points), _VERIFIED_PER_NEIGHBOUR * k + 1)
    radii = np.full(
        len(query_points),
        max(math.sqrt(points.var(axis=0).sum()) / 2, _SMALLEST_RADIUS),
    )
    top_rows = [np.zeros(0, np.int64)] * len(query_points)
    max_distances = np.zeros(len(query_points))
    active, pending = np.split(np.arange(len(query_points)), [_PILOT_QUERIES])
    while len(active):
        half_widths = config.half_width * radii[active]
        first_pages = index.pages_at(centres[:, active] - half_widths).T
        last_pages = index.pages_at(centres[:, active] + half_widths).T
        for query, first, last in zip(active, first_pages, last_pages, strict=True):
            counts = index.collisions(first, last)
            is_candidate = counts >= min(
                threshold,
                np.partition(counts.astype(np.int32), -min_candidates)[-min_candidates],
            )
            is_candidate[top_rows[query]] = True
            rows = np.flatnonzero(is_candidate)
            rows = rows[rows != excluded_rows[query]]
            top_rows[query] = _largest(
                rows,
                np.einsum("ij,j->i", vectors.take(rows, axis=0), queries[query]),
                k,
            )
            max_distances[query] = np.linalg.norm(
                points[top_rows[query]] - query_points[query], axis=1
            ).max(initial=0)
        active = active[max_distances[active] > radii[active]]
        radii[active] = np.minimum(config.growth * radii[active], max_distances[active])
        if not len(active):
            radii[pending] = max(
                np.quantile(max_distances[:_PILOT_QUERIES], 0.8), _SMALLEST_RADIUS
            )
            active, pending = pending, active
    return top_rows


def _largest(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    if len(rows) > k:
        meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    return rows[np.argsort(-scores, kind="stable")[:k]]


def _search_tile(tile: pa.Table, k: int, config: CollisionCountingConfig) -> pa.Table:
    tile = tile.sort_by([("is_query", "ascending"), ("id", "ascending")])
    split = [np.count_nonzero(~tile["is_query"].to_numpy())]
    ids, query_ids = np.split(tile["id"].to_numpy(), split)
    vectors, queries = np.split(
        flatten_lists(tile["vector"])[0].astype(np.float64).reshape(len(tile), -1),
        split,
    )
    if not len(ids) or not len(query_ids):
        return pa.table({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})
    self_rows = np.searchsorted(ids, query_ids)
    top_rows = _search_top_k(
        vectors,
        queries,
        np.where(ids.take(self_rows, mode="clip") == query_ids, self_rows, -1),
        k,
        config,
    )
    # Sum from left to right so that scores are bitwise reproducible across machines.
    scores = [
        np.cumsum(vectors[rows] * query, axis=1)[:, -1].copy()
        for rows, query in zip(top_rows, queries, strict=True)
    ]
    repeated_query_ids = np.repeat(query_ids, list(map(len, top_rows)))
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "id": ids[np.concatenate(top_rows)],
            "score": np.concatenate(scores),
        }
    )
