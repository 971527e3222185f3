"""Skew-resistant joins and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
)

from basketry.sources.scratch import Materialized, checkpoint, store

HOT_KEY_ROWS = 500_000
TILE_SIDE = 500

_PROBES_PER_HOT_KEY = 500
_HASHED_BYTES_PER_TASK = 32 << 20

# Number of low bits that ``monotonically_increasing_id`` uses for a row's offset within its partition.
_PLACE_BITS = 33


def lookup_join(
    rows: DataFrame,
    table: Materialized,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame of any size to a lookup table with few rows per key (inner, left, semi or anti).

    The table is broadcast if its measured size is small enough. Otherwise this falls back to ``salted_join``.
    """
    if table.broadcastable:
        return rows.join(broadcast(table.frame), list(keys), how)
    return salted_join(rows, table, keys, how, keys_from)


def salted_join(
    rows: DataFrame,
    table: Materialized,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join to a lookup table, salting hot keys to spread their rows across tasks.

    Hot keys are estimated from a sample, which is safe because salting affects only partitioning, never the result.
    If ``rows`` is expensive to compute, pass the source of its join keys as ``keys_from`` to sample that instead.
    """
    keys = list(keys)
    key_counts = _estimate_rows_per_key(rows if keys_from is None else keys_from, keys)
    grid_sizes = key_counts.selectExpr(
        *keys, f"int(ceil(_rows / {HOT_KEY_ROWS})) AS _salts", "1 AS _slices"
    )
    return _grid_join(rows, table, keys, how, grid_sizes)


def fanout_join(rows: DataFrame, table: Materialized, keys: Sequence[str]) -> DataFrame:
    """Inner join like ``lookup_join``, but allow any number of table rows per key.

    A key's cost is the product of its row counts on both sides, so both are split into tiles of bounded output size.
    """
    keys = list(keys)
    if table.broadcastable:
        return rows.join(broadcast(table.frame), keys)
    match_counts = table.frame.groupBy(*keys).agg(expr("count(*) AS _matches"))
    grid_sizes = match_counts.join(
        _estimate_rows_per_key(rows, keys).hint("merge"), keys, "left"
    ).selectExpr(
        *keys,
        f"int(greatest(1, ceil(_rows * least(_matches, {TILE_SIDE}) / {HOT_KEY_ROWS}))) AS _salts",
        f"int(ceil(_matches / {TILE_SIDE})) AS _slices",
    )
    return _grid_join(rows, table, keys, "inner", grid_sizes)


def pairs_within_groups(members: Materialized, keys: Sequence[str]) -> DataFrame:
    """Return (``keys``, first, second) for each pair of distinct ``member`` values in a group, with first < second.

    Use only when every pair is needed. Large groups are split into square tiles that are distributed across tasks.
    """
    keys = list(keys)
    rows = members.spread(members.rows)
    if members.rows > TILE_SIDE:
        tile_counts = rows.groupBy(*keys).agg(
            expr(f"int(ceil(count(*) / {TILE_SIDE})) AS tiles")
        )
        large_groups = store(tile_counts.where("tiles > 1"))
        if large_groups.rows:
            return _tiled_pairs(
                lookup_join(rows, large_groups, keys, "left").fillna({"tiles": 1}), keys
            )
    left, right = (
        rows.selectExpr(*keys, f"member AS {name}") for name in ("first", "second")
    )
    return left.join(right.hint("merge"), keys).where("first < second")


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the configured number of shuffle partitions, for shuffles that AQE must not coalesce."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_row_id(rows: DataFrame, column: str) -> DataFrame:
    """Add a unique row ID. Checkpointing keeps the IDs stable when a task is rerun."""
    return checkpoint(rows.withColumn(column, monotonically_increasing_id()))


def with_rank(rows: DataFrame, order: Sequence[Column | str], column: str) -> DataFrame:
    """Add a 1-based row number in the given order, without shuffling to a single partition.

    After a range sort, a row's rank is its position within its partition plus the sizes of all preceding partitions.
    """
    sorted_rows = with_row_id(rows.orderBy(*order), "_id").withColumn(
        "_part", shiftright("_id", _PLACE_BITS)
    )
    sizes = dict(sorted_rows.groupBy("_part").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(_part)]"
    return sorted_rows.withColumn(
        column, expr(f"{offset_sql} + _id % {1 << _PLACE_BITS}")
    ).drop("_id", "_part")


def _estimate_rows_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    fraction = min(1.0, _PROBES_PER_HOT_KEY / HOT_KEY_ROWS)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(expr(f"count(*) / {fraction!r}D AS _rows"))
    )


def _grid_join(
    rows: DataFrame,
    table: Materialized,
    keys: list[str],
    how: str,
    grid_sizes: DataFrame,
) -> DataFrame:
    """Split each key's rows into ``_salts`` buckets and its table rows into ``_slices``, then join all bucket pairs."""
    hot_keys = store(grid_sizes.where("_salts > 1 OR _slices > 1"))
    # A shuffle hash join avoids sorting all rows, but only a sort-merge join can spill to disk.
    join_hint = (
        "shuffle_hash"
        if table.size <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows)
        else "merge"
    )
    if not hot_keys.rows:
        return rows.join(table.frame.hint(join_hint), keys, how)

    def add_salt(df: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        bucket = pmod(
            F.hash(spark_partition_id(), *_hashable_columns(df)),
            expr(f"coalesce({hash_column}s, 1)"),
        )
        joined = df.join(
            hot_keys.frame.hint("broadcast" if hot_keys.broadcastable else "merge"),
            keys,
            "left",
        )
        replicas = expr(f"explode(sequence(0, coalesce({replica_column}s, 1) - 1))")
        return (
            joined.withColumn(hash_column, bucket)
            .withColumn(replica_column, replicas)
            .drop("_salts", "_slices")
        )

    tile_keys = ["_salt", "_slice"]
    return (
        add_salt(rows, *tile_keys)
        .join(
            add_salt(table.frame, *tile_keys[::-1]).hint(join_hint),
            [*keys, *tile_keys],
            how,
        )
        .drop(*tile_keys)
    )


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _tiled_pairs(members: DataFrame, keys: list[str]) -> DataFrame:
    bucket_sql = "pmod(hash(member), tiles)"
    replicas_sql = "explode(sequence(0, tiles - 1))"
    left = members.selectExpr(
        *keys,
        "member AS first",
        f"{bucket_sql} AS tile_row",
        f"{replicas_sql} AS tile_column",
    )
    right = members.selectExpr(
        *keys,
        "member AS second",
        f"{replicas_sql} AS tile_row",
        f"{bucket_sql} AS tile_column",
    )
    join_keys = [*keys, "tile_row", "tile_column"]
    return (
        left.repartition(get_shuffle_partitions(members), *join_keys)
        .join(right.hint("merge"), join_keys)
        .where("first < second")
        .select(*keys, "first", "second")
    )
