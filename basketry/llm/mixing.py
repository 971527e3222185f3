"""Mix sources to target weights, in whole copies of documents, by pivotal rounding (Deville and Tillé, 1998).

All documents in a source have the same expected copy count, which is rarely an integer. Documents with fractional
counts are paired, and their word allocation is randomly transferred until one count is an integer, preserving both
expectations and their sum. This repeats on the remaining fractions, first within the leaves of a tree and then up its
levels. Each source ends within half a document of its target, whereas Bernoulli sampling would be off by many.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from basketry.llm.arrays import run_offsets
from basketry.llm.corpus import join_first_per_key, wrap_documents
from basketry.operators.joins import lookup_join, get_shuffle_partitions
from basketry.sources.scratch import Materialized, checkpoint, store, workspace

LEAF_DOCUMENTS = 4_096
FAN_IN = 1_024

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

# Fractional copies are stored as fixed-point integers with this many units per word, so transfers are exact.
_PARTS_PER_WORD = 1 << 20


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build a sampling plan with the id, size, source_size, target, taken, copies and fingerprint of every row.

    The fingerprint hashes the source and text. Sizes are word counts, split on space and U+0009 to U+000D. A budget of
    ``total_share`` of all words is allocated to sources by weight. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed by weight. ``weights`` either maps sources to weights or is a
    function that adds a ``weight`` column to a DataFrame with one row per ``source``. Sources without a positive
    weight are not sampled. The plan is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Text that is null or has no words gets size 0 and no copies. Duplicate rows are
    counted separately, rows with a null id are dropped, and other columns are ignored. Empty input yields no rows.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be at least 1"
        )
    word_count = coalesce(
        regexp_count(col(text_column), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("bigint")
    doc_sizes = documents.select(
        col(id_column).cast("bigint").alias("id"),
        array(col(source_column).cast("string")).alias("key"),
        word_count.alias("size"),
        _fingerprint(text_column, source_column).alias("fingerprint"),
    )
    with workspace(documents.sparkSession) as scratch:
        row_counts = (
            doc_sizes.where("id IS NOT NULL")
            .groupBy(*doc_sizes.columns)
            .agg(expr("count(*) AS copies"))
        )
        row_counts = scratch.store(row_counts, most="max(copies)")
        # Number duplicate rows so they do not all hash to the same leaf.
        doc_sizes = _replicate_rows(row_counts.frame, row_counts.measures["most"])
        row_hash = xxhash64(lit(seed), "id", "fingerprint", expr("nullif(copy_no, 1)"))
        sources = _compute_source_targets(doc_sizes, weights, total_share, max_copies)
        expected_copies = expr(
            f"if(size = 0, 0, least(target / source_size, {max_copies}))"
        )
        pending = lookup_join(doc_sizes, sources, ["key"]).withColumns(
            {
                "whole": floor(expected_copies),
                "parts": F.round(
                    expected_copies % 1 * col("size") * _PARTS_PER_WORD
                ).cast("bigint"),
                "node": pmod(row_hash, ceil(col("n_rows") / LEAF_DOCUMENTS)),
            }
        )
        is_integral = expr(f"parts IN (0, size * {_PARTS_PER_WORD})")
        resolved = []
        n_nodes = math.ceil(sources.measures["most_rows"] / LEAF_DOCUMENTS)
        while n_nodes > 1:
            sampled = scratch.store(
                _run_pivotal_sampling(pending, seed, len(resolved))
            ).frame
            resolved.append(sampled.where(is_integral))
            pending = sampled.where(~is_integral).withColumn(
                "node", expr(f"node div {FAN_IN}")
            )
            n_nodes = math.ceil(n_nodes / FAN_IN)
        rounded = functools.reduce(
            DataFrame.unionByName,
            resolved,
            _run_pivotal_sampling(pending, seed, len(resolved)),
        )
        # The last fractional count in a source cannot be paired, so round it to the nearest integer.
        rounded = rounded.withColumn(
            "copies", expr(f"whole + bigint(2 * parts > size * {_PARTS_PER_WORD})")
        )
        metric_exprs = (
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
        )
        return checkpoint(
            rounded.selectExpr("id", *metric_exprs, "fingerprint")
        ).withColumnRenamed("id", id_column)


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate rows according to ``plan``. Copies are numbered from 1 in ``copy_no``, replacing any such column."""
    totals = plan.groupBy(col(id_column).alias("id"), "fingerprint")
    totals = totals.agg(
        F.sum("copies").alias("copies"), expr("count(*) AS n_rows")
    ).where("copies > 0")
    rows = wrap_documents(
        documents, id_column, fingerprint=_fingerprint(text_column, source_column)
    )
    totals = store(totals, most="max(copies)")
    replicated = _replicate_rows(
        join_first_per_key(rows, totals, ["id", "fingerprint"]), totals.measures["most"]
    )
    return replicated.select(
        col("document").withField("copy_no", col("copy_no")).alias("copy")
    ).select("copy.*")


def pivotal_round(
    parts: np.ndarray, capacities: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but one of the values to 0 or their capacity, preserving their sum and each expected value.

    Capacities must be sorted ascending. Values are paired within power-of-two capacity buckets, largest first, and
    each bucket's remaining fraction is then paired with the pool of all smaller ones. As a result, the final
    remainder is almost always small.
    """
    parts = parts.copy()
    for start in run_offsets(np.frexp(capacities)[1])[-2::-1]:
        active = start + _fractional_indices(parts[start:], capacities[start:])
        while len(active) > 1:
            first, second = active[:-1:2], active[1::2]
            transfer = _pivotal_transfer(
                parts[first], capacities[first], parts[second], capacities[second], rng
            )
            parts[first] += transfer
            parts[second] -= transfer
            active = active[_fractional_indices(parts[active], capacities[active])]
        pool = _fractional_indices(parts[:start], capacities[:start])
        if len(active) and len(pool):
            fractions = parts[pool] / capacities[pool]
            cum_capacity = np.cumsum(capacities[pool])
            available = int(fractions.min() * cum_capacity[-1]) + 1
            headroom = int((1 - fractions.max()) * cum_capacity[-1]) + 1
            transfer = _pivotal_transfer(
                parts[active], capacities[active], available, available + headroom, rng
            )
            deltas = np.diff(
                np.rint(transfer * (cum_capacity / cum_capacity[-1])).astype(np.int64),
                prepend=0,
            )
            deltas = deltas.clip(parts[pool] - capacities[pool], parts[pool])
            parts[pool] -= deltas
            parts[active] += deltas.sum()
    return parts


def _fractional_indices(parts: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((parts > 0) & (parts < capacities))


def _pivotal_transfer(
    own: ArrayLike,
    capacity: ArrayLike,
    other: ArrayLike,
    other_capacity: ArrayLike,
    rng,
) -> np.ndarray:
    """Return the signed transfer to ``own``: the maximum feasible amount in a random direction, with zero mean."""
    gain = np.minimum(capacity - own, other)
    loss = np.minimum(own, other_capacity - other)
    return np.where(rng.integers(gain + loss) < loss, gain, -loss)


def _fingerprint(text_column: str, source_column: str) -> Column:
    """Hash the source and text to distinguish rows that share an id."""
    return xxhash64(col(source_column).isNull(), source_column, text_column)


def _replicate_rows(rows: DataFrame, most: int) -> DataFrame:
    """Repeat each row ``copies`` times (up to ``most``) and add copy_no. Large counts are split to avoid skew."""
    chunks = rows.where(f"copies <= {LEAF_DOCUMENTS}").selectExpr("*", "1L AS start")
    if most > LEAF_DOCUMENTS:
        start_expr = f"explode(sequence(1L, copies, {LEAF_DOCUMENTS}L)) AS start"
        skewed = rows.where(f"copies > {LEAF_DOCUMENTS}").selectExpr("*", start_expr)
        chunks = chunks.unionByName(
            skewed.repartition(get_shuffle_partitions(rows), "id", "start")
        )
    copy_no_expr = f"explode(sequence(start, least(start + {LEAF_DOCUMENTS - 1}, copies))) AS copy_no"
    return chunks.selectExpr("* EXCEPT (start, copies)", copy_no_expr)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> Materialized:
    """Return key, n_rows, source_size and target for each source.

    Targets are allocated by water-filling: words per unit of weight increase until no further source reaches its cap.
    """
    sources = doc_sizes.groupBy("key").agg(
        expr("sum(size) AS source_size"), expr("count(*) AS n_rows")
    )
    sources = _with_weights(sources.withColumn("source", col("key")[0]), weights)
    sources = sources.withColumn(
        "weight", expr("greatest(nanvl(double(weight), 0D), 0D)")
    )
    stored = store(sources, words="sum(source_size)", most_rows="max(n_rows)")
    budget = total_share * stored.measures["words"]
    cap = max_copies * col("source_size")
    rate = 0.0
    weighted = stored.spread(stored.rows).where("weight > 0")
    while True:
        is_capped = cap <= rate * col("weight")
        capped_words, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            target = least(cap.cast("double"), rate * col("weight")).alias("target")
            return stored.bounding(
                stored.frame.select("key", "n_rows", "source_size", target)
            )
        rate = next_rate


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    rows = [([source], float(weight)) for source, weight in weights.items()]
    return sources.join(
        sources.sparkSession.createDataFrame(rows, "key array<string>, weight double"),
        "key",
        "left",
    )


def _run_pivotal_sampling(pending: DataFrame, seed: int, level: int) -> DataFrame:
    """Apply pivotal rounding within each tree node, leaving at most one fractional row per node."""

    def round_node(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(column, "ascending") for column in ("size", "id", "fingerprint", "parts")]
        )
        rng = np.random.default_rng(rows["seed"][0].as_py() % (1 << 64))
        parts = pivotal_round(
            rows["parts"].to_numpy(), rows["size"].to_numpy() * _PARTS_PER_WORD, rng
        )
        return rows.set_column(
            rows.column_names.index("parts"), "parts", pa.array(parts)
        )

    seeded = pending.withColumn("seed", xxhash64(lit(seed), lit(level), "key", "node"))
    return seeded.groupBy("key", "node").applyInArrow(
        round_node, seeded.schema.toNullable()
    )
