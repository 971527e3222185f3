"""Materialization of intermediate results in the shared folder set by ``spark.checkpoint.dir``.

Stored data survives executor loss, so only the lost executor's running tasks need to be retried.
Metrics are collected during the write, and broadcast decisions use them instead of optimizer estimates.
"""

from __future__ import annotations

import functools
import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from basketry.functions.literals import quote_identifier
from basketry.sources.filesystem import ManagedFolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 32 << 20
# Even a narrow row takes about 50 bytes in a broadcast hash table, so the row count is capped too.
BROADCAST_LIMIT_ROWS = 500_000
ROWS_PER_TASK = 250_000

# Adaptive query execution allocates at least one partition per this many bytes, as long as cores are available.
_BYTES_PER_PARTITION = 8 << 20

_temporary: ContextVar[ManagedFolders | None] = ContextVar(
    "temporary_checkpoints", default=None
)


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count, size in bytes and additional metrics."""

    frame: DataFrame
    rows: int
    size: int
    measures: Mapping[str, int]

    @property
    def broadcastable(self) -> bool:
        return self.size <= BROADCAST_LIMIT_BYTES and self.rows <= BROADCAST_LIMIT_ROWS

    def where(self, condition: str) -> Materialized:
        """Filter the rows, keeping the existing metrics as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *expressions: str) -> Materialized:
        """Select SQL expressions. The metrics are reused, so the row width should stay about the same."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def bounding(self, frame: DataFrame, factor: int = 1) -> Materialized:
        """Wrap a derived DataFrame, using ``factor`` times this one's size as its upper bound."""
        return replace(self, frame=frame, size=self.size * factor)

    def tightened(self) -> Materialized:
        """Rematerialize the DataFrame to refresh its metrics if the current upper bounds prevent a broadcast."""
        return self if self.broadcastable else store(self.frame)

    def spread(self, expanded_rows: float) -> DataFrame:
        """Partition the DataFrame for a step that expands it to ``expanded_rows`` rows.

        Spark sizes tasks by input size, so a small table that expands heavily would run on one core. For small
        workloads, coalescing to a single partition avoids shuffles in downstream joins and aggregations.
        """
        required_partitions = math.ceil(max(expanded_rows, self.rows) / ROWS_PER_TASK)
        num_partitions = min(
            required_partitions, self.frame.sparkSession.sparkContext.defaultParallelism
        )
        if self.size > num_partitions * _BYTES_PER_PARTITION:
            return self.frame
        return (
            self.frame.repartition(num_partitions)
            if required_partitions > 1
            else self.frame.coalesce(1)
        )


class MaterializedAggregate(Materialized):
    """A materialized aggregation result, already evenly partitioned by its shuffle."""

    @classmethod
    def of(cls, materialized: Materialized) -> MaterializedAggregate:
        return cls(
            materialized.frame,
            materialized.rows,
            materialized.size,
            materialized.measures,
        )

    def spread(self, expanded_rows: float) -> DataFrame:
        """Skip repartitioning if a large workload already uses every core, as a shuffle would not balance it better."""
        num_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        if (
            expanded_rows > ROWS_PER_TASK
            and self.frame.rdd.getNumPartitions() >= num_cores
        ):
            return self.frame
        return super().spread(expanded_rows)


def store(frame: DataFrame, **measures: str) -> Materialized:
    """Checkpoint a DataFrame and collect metrics in the same job. ``measures`` are SQL aggregates, 0 for empty input."""
    observed_df, observation = _attach_observation(frame, measures)
    return _from_observation(checkpoint(observed_df), observation)


def store_table(
    frame: DataFrame, path: str, mode: str = "error", **measures: str
) -> Materialized:
    """Materialize a DataFrame as Parquet at ``path``, collecting the same metrics as ``store``."""
    observed_df, observation = _attach_observation(frame, measures)
    observed_df.write.mode(mode).parquet(path)
    return _from_observation(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation
    )


def measure(frame: DataFrame) -> Materialized:
    """Compute row count and size without storing the DataFrame. Use when it is cheap to reread, like a table projection."""
    row_count, size_bytes = frame.selectExpr(
        "count(*)", f"sum({_row_size_sql(frame)})"
    ).first()
    return Materialized(frame, row_count, size_bytes or 0, {})


def checkpoint(frame: DataFrame) -> DataFrame:
    get_checkpoint_folder(frame.sparkSession)
    managed_folders = _temporary.get()
    return (
        frame.checkpoint()
        if managed_folders is None
        else managed_folders.checkpoint(frame)
    )


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints this thread created in the block, so long-running jobs do not accumulate them."""
    managed_folders = ManagedFolders(spark)
    token = _temporary.set(managed_folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        managed_folders.release_all()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured except in local mode, which defaults to a temp folder."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    current_folder = sc.getCheckpointDir()
    if current_folder and (
        not configured_folder
        or _normalize_folder_path(current_folder).startswith(
            _normalize_folder_path(configured_folder)
        )
    ):
        return current_folder
    if not configured_folder and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_folder or _get_local_temp_folder().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


class Workspace:
    """Temporary Parquet tables for iterative self-joins and for large, narrow datasets that are read often.

    A checkpoint inherits the size estimate of its plan. Self-joins square that estimate on every iteration until
    planning takes longer than execution, whereas a Parquet table resets the estimate to the size of its files.
    """

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def store(self, frame: DataFrame, **measures: str) -> Materialized:
        return store_table(frame, f"{self._folder}/{uuid.uuid4().hex}", **measures)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in a dedicated folder that is deleted on exit. Checkpoint any result needed afterwards."""
    folder = new_scratch_path(spark, "workspace")
    managed_folders = ManagedFolders(spark)
    managed_folders.make(folder)
    try:
        yield Workspace(folder)
    finally:
        managed_folders.release(folder)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="basketry-", ignore_cleanup_errors=True)


def _normalize_folder_path(folder: str) -> str:
    return unquote(urlparse(folder).path).rstrip("/") + "/"


def _attach_observation(
    frame: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    aggregates = {
        "rows": "count(*)",
        "size": f"sum({_row_size_sql(frame)})",
        **measures,
    }
    observation = Observation()
    metric_cols = (
        expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    )
    return frame.observe(observation, *metric_cols), observation


def _from_observation(frame: DataFrame, observation: Observation) -> Materialized:
    measures = {name: int(value or 0) for name, value in observation.get.items()}
    return Materialized(frame, measures.pop("rows"), measures.pop("size"), measures)


def _row_size_sql(frame: DataFrame) -> str:
    return " + ".join(
        _value_size_sql(quote_identifier(field.name), field.dataType)
        for field in frame.schema
    )


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in bytes in Spark's row format, including padding."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(
                        f"{value_sql}.{quote_identifier(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(
        data_type.elementType, (StringType, BinaryType, StructType, ArrayType)
    ):
        element_size_sql = _value_size_sql("element", data_type.elementType)
        return f"24L + coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {element_size_sql}), 0)"
    return f"24L + 8L * coalesce(array_size({value_sql}), 0)"
