"""An updatable table stored as versioned snapshots in plain Parquet.

Parquet cannot be modified in place or overwritten while it is being read, so each update writes a new
``version=<n>`` folder and readers use the latest committed version. A failed update leaves the table
unchanged, and a retried update starts from the same base version.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import filesystem
from basketry.sources.results import empty_frame

_PREFIX = "version="
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class SnapshotTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._own = filesystem.ManagedFolders(spark)

    def latest(self, before: float = math.inf) -> int | None:
        """Return the latest committed version below ``before``, or None if there is none."""
        earlier_versions = (
            version for version in reversed(self._versions()) if version < before
        )
        committed_versions = (
            version
            for version in earlier_versions
            if filesystem.exists(self._spark, f"{self._path(version)}/_SUCCESS")
        )
        return next(committed_versions, None)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed version below ``before``, or return an empty DataFrame if there is none.

        The result stays readable through the next update, but the one after that may delete its files.
        """
        version = self.latest(before)
        if version is None:
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version, then delete versions older than the previous one if this instance created them."""
        self._own.make(self._path(version))
        df.write.mode("overwrite").option(_SUCCESS_MARKER_KEY, "true").parquet(
            self._path(version)
        )
        previous_version = self.latest(before=version)
        for existing_version in self._versions():
            if previous_version is not None and existing_version < previous_version:
                self._own.release(self._path(existing_version))

    def _versions(self) -> list[int]:
        names = filesystem.list_names(self._spark, self._folder)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{_PREFIX}{version}"
