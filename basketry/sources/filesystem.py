"""Folder operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = JavaClass("org.apache.hadoop.fs.Path", sc._gateway._gateway_client)(
        path
    )
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so a job fails before doing any work."""
    if exists(spark, path):
        raise FileExistsError(f"the output {path} already exists")


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    path_uri, folder_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (resolve(spark, path), resolve(spark, folder))
    )
    return path_uri.startswith(folder_uri)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class ManagedFolders:
    """Tracks the folders created by one run. All deletions in this library go through this class."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, folder: str) -> None:
        """Create and track a folder. A pre-existing folder is not tracked, so it is never deleted."""
        fs, hadoop_path = resolve(self._spark, folder)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._made.add(folder)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame and track the folder that Spark creates for it."""
        checkpointed_df = df.checkpoint()
        self._made.add(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df

    def release_all(self) -> None:
        for folder in list(self._made):
            self.release(folder)

    def release(self, folder: str) -> None:
        """Delete a folder if this instance created it."""
        if folder in self._made:
            fs, hadoop_path = resolve(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)
