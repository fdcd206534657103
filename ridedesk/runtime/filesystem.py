"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def paths_below(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``parent`` that match a glob pattern."""
    escaped_parent = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", parent)
    filesystem, glob = _resolve(spark, f"{escaped_parent}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in filesystem.globStatus(glob) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, target = _resolve(spark, path)
    return filesystem.exists(target)


def move(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file or directory to ``target_path``, which must not already exist."""
    filesystem, source = _resolve(spark, source_path)
    _, target = _resolve(spark, target_path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"could not move {source_path} to {target_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    filesystem, target = _resolve(spark, path)
    return filesystem.makeQualified(target).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    filesystem, target = _resolve(spark, path)
    filesystem.create(target, False).close()


class TemporaryFolder:
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        self._filesystem, self._folder = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._folder)
        self._filesystem.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory immediately instead of on exit."""
        self._filesystem.delete(self._folder, True)
        self._filesystem.cancelDeleteOnExit(self._folder)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
