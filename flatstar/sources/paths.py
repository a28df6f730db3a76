"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the file system resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the paths under this one that match a glob pattern."""
        return len(self._glob(pattern))

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this one that match a glob pattern, including hidden ones that Spark's readers skip."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    @contextmanager
    def marking(self) -> Iterator[None]:
        """Create an empty marker file at this path and delete it only if the `with` block succeeds."""
        self._file_system.create(self._path, True).close()
        yield
        self._file_system.delete(self._path, False)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on paths the caller has just created."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only on paths the caller has just created."""
        self._file_system.deleteOnExit(self._path)

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._file_system.globStatus(
                self._new_path(f"{escape_glob(str(self))}/{pattern}")
            )
            or ()
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
