"""Path utilities for any file system that Spark supports: local, HDFS or object store."""

from bisect import bisect_left
from collections.abc import Callable, Iterable
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class StoredPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoredPath":
        return StoredPath(self._spark, f"{self}/{name}")

    def depth(self) -> int:
        """Return the number of path components, excluding the scheme and host."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_finished(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )

    def finished_subfolders(self) -> list[str]:
        """List the names of subdirectories that contain a `_SUCCESS` marker."""
        markers = (self / "*" / SUCCESS_MARKER)._matches()
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def overlaps(self, other: "StoredPath") -> bool:
        """Return whether this path equals, contains or is inside `other`, which may be a glob."""
        self_prefix = str(self).rstrip("/") + "/"
        paths = [
            str(other),
            *(entry.getPath().toString() for entry in other._matches()),
        ]
        prefixes = [path.rstrip("/") + "/" for path in paths]
        return any(
            self_prefix.startswith(prefix) or prefix.startswith(self_prefix)
            for prefix in prefixes
        )

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any URI, in `DataFrame.inputFiles` format, is under this directory."""
        dir_uri = urlsplit(self._path.toUri().toString())
        prefix = dir_uri.path.rstrip("/") + "/"
        return any(
            (uri.scheme, uri.netloc) == (dir_uri.scheme, dir_uri.netloc)
            and uri.path.startswith(prefix)
            for uri in map(urlsplit, file_uris)
        )

    def touch(self) -> None:
        """Create an empty file."""
        self._store.create(self._path).close()

    def _matches(self) -> list:
        return list(self._store.globStatus(self._path) or [])


def count_consecutive(exists: Callable[[int], bool]) -> int:
    """Count items numbered contiguously from 0, using exponential search to avoid a listing."""
    bound = 1
    while exists(bound - 1):
        bound *= 2
    return bisect_left(
        range(bound - 1), True, lo=bound // 2, key=lambda n: not exists(n)
    )
