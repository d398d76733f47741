"""File utilities for any file system that Spark can access."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def new_staging_name() -> str:
    """Return a unique name for a staging directory, which readers ignore until it is published."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory on a Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified URI of the directory."""
        return self._system.makeQualified(self._path()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or ``name`` within it, exists."""
        return self._system.exists(self._path(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last match in sort order, or None, without a JVM round trip per match."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files under ``name``."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a subdirectory, atomically if the file system supports it."""
        self._system.mkdirs(self._path(new_name).getParent())
        if not self._system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"cannot rename {self / name} to {new_name}")

    def publish(self, staging_dir: str, name: str) -> bool:
        """Atomically publish ``staging_dir`` as ``name``, or discard it if ``name`` exists.

        Renaming onto a non-empty directory moves the source into it instead of overwriting it. When
        two writers race, the loser detects the conflict by finding its staging directory nested in
        the target. Returns whether the directory was published.
        """
        if not self.exists(name):
            self.move(staging_dir, name)
            staging_dir = f"{name}/{staging_dir}"
        has_conflict = self.exists(staging_dir)
        if has_conflict:
            self.remove(staging_dir)
        return not has_conflict

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory that the caller created."""
        self._system.delete(self._path(name), True)

    def _path(self, name: str = "") -> JavaObject:
        return self._path_class(self / name)
