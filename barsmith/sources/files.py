"""Utilities for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Spark's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._child = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._child(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, for non-Spark clients."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(self._path, name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in ascending order."""
        statuses = self._fs.globStatus(self._child(self._path, pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None."""
        statuses = self._fs.globStatus(self._child(self._path, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def move(self, name: str, target: Folder) -> None:
        """Move a file or folder into ``target``, where it must not exist yet."""
        self._fs.mkdirs(target._path)
        paths = self._child(self._path, name), self._child(target._path, name)
        if target.has(name) or not self._fs.rename(*paths):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._child(self._path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def create_for_this_run(self) -> Callable[[], None]:
        """Create the folder, which must not exist, and mark it for deletion on application exit.

        Returns a callback that deletes it earlier. This is the only way to delete anything.
        """
        if self._fs.exists(self._path):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return cleanup
