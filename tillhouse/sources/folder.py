"""Helpers for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._hadoop("fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the session's default scheme and host if the path omits them."""
        # Parse the path again to normalize how an empty host is represented.
        return (
            self._hadoop_path(self._files.makeQualified(self._root).toString())
            .toUri()
            .toASCIIString()
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories."""
        if not self._files.exists(self._root):
            return []
        # Fetch the listing as a single string, because one JVM call per file takes minutes for a large table.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return len(
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}"))
        )

    def changed_at(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._child(name)).getModificationTime()

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes from the file system's content summary."""
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        parent, separator, file_name = name.rpartition("/")
        temp_name = f"{parent}{separator}.{file_name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_dir = self._child(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"
