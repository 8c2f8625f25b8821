"""Folder operations on any file system Spark can write to, using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A handle to the folder at ``path``, which need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Check whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def address(self) -> str:
        """Return the fully qualified URI for use by other clients."""
        return self._files.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """List the names of direct children, or return an empty list if the folder is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def rename_to(self, target: Folder) -> bool:
        """Move the folder to ``target`` and return whether the move succeeded."""
        return self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
