"""Hadoop file system operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def modified_at(self, path: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
        return (
            self._hadoop.getFileStatus(self._path(path)).getModificationTime()
            if self.exists(path)
            else None
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(directory))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist, creating parent directories as needed."""
        self._hadoop.createNewFile(self._path(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        stream = self._hadoop.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def swap_in(self, staging_dir: str, target: str) -> None:
        """Move a fully written directory to ``target``, backing up any existing target in a sibling ``_superseded``."""
        if not self.exists(target):
            self.rename(staging_dir, target)
            return
        parent = self.parent(target)
        name = self._path(target).getName()
        self._hadoop.mkdirs(self._path(f"{parent}/_superseded"))
        backup_path = f"{parent}/_superseded/{name}-{time.time_ns()}"
        self.rename(target, backup_path)
        try:
            self.rename(staging_dir, target)
        except BaseException:
            self.rename(backup_path, target)
            raise

    def parent(self, path: str) -> str:
        """Return the fully qualified parent directory of a path."""
        return self._hadoop.makeQualified(self._path(path)).getParent().toString()

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent``. Only that directory is deleted on application exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(temp_dir))
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging directory that readers of ``parent`` ignore. Only that directory is deleted on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._hadoop.delete(self._path(staging_dir), True)
