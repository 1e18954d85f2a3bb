"""File utilities for any file system Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(root)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, path: str):
        return self._path(self._root, path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        statuses = self._system.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"_pending/{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._at(path))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._at(path))

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory without overwriting an existing destination."""
        target = self._at(dst)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(src), target
        ):
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(f"Could not move {src} to {target.toString()}")
