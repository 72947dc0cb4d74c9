"""Helpers for directories and small JSON files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a directory."""
        return self._files.isFile(self._root)

    def extent(self) -> tuple[int, int]:
        """Return the number of files under the path and their total size in bytes."""
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names that match a glob pattern, or an empty list if the directory does not exist."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        with closing(self._files.open(self._path_class(self._root, name))) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._path_class(self._root, temp_name), False)
        ) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target already exists."""
        target = self._path_class(self._root, new_name)
        if self._files.exists(target) or not self._files.rename(
            self._path_class(self._root, name), target
        ):
            raise FileExistsError(
                f"another writer has already created {target.toString()}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller created."""
        self._files.delete(self._path_class(self._root, name), True)

    def _entries(self, pattern: str) -> Any:
        return self._files.globStatus(self._path_class(self._root, pattern)) or []
