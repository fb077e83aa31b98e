"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the names of a directory's direct children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        ]

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._hadoop.mkdirs(self._path(path))

    def absolute_path(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified, percent-encoded URI."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def contains(self, directory: str, uri: str) -> bool:
        """Return whether a fully qualified path is the directory itself or one of its descendants."""
        root = self._hadoop.makeQualified(self._path(directory)).toString().rstrip("/")
        return f"{uri}/".startswith(f"{root}/")

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file. The write is not atomic, so readers may see partial content."""
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Create a small JSON file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, json.dumps(document, indent=2))
        if not self._hadoop.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def read_json(self, path: str) -> Any:
        """Read a small JSON file."""
        return json.loads(self.read_text(path))
