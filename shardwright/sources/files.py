"""Access to small JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shardwright.errors import CommitConflict


class Folder:
    """A directory of manifests or commit records. This class never reads or writes table data."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system Spark resolves it to."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def make(self) -> None:
        self._files.mkdirs(self._at(""))

    def read(self, name: str) -> dict:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(
            self._at(name).getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise CommitConflict(f"{self.path(name)} exists already")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. The destination must not exist."""
        self._files.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise CommitConflict(
                f"cannot move {self.path(name)} to {self.path(new_name)}"
            )

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory, and delete only that subdirectory on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
