"""A sequential commit log that makes written data visible to readers."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import SparkSession

from shardwright.sources.files import Folder


class CommitLog:
    """An append-only log of JSON records with consecutive versions starting at 0.

    Writers write data to their own directories, then commit the next record, which references those
    directories. Readers only follow committed records, so partial output from a failed writer is
    never visible and nothing has to be overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._folder = Folder(spark, root)

    def count(self) -> int:
        """Return the number of commits, using binary search to avoid listing a long log."""
        upper_bound = 0
        while self.has(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, key=lambda version: not self.has(version)
        )

    def has(self, version: int) -> bool:
        return self._folder.exists(_file_name(version))

    def read(self, version: int) -> dict:
        return self._folder.read(_file_name(version))

    def add(self, version: int, record: dict) -> None:
        """Commit `record` as `version`. Raises `CommitConflict` if that version already exists."""
        self._folder.create(_file_name(version), record)


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
