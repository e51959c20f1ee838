"""A Parquet table with exactly-once writes of streaming micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardwright.errors import NotPublished
from shardwright.sources.commits import CommitLog
from shardwright.sources.parquet import write_table

Transformation = Callable[[DataFrame], DataFrame]


def _identity(table: DataFrame) -> DataFrame:
    return table


class RollingTable:
    """A log-structured table whose segments each hold the rows of a range of consecutive batches.

    A new batch is compacted with the latest segments as long as each holds no more batches than have
    been merged so far. After n batches there are at most log2(n) + 1 segments, and each row has been
    rewritten at most log2(n) times, compared with n times for full table rewrites.

    Args:
        merge: Reduces rows with the same key to one. It must give the same result however the
            rows are grouped, as it is applied to batches, to segments and to the whole table.
            If omitted, the table is append-only.
        cluster: Repartitions a segment's rows before they are written.
        order: Columns to sort by within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Transformation = _identity,
        cluster: Transformation = _identity,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._data = f"{root}/segments"
        self._log = CommitLog(spark, f"{root}/commits")
        self._merge = merge
        self._cluster = cluster
        self._order = order

    def has(self, batch_id: int) -> bool:
        return self._log.has(batch_id)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Merge a batch into the table unless it was committed before a restart. Batch ids are consecutive from 0."""
        if self.has(batch_id):
            return
        segments = self._log.read(batch_id - 1)["segments"] if batch_id else []
        segments_to_compact, batch_count = [], 1
        while segments and segments[-1]["batches"] <= batch_count:
            segments_to_compact.append(segments.pop())
            batch_count += segments_to_compact[-1]["batches"]
        if segments_to_compact:
            df = df.unionByName(self._scan(segments_to_compact, df.schema))
        segment = {"folder": f"segment={uuid.uuid4().hex}", "batches": batch_count}
        path = f"{self._data}/{segment['folder']}"
        write_table(self._cluster(self._merge(df)), path, self._order)
        self._log.add(
            batch_id,
            {"schema": df.schema.jsonValue(), "segments": [*segments, segment]},
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch `as_of`, defaulting to the latest committed batch."""
        batch_id = self._log.count() - 1 if as_of is None else as_of
        if not self.has(batch_id):
            raise NotPublished(f"no such batch has been added to {self._data}")
        commit = self._log.read(batch_id)
        df = self._scan(commit["segments"], StructType.fromJson(commit["schema"]))
        return self._merge(df) if len(commit["segments"]) > 1 else df

    def _scan(self, segments: Sequence[dict], schema: StructType) -> DataFrame:
        paths = [f"{self._data}/{segment['folder']}" for segment in segments]
        read_schema = StructType(list(schema)).add("segment", "string")
        reader = self._spark.read.schema(read_schema).option("basePath", self._data)
        return reader.parquet(*paths).drop("segment")
