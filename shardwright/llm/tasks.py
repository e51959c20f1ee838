"""Helpers for applying Python functions to size-bounded DataFrame blocks and accessing shared files from tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shardwright.llm.arrays import bounded_slices
from shardwright.names import column

BLOCK_BYTES = 1024 * 1024

Columns = Sequence[pa.Array | Sequence]


def whole_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("bigint"), whole_text().alias("text"))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    payload_column: str = "text",
    limit: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most `limit` bytes in `payload_column`. Rows are never split."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch[payload_column], limit):
            yield batch[row_slice]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], size_column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose `size_column` values sum to at most `limit`."""
    for batch in batches:
        for row_slice in bounded_slices(batch[size_column].to_numpy(), limit):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    _ship_package_to_workers(df.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_column: str = "text",
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block produced by `split_batches_by_bytes`."""
    return map_partitions(
        df,
        lambda batches: map(
            func, split_batches_by_bytes(batches, payload_column, limit)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    _ship_package_to_workers(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on blocks of its input arrays, split by the first array's byte size."""
    _ship_package_to_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = [
            func(*[array[row_slice] for array in arrays])
            for row_slice in _slice_by_bytes(arrays[0], BLOCK_BYTES)
        ]
        _release_memory()
        return pa.chunked_array(
            [_to_arrow_array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return arrow_udf(apply, return_type)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `Folder.uri` to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _slice_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def _make_batch_builder(ddl: str) -> Callable[[Columns], pa.RecordBatch]:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(values, field.type)
            for values, field in zip(columns, schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=schema)

    return build_batch


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Spark reuses workers, so the pool would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add the source checkout to the workers' PYTHONPATH in local mode. Clusters already have the package installed."""
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
