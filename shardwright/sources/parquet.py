"""Parquet reads with an explicit schema, and Parquet writes partitioned by shard."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64
from pyspark.sql.types import DataType, StructType

from shardwright.errors import InvalidRequest
from shardwright.names import ORIGIN, column, column_names, shard_key_columns

# Maps each stored type to the other types it can be read as.
TYPE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "binary": ("string",),
    "string": ("binary",),
    "timestamp": ("timestamp_ntz",),
    "timestamp_ntz": ("timestamp",),
}


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read multiple paths into one DataFrame using a declared, all-nullable schema.

    Column names are matched case-sensitively. Missing columns are null, and undeclared columns are
    ignored. One file per path is validated eagerly to fail fast on type mismatches; Spark's reader
    validates the remaining files as it reads them.

    Every row gets an `_origin` struct: its path's index in `paths`, its file path, and its row index
    in that file. The other columns are renamed according to `column_names`.
    """
    if not paths:
        raise InvalidRequest("there is no input path")
    scans = (
        _scan(spark, str(path), schema, delivery) for delivery, path in enumerate(paths)
    )
    return reduce(DataFrame.union, scans)


def with_origin(df: DataFrame, delivery: int) -> DataFrame:
    """Add the `_origin` lineage column to a DataFrame read directly from Parquet files."""
    return df.withColumn(ORIGIN, _origin(df, delivery))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or rewritten. Opens no files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([str(path) for path in paths])
    )
    checksum = F.sum(xxhash64("path", "length", "modificationTime").cast("decimal(20)"))
    return str(files.agg(checksum).collect()[0][0])


def _scan(
    spark: SparkSession, path: str, schema: StructType, delivery: int
) -> DataFrame:
    try:
        # Partition columns have no stored type, so they are excluded here.
        file_types = {
            field.name: field.dataType
            for field in spark.read.parquet(path, recursiveFileLookup=True).schema
        }
        read_schema = _exclude_case_mismatches(schema, file_types)
        df = spark.read.schema(read_schema).parquet(path)
    except AnalysisException as error:
        raise InvalidRequest(f"cannot read {path}: {error.getMessage()}") from error
    for field in schema:
        if field.name in file_types and not _is_readable_as(
            file_types[field.name], field.dataType
        ):
            raise InvalidRequest(
                f"column {field.name!r} is declared as {field.dataType.simpleString()}, "
                f"but {path} holds {file_types[field.name].simpleString()}"
            )
    columns = [
        (
            column(name)
            if name in read_schema.names
            else lit(None).cast(schema[name].dataType)
        ).alias(output_name)
        for name, output_name in column_names(schema.names).items()
    ]
    return df.select(*columns, _origin(df, delivery).alias(ORIGIN))


def _origin(df: DataFrame, delivery: int) -> Column:
    meta = df.metadataColumn("_metadata")
    return struct(
        lit(delivery).alias("delivery"),
        *[meta[name].alias(name) for name in ("file_path", "row_index")],
    )


def _exclude_case_mismatches(
    schema: StructType, stored_names: Collection[str]
) -> StructType:
    """Drop schema fields that Spark would resolve to a column whose name differs only in case."""
    resolved_names = {
        name.lower(): name for name in (*reversed(schema.names), *stored_names)
    }
    return StructType(
        [field for field in schema if resolved_names[field.name.lower()] == field.name]
    )


def _is_readable_as(stored_type: DataType, declared_type: DataType) -> bool:
    """Check top-level type compatibility. Nested types and decimal precision and scale are left to Spark's reader."""
    promotions = TYPE_PROMOTIONS.get(stored_type.simpleString(), ())
    return (
        type(stored_type) is type(declared_type)
        or declared_type.simpleString() in promotions
    )


def write_table(
    df: DataFrame,
    path: str,
    order: Sequence[str] = (),
    max_rows_per_file: int = 0,
    by_shard: bool = True,
) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back.

    With `by_shard`, sharded data is partitioned into one directory per shard. Rows within each file
    are sorted by `order`, which enables data skipping for filters on those columns. Does not
    trigger a shuffle.
    """
    partition_cols = shard_key_columns(df) if by_shard else []
    if order:
        df = df.sortWithinPartitions(*partition_cols, *order)
    df.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(
        partition_cols
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
