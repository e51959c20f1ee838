"""Audits for id and shard key choices that would silently produce incorrect search results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    collect_set,
    count,
    count_distinct,
    max_by,
    octet_length,
    sort_array,
)

from shardwright.functions.hashing import content_hash_id
from shardwright.names import ID, SHARD, column
from shardwright.operators.documents import column_as_text


def find_cross_shard_ids(
    sharded_df: DataFrame, id_field: str, version_field: str
) -> DataFrame:
    """Find ids that appear in multiple shards, where stale versions would survive deduplication."""
    version = column(version_field)
    return (
        sharded_df.filter(column(id_field).isNotNull())
        .groupBy(column(id_field))
        .agg(
            sort_array(collect_set(SHARD)).alias("shards"),
            count("*").alias("row_count"),
            F.max(version).alias("newest_version"),
            max_by(SHARD, version).alias("newest_shard"),
        )
        .filter("size(shards) > 1")
    )


def find_hashed_id_collisions(
    df: DataFrame, id_field: str, hashed_columns: Sequence[str], version_field: str
) -> DataFrame:
    """Find hash-generated ids shared by distinct rows, where one row would overwrite the others.

    Rows with the same id have the same concatenated text and can differ only in their column
    boundaries. Comparing column lengths is enough to distinguish them and avoids shuffling the text.
    """
    text_cols = [column_as_text(df, name) for name in hashed_columns]
    column_lengths = array_join(
        array(*[octet_length(text).cast("string") for text in text_cols]), ",", "-"
    )
    version = column(version_field)
    return (
        df.filter(column(id_field).isNull())
        .groupBy(content_hash_id(text_cols).alias(ID))
        .agg(
            count_distinct(column_lengths).alias("variants"),
            count("*").alias("row_count"),
            F.min(version).alias("first_version"),
            F.max(version).alias("last_version"),
        )
        .filter("variants > 1")
    )
