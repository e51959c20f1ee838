"""Shuffle joins that salt hot keys to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shardwright.runtime import get_shuffle_partitions
from shardwright.sources.literals import create_local_df


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `large_df` to `other_df`, salting hot keys. Supports inner and left (outer, semi, anti) joins.

    The join keys of `large_df` are counted first, so it should be cheap to read twice. A key with more
    rows than an average task is split into buckets of that size by `salt_by`, a column that varies
    within a key. Only the rows of `other_df` with a hot key are replicated, once per bucket.
    """
    key_hash = xxhash64(*on)
    hot_keys_df = broadcast(_find_hot_keys(large_df.select(key_hash.alias("_hot_key"))))
    num_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == col("_hot_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_parts")

    # Cast the join keys to matching types, since the hash depends on the type as well as the value.
    aligned_df = other_df.withColumns(
        {name: col(name).cast(dict(large_df.dtypes)[name]) for name in on}
    )
    replicated_df = add_salt(aligned_df, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(large_df, pmod(F.hash(salt_by), num_salts))
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(keys_df: DataFrame) -> DataFrame:
    """Return the keys with more rows than an average task (always fewer than the shuffle partition count)."""
    num_tasks = get_shuffle_partitions(keys_df.sparkSession)
    top_counts = (
        keys_df.rollup("_hot_key")
        .count()
        .orderBy(desc("count"))
        .limit(num_tasks + 1)
        .collect()
    )
    task_size = math.ceil(
        max((count for _, count in top_counts), default=0) / num_tasks
    )
    hot_keys = [
        (key, math.ceil(count / task_size))
        for key, count in top_counts
        if key is not None and count > task_size
    ]
    return create_local_df(
        keys_df.sparkSession, hot_keys, "_hot_key bigint, _parts int"
    )
