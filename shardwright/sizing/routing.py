"""Tools for choosing shard keys and shard counts, and for reducing hash partitioning skew."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shardwright.functions.hashing import key_hash
from shardwright.operators.documents import column_as_text
from shardwright.runtime import materialize
from shardwright.sources.literals import create_local_df

# When balancing, hot keys (over 0.1% of all rows) are assigned individually. The remaining keys are
# hashed into enough buckets that each holds only a small fraction of the rows.
HOT_KEY_FRACTION = 0.001
NUM_HASH_BUCKETS = 4096


def compute_shard_skew(
    df: DataFrame, keys: Sequence[str], shard_counts: Sequence[int]
) -> DataFrame:
    """Compute the shard skew for every candidate key and shard count in a single scan.

    `skew` is the largest shard's row count divided by the mean, including empty shards. If the input
    is empty, every candidate is still returned, with a null `skew`.
    """
    hashes = [
        struct(
            lit(key).alias("shard_key"), key_hash(column_as_text(df, key)).alias("hash")
        )
        for key in keys
    ]
    shard_sizes = (
        df.select(inline(array(*hashes)))
        .withColumn("shard_count", explode(lit(list(shard_counts))))
        .groupBy(
            "shard_key", "shard_count", expr("int(pmod(hash, shard_count)) AS shard")
        )
        .agg(count("*").alias("row_count"))
    )
    skew_stats = shard_sizes.groupBy("shard_key", "shard_count").agg(
        expr("max_by(shard, (row_count, -shard)) AS largest_shard"),
        expr("max(row_count) AS largest_rows"),
        expr("if(count(*) < shard_count, 0, min(row_count)) AS smallest_rows"),
        expr("int(shard_count - count(*)) AS empty_shards"),
        expr("max(row_count) / (sum(row_count) / shard_count) AS skew"),
    )
    candidates = create_local_df(
        df.sparkSession,
        product(keys, shard_counts),
        "shard_key string, shard_count int",
    )
    return (
        candidates.join(skew_stats, candidates.columns, "left")
        .fillna(0, ["largest_shard", "largest_rows", "smallest_rows"])
        .withColumn("empty_shards", coalesce("empty_shards", "shard_count"))
    )


def split_oversized(
    df: DataFrame, key: str, first_modulus: int, last_modulus: int, max_percent: int
) -> DataFrame:
    """Return the shard layout after repeatedly splitting every shard with over `max_percent` of the rows.

    Shard (modulus, remainder) contains the keys where hash % modulus == remainder. It is split in two by
    doubling the modulus, until it is within the limit, contains a single hash, or reaches `last_modulus`.

    If a shard must be split, so must all of its ancestors. The final shards are therefore those that
    need no split while their parent does, so all levels can be aggregated at once without iterating.
    The window functions process one row per possible shard, regardless of key cardinality.
    """
    moduli = [first_modulus]
    while moduli[-1] < last_modulus:
        moduli.append(2 * moduli[-1])
    key_counts = _count_rows_by_key(df, key).select(
        "row_count", key_hash(col("key")).alias("hash")
    )
    leaf_stats = key_counts.groupBy(expr(f"pmod(hash, {moduli[-1]}) AS cell")).agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("keys"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    shard_stats = (
        leaf_stats.withColumn("modulus", explode(lit(moduli)))
        .groupBy("modulus", expr("int(cell % modulus) AS remainder"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("keys").alias("keys"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .withColumn("all_rows", F.sum("row_count").over(Window.partitionBy("modulus")))
    )

    def is_oversized(row_count: Column) -> Column:
        return row_count * 100 > col("all_rows") * max_percent

    sibling_window = Window.partitionBy("modulus", expr("(2 * remainder) % modulus"))
    parent_needs_split = is_oversized(F.sum("row_count").over(sibling_window)) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    return (
        shard_stats.withColumns(
            {"oversized": is_oversized(col("row_count")), "reached": parent_needs_split}
        )
        .filter(f"reached OR modulus = {first_modulus}")
        .filter(f"NOT oversized OR lowest = highest OR modulus = {moduli[-1]}")
        .select("modulus", "remainder", "row_count", "keys", "oversized")
    )


def build_balanced_routing(df: DataFrame, key: str, shard_count: int) -> DataFrame:
    """Build a routing table for `shard_by_routing` that balances shards as evenly as hot keys allow.

    Returns one row per `key`, with its `row_count`, its `shard` and that shard's `shard_rows`. Regardless
    of cardinality, keys are grouped into fewer than `NUM_HASH_BUCKETS` + 1 / `HOT_KEY_FRACTION` loads
    (hot keys or hash buckets), and only these are collected and broadcast.
    """
    key_counts = materialize(_count_rows_by_key(df, key))
    total_rows = key_counts.agg(F.sum("row_count")).collect()[0][0] or 0
    hash_col = xxhash64("key")
    is_hot_key = col("row_count") > HOT_KEY_FRACTION * total_rows
    # Bucket ids start at 0, so hot keys get negative load ids to avoid colliding with them.
    hot_key_id = when(hash_col < 0, hash_col).otherwise(bitwise_not(hash_col))
    key_counts = key_counts.withColumn(
        "load",
        when(is_hot_key, hot_key_id).otherwise(pmod(hash_col, lit(NUM_HASH_BUCKETS))),
    )
    shard_by_load, shard_sizes = _assign_loads_to_shards(
        dict(key_counts.groupBy("load").sum("row_count").collect()), shard_count
    )
    assignments = [
        (load_id, shard, shard_sizes[shard]) for load_id, shard in shard_by_load.items()
    ]
    assignments_df = create_local_df(
        df.sparkSession, assignments, "load bigint, shard int, shard_rows bigint"
    )
    return key_counts.join(broadcast(assignments_df), "load").drop("load")


def _assign_loads_to_shards(
    load_sizes: dict[int, int], shard_count: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Greedily assign each load, largest first, to the least-loaded shard.

    Returns the shard of each load and the size of each shard.
    """
    shard_heap = [(0, shard) for shard in range(shard_count)]
    shard_by_load = {}
    for load_id in sorted(
        load_sizes, key=lambda load_id: (-load_sizes[load_id], load_id)
    ):
        shard_size, smallest_shard = shard_heap[0]
        shard_by_load[load_id] = smallest_shard
        heapq.heapreplace(
            shard_heap, (shard_size + load_sizes[load_id], smallest_shard)
        )
    return shard_by_load, {shard: shard_size for shard_size, shard in shard_heap}


def _count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(column_as_text(df, key).alias("key")).agg(
        count("*").alias("row_count")
    )
