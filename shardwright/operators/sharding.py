"""Assign rows to shards.

A shard is a column value, not a Spark partition. Assigning it moves no data, and a large shard
is processed by as many tasks as its size requires.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shardwright.functions.hashing import shard_for_key
from shardwright.functions.text import never_null
from shardwright.names import (
    ID,
    ORIGIN,
    ROWS,
    SHARD,
    VERSION,
    column,
    document_key,
    shard_key_columns,
    existing_columns,
)
from shardwright.operators.documents import column_as_text, upsert_by_id
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import top_k
from shardwright.runtime import get_shuffle_partitions
from shardwright.sources.literals import create_local_df

# Below this many documents per task, startup overhead outweighs the gain in parallelism.
MIN_TASK_ROWS = 2000

SORT_BYTES_SETTING = "spark.shardwright.sortBytes"
SORT_BYTES = 256 * 1024 * 1024
# Sort partitions smaller than this would only produce tiny files.
MIN_SORT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class LoadDistribution:
    """Distribution of a metric across a table's shards and tasks.

    Attributes:
        shards: Total per shard, omitting shards whose total is zero.
        tasks: Number of tasks that read the table.
        largest_task: Largest total read by one task, or None if the table is not clustered by shard.
    """

    shards: Counter
    tasks: int
    largest_task: int | None


def shard_by_key(df: DataFrame, key: str, shard_count: int) -> DataFrame:
    """Assign shards by hashing `key`. Null keys go to shard 0.

    Filter before this step: Spark cannot push predicates down past the hash call.
    """
    return df.withColumn(SHARD, shard_for_key(column_as_text(df, key), shard_count))


def shard_round_robin(df: DataFrame, shard_count: int) -> DataFrame:
    """Assign rows from `scan_parquet` to shards round-robin, starting at a per-file offset.

    The shard depends only on the file path and row index, so it is deterministic across task retries.
    """
    origin = col(ORIGIN)
    position = F.hash(origin["file_path"]) + origin["row_index"]
    return df.withColumn(SHARD, pmod(position, lit(shard_count)).cast("int"))


def shard_by_routing(
    df: DataFrame, key: str, routing_df: DataFrame, shard_count: int, salt_by: str
) -> DataFrame:
    """Assign shards from a (`key`, `shard`) routing table, falling back to hashing for unmatched keys.

    The lookup is null-safe. `salt_by` names a column that varies among rows with the same key,
    such as the id.
    """
    key_text = column_as_text(df, key)
    routes = Lookup(
        routing_df.select(
            never_null(col("key")).alias("_route"), col("shard").alias("_routed")
        )
    )
    routed_df = routes.join(
        df.withColumn("_route", never_null(key_text)), ["_route"], salt_by, "left"
    )
    shard = coalesce("_routed", shard_for_key(key_text, shard_count))
    return routed_df.select(*map(column, df.columns), shard.alias(SHARD))


def cluster_by_shard(
    table: DataFrame, shard_count: int, split_by: str = ID
) -> DataFrame:
    """Repartition so that each task covers few shards and writes a small number of large files.

    Shards are salted by `split_by` to keep every core busy. Adaptive query execution splits
    partitions that are still too large, such as those of a hot key's shard, and coalesces small ones.
    """
    spark = table.sparkSession
    num_salts = math.ceil(2 * spark.sparkContext.defaultParallelism / shard_count)
    num_partitions = max(2 * num_salts * shard_count, get_shuffle_partitions(spark))
    return (
        table.withColumn("_salt", pmod(xxhash64(split_by), lit(num_salts)))
        .hint("rebalance", num_partitions, *shard_key_columns(table), "_salt")
        .drop("_salt")
    )


def upsert_by_shard(documents: DataFrame, shard_count: int | None) -> DataFrame:
    """Apply `upsert_by_id` and cluster the documents by shard in the same shuffle.

    An initial key-only pass measures shard sizes. Shards are then packed into equal-sized partitions,
    so a hot shard spans many tasks and each task covers few shards. Ids with too many versions for
    one task are deduplicated map-side first. `shard_count` is None when it can only be determined
    from the documents.
    """
    keys = shard_key_columns(documents)
    id_hash = xxhash64(*document_key(documents))
    sizes, hot_ids = _measure_skew(
        documents.select(*keys, id_hash.alias("identity")), shard_count
    )
    if ROWS not in documents.columns:
        documents = documents.withColumn(ROWS, lit(1).cast("bigint"))
    if hot_ids:
        is_hot = id_hash.isin(hot_ids)
        documents = documents.filter(~is_hot).unionByName(
            upsert_by_id(documents.filter(is_hot))
        )

    partitioned_df = _repartition_by_size(
        documents, sizes, _target_rows_per_task(documents, sizes.total()), id_hash
    )
    return upsert_by_id(partitioned_df, within=["_task"])


def compute_shard_totals(
    metrics_df: DataFrame, is_clustered: bool
) -> tuple[DataFrame, dict[str, LoadDistribution]]:
    """Sum all non-shard columns in one pass, returning per-shard totals and each column's `LoadDistribution`.

    Per-task totals are computed only if `is_clustered`, since rows not clustered by shard are reshuffled anyway.
    """
    keys = shard_key_columns(metrics_df)
    metric_cols = [name for name in metrics_df.columns if name not in keys]
    sums, task_sums = [F.sum(name).alias(name) for name in metric_cols], {}
    metrics_df = metrics_df.withColumn("_task", spark_partition_id())
    if is_clustered:
        task_sums = {
            f"task_{name}": F.sum(name).over(Window.partitionBy("_task"))
            for name in metric_cols
        }
        metrics_df = (
            metrics_df.groupBy(*keys, "_task").agg(*sums).withColumns(task_sums)
        )
    totals_df = metrics_df.groupBy(*keys).agg(
        *sums, *[F.max(name).alias(name) for name in ("_task", *task_sums)]
    )
    rows = totals_df.collect()

    def get_max(name: str) -> int:
        return max((row[name] or 0 for row in rows), default=0)

    def build_distribution(name: str) -> LoadDistribution:
        sizes = Counter({row[: len(keys)]: row[name] for row in rows if row[name]})
        return LoadDistribution(
            sizes,
            get_max("_task") + 1,
            get_max(f"task_{name}") if is_clustered else None,
        )

    shard_totals_df = create_local_df(
        metrics_df.sparkSession, rows, totals_df.schema
    ).select(*keys, *metric_cols)
    return shard_totals_df, {name: build_distribution(name) for name in metric_cols}


def repartition_for_sort(
    documents: DataFrame, sort_bytes: LoadDistribution
) -> DataFrame:
    """The documents, clustered by shard, in tasks that will each sort about `spark.shardwright.sortBytes` at most.

    `sort_bytes` is the size of the rows that the documents will turn into. Spark sizes tasks by the
    compressed bytes that they read, which can be a hundredth of that. If a task is too large, or the
    documents are not clustered yet, they are dealt out while they are still one row each. Otherwise
    nothing is shuffled.
    """
    spark = documents.sparkSession
    sizes = sort_bytes.shards
    is_clustered = sort_bytes.largest_task is not None
    limit = int(spark.conf.get(SORT_BYTES_SETTING, str(SORT_BYTES)))
    num_tasks = spark.sparkContext.defaultParallelism
    if not sizes or (is_clustered and sort_bytes.largest_task <= limit):
        return documents
    if not is_clustered:
        if sizes.total() <= limit:
            return cluster_by_shard(documents, len(sizes))
        # A session configured with small input splits also gets smaller sort partitions.
        num_tasks = max(num_tasks, 2 * sort_bytes.tasks)
    task_size = min(limit, math.ceil(sizes.total() / num_tasks))
    return _repartition_by_size(
        documents, sizes, task_size, xxhash64(*existing_columns(documents, ID, VERSION))
    ).drop("_task")


def join_by_shard(
    df: DataFrame, documents: DataFrame, sort_bytes: Counter
) -> DataFrame:
    """Join `df` to `documents` on all columns of `documents`, clustering by shard in the same shuffle.

    `sort_bytes` is the combined size of both sides per shard. Each task holds only its own documents in
    memory, and its input is capped by the average shuffle partition size and `spark.shardwright.sortBytes`.
    """
    spark = df.sparkSession
    target_size = max(
        math.ceil(sort_bytes.total() / get_shuffle_partitions(spark)), MIN_SORT_BYTES
    )
    # Use at least two partitions, since Spark may reshuffle a single partition for a join.
    task_size = min(
        target_size,
        int(spark.conf.get(SORT_BYTES_SETTING, str(SORT_BYTES))),
        sort_bytes.total() // 2 + 1,
    )
    df, documents = (
        _repartition_by_size(side, sort_bytes, task_size, xxhash64(ID))
        for side in (df, documents)
    )
    return df.join(documents.hint("shuffle_hash"), documents.columns).drop("_task")


def _repartition_by_size(
    documents: DataFrame, sizes: Counter, task_size: int, id_hash: Column
) -> DataFrame:
    """Pack shards consecutively into partitions of `task_size`, storing the partition id in `_task`.

    `id_hash` determines a document's offset within its shard.
    """
    spark = documents.sparkSession
    keys = shard_key_columns(documents)
    offsets = accumulate(sizes.values(), initial=0)
    layout = [
        (*shard, offset, size) for (shard, size), offset in zip(sizes.items(), offsets)
    ]
    schema = (
        StructType(list(documents.select(keys).schema))
        .add("_first", "long")
        .add("_size", "long")
    )
    task_id = floor((col("_first") + pmod(id_hash, "_size")) / task_size).cast("int")
    # The layout has only one row per shard, so it is safe to broadcast.
    df = documents.join(
        broadcast(create_local_df(spark, layout, schema)), keys, "left"
    ).withColumn("_task", task_id)
    return df.drop("_first", "_size").repartitionById(
        max(math.ceil(sizes.total() / task_size), 1), "_task"
    )


def _measure_skew(
    ids_df: DataFrame, shard_count: int | None
) -> tuple[Counter, list[int]]:
    """Return shuffle row counts per shard and the ids too large for one task (always fewer than the task count)."""
    keys = shard_key_columns(ids_df)
    num_tasks = get_shuffle_partitions(ids_df.sparkSession)
    counts = ids_df.groupingSets([keys, ids_df.columns], *ids_df.columns).count()
    if shard_count is None:
        # Rank each shard total in its own group so it is always kept. All ids share one group.
        rank_group = when(isnull("identity"), struct(*keys))
        candidates = counts.filter(
            f"identity IS NULL OR count > {MIN_TASK_ROWS}"
        ).withColumn("rivals", rank_group)
        top_counts = (
            top_k(candidates, ["rivals"], [desc("count")], num_tasks, "place")
            .select(counts.columns)
            .collect()
        )
    else:
        top_counts = (
            counts.orderBy(isnotnull("identity"), desc("count"), *keys)
            .limit(shard_count + num_tasks)
            .collect()
        )
    sizes = Counter(
        {
            tuple(shard): count
            for *shard, id_hash, count in top_counts
            if id_hash is None
        }
    )
    rows_per_task = _target_rows_per_task(ids_df, sizes.total())
    hot_ids = []
    for *shard, id_hash, count in top_counts:
        if id_hash is not None and count > rows_per_task:
            hot_ids.append(id_hash)
            sizes[tuple(shard)] -= count - 1
    return sizes, hot_ids


def _target_rows_per_task(table: DataFrame, total_rows: int) -> int:
    return max(
        math.ceil(total_rows / get_shuffle_partitions(table.sparkSession)),
        MIN_TASK_ROWS,
    )
