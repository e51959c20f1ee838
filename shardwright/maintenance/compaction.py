"""Small-file compaction for sharded tables."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from shardwright.errors import IncompleteSnapshot
from shardwright.names import SHARD
from shardwright.sources.literals import create_local_df
from shardwright.sources.parquet import write_table


def compact_shards(
    df: DataFrame, path: str, order_by: str, max_rows_per_file: int
) -> DataFrame:
    """Compact a sharded table into a new path, validate its row counts, and return the written table.

    Each file holds rows from one shard, sorted by `order_by`, which should be a high-cardinality
    column. Each shard gets one task per required file, so a hot shard gets more tasks rather than
    longer ones, and no shard exceeds twice its minimum file count. The source table is not modified.
    """
    row_counts = _count_rows_by_shard(df)
    task_counts = [
        math.ceil(row_count / max_rows_per_file) for row_count in row_counts.values()
    ]
    task_ranges = create_local_df(
        df.sparkSession,
        zip(row_counts, task_counts, accumulate(task_counts, initial=0)),
        f"{SHARD} int, _tasks int, _first_task int",
    )
    partition_id = col("_first_task") + pmod(F.hash(order_by), "_tasks")
    # The task ranges are small enough to broadcast: one row per shard.
    repartitioned = df.join(broadcast(task_ranges), SHARD).repartitionById(
        max(sum(task_counts), 1), partition_id
    )
    compacted = write_table(
        repartitioned.drop("_tasks", "_first_task"), path, [order_by], max_rows_per_file
    )
    if _count_rows_by_shard(compacted) != row_counts:
        raise IncompleteSnapshot(
            f"the shards in {path} do not have the rows of the original"
        )
    return compacted


def _count_rows_by_shard(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy(SHARD).count().collect())
