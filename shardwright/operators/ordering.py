"""Ranks, totals and running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from shardwright.runtime import materialize

Aggregate = Callable[[Column | str], Column]

# Maximum number of salt buckets per group.
GROUP_SALTS = 1024


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_group_totals(
    df: DataFrame,
    group_by: Sequence[str],
    salt_by: str,
    agg_func: Aggregate,
    **values: Column | str,
) -> DataFrame:
    """Add a column for each entry in `values`, aggregated with `agg_func` over the row's entire group.

    Each task computes a partial aggregate first. The group totals are then joined back to the rows,
    salted by `salt_by` to avoid skew. The `group_by` columns must not contain nulls.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(GROUP_SALTS)))
    totals_df = salted_df.groupBy(*group_by).agg(
        collect_set("_salt").alias("_salt"),
        *[agg_func(value).alias(name) for name, value in values.items()],
    )
    return salted_df.join(
        totals_df.withColumn("_salt", explode("_salt")), [*group_by, "_salt"]
    ).drop("_salt")


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: dict[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `sums`.

    Summing a constant 1 gives row numbers. `order_by` must have no ties, and `group_by` no nulls.
    """

    def add_offset(offset: Column, local_sum: Column) -> Column:
        return coalesce(offset, lit(0)) + local_sum

    return _with_running_aggregate(
        df, group_by, order_by, sums, F.sum, add_offset, Window.currentRow
    )


def with_previous_value(
    df: DataFrame, group_by: Sequence[str], value_col: str, target_col: str
) -> DataFrame:
    """Add `target_col` with the group's previous `value_col` in ascending order, or null for the first row."""
    return _with_running_aggregate(
        df, group_by, [value_col], {target_col: col(value_col)}, F.max, greatest, -1
    )


def _with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: dict[str, Column],
    agg_func: Aggregate,
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    """Compute a running aggregate without a window over an entire group.

    The input is range-partitioned evenly and the window runs within each partition. The result is
    combined with the group's aggregate from preceding partitions. Only a partition's first group can
    start in an earlier one, so the broadcast carry-over table has at most one row per partition.
    """
    # Range boundaries are resampled on every evaluation, so materialize the partitions before reuse.
    partitioned_df = materialize(
        df.withColumns(values)
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    keys = ["_slice", *group_by]
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned_df.groupBy(*keys)
        .agg(*[agg_func(name).alias(name) for name in values])
        .select(
            *keys,
            count("*").over(preceding_window).alias("_earlier_slices"),
            struct(
                *[agg_func(name).over(preceding_window).alias(name) for name in values]
            ).alias("_carry"),
        )
        .filter("_earlier_slices > 0")
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    totals = {
        name: combine(col("_carry")[name], agg_func(name).over(local_window))
        for name in values
    }
    joined_df = partitioned_df.join(broadcast(carry_df), keys, "left")
    return joined_df.withColumns(totals).drop("_slice", "_earlier_slices", "_carry")
