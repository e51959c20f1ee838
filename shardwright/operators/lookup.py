"""Join a large, possibly skewed table to a lookup table that is usually small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length, to_json
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from shardwright.names import column
from shardwright.operators.skew import salted_join
from shardwright.runtime import materialize

BROADCAST_BYTES_SETTING = "spark.shardwright.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_VALUE = 16


class Lookup:
    """A lookup table that is materialized and sized once for use in one or more joins.

    The table is broadcast if it fits within `spark.shardwright.broadcastBytes`. Otherwise joins
    shuffle, and hot keys on the large side can be salted in proportion to their row counts.
    """

    def __init__(self, df: DataFrame):
        self.table = materialize(df)
        row_bytes = sum(
            (_estimate_value_bytes(field) for field in df.schema), lit(0).cast("bigint")
        )
        self.row_count, total_bytes = self.table.agg(
            count("*"), F.sum(row_bytes)
        ).collect()[0]
        broadcast_threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)
        )
        self.is_small = (total_bytes or 0) <= int(broadcast_threshold)

    def join(
        self,
        large_df: DataFrame,
        on: Sequence[str],
        salt_by: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join `large_df` to the lookup table. Supports inner and left (outer, semi, anti) joins.

        If the join keys may be skewed, `salt_by` must name a column of `large_df` that varies within a key.
        """
        if self.is_small:
            return large_df.join(broadcast(self.table), list(on), how)
        if salt_by is None:
            return large_df.join(self.table, list(on), how)
        return salted_join(large_df, self.table, on, salt_by, how)

    def distinct_values(self, key: Column | str) -> list:
        """Collect the distinct non-null values of a low-cardinality key, such as the shard, for a scan filter."""
        return [
            value for (value,) in self.table.select(key).dropna().distinct().collect()
        ]


def _estimate_value_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of one value, erring on the high side."""
    value = column(field.name)
    if not isinstance(field.dataType, AtomicType):
        return BYTES_PER_VALUE * (1 + coalesce(octet_length(to_json(value)), lit(0)))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return BYTES_PER_VALUE + coalesce(octet_length(value), lit(0))
    return lit(BYTES_PER_VALUE)
