"""Tiling for pairwise comparisons within groups that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

TILE_COLUMNS = ["low_block", "high_block"]


def into_tiles(
    df: DataFrame,
    block: Column,
    partners: Column,
    skipped: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with blocks 0 to `partners` - 1.

    `skipped` is an optional (start, count) range of partner blocks to exclude.
    Each tile holds the rows of two blocks, so its size is bounded regardless of the group size.
    """
    zero = lit(0).cast("bigint")
    partner_index = col("turn")
    first_skipped, n_skipped = skipped or (zero, zero)
    partner_block = when(partner_index < first_skipped, partner_index).otherwise(
        partner_index + n_skipped
    )
    return (
        df.withColumn("block", block)
        .withColumn(
            "turn",
            explode(
                when(partners > n_skipped, sequence(zero, partners - n_skipped - 1))
            ),
        )
        .withColumns(
            {
                "low_block": least("block", partner_block),
                "high_block": greatest("block", partner_block),
            }
        )
        .drop("turn")
    )
