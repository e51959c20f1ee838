"""Approximate statistics. Each estimate takes one scan and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shardwright.functions.numbers import finite_or_null
from shardwright.functions.text import Analyzer, never_null, decode_null_safe_key
from shardwright.names import SHARD, column
from shardwright.operators.documents import column_as_text

# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL quantile sketch of this size has a rank error below 0.2%.
QUANTILE_SKETCH_SIZE = 2048

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
NUM_MERGE_GROUPS = 256


def find_hot_keys(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find each column's values, including null, that occur in roughly `share` of the rows or more.

    Every value that reaches `share` is returned, and none below half of it. The frequent-items
    sketch is sized so that the worst-case frequency error is less than an eighth of `share`.
    """
    max_items_tracked = math.ceil(32 / share)
    top_k = math.ceil(2 / share)
    values = _unpivot_columns(df, columns).withColumn("value", never_null(col("value")))
    sketches = values.groupBy("name", _merge_group()).agg(
        count("*").alias("row_count"),
        expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
    )
    return (
        sketches.groupBy("name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "name", "row_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= 0.75 * share * col("row_count"))
        .select("name", decode_null_safe_key(col("item")), "count")
        .toDF("key_column", "key_value", "estimated_rows")
    )


def estimate_field_cardinality(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Compute each column's row, null and approximate distinct counts, per `period` and overall ('all')."""
    values = _unpivot_columns(df, columns, period.alias("period"))
    sketches = values.groupBy("name", "period", _merge_group()).agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        _distinct_sketch(col("value")),
    )
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy(col("name").alias("column_name"), "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            _distinct_estimate().alias("estimated_distinct"),
        )
    )


def estimate_quantile_splits(
    df: DataFrame, columns: Sequence[str], parts: int
) -> DataFrame:
    """Estimate the quantiles that split each numeric column's finite values into `parts` similar-sized buckets.

    Each boundary is a value present in the data. A column with no finite values produces no rows.
    """
    numeric_cols = [
        finite_or_null(column(name).cast("double")).alias(name) for name in columns
    ]
    quantiles = ", ".join(f"{i / parts}D" for i in range(1, parts))
    sketches = (
        df.select(*numeric_cols)
        .unpivot([], None, "field", "value")
        .filter("value IS NOT NULL")
        .groupBy("field", _merge_group())
        .agg(expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch"))
    )
    return (
        sketches.groupBy("field")
        .agg(expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"))
        .selectExpr(
            "field",
            "kll_sketch_get_n_double(sketch) AS value_count",
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({quantiles}))) AS (place, boundary)",
        )
        .selectExpr("field", "place + 1 AS split_no", "value_count", "boundary")
    )


def estimate_index_size(
    sharded_df: DataFrame, text: Column, analyzer: Analyzer
) -> DataFrame:
    """Estimate the size of an index on `text`, per shard and overall (reported as shard -1).

    Document, token and posting counts are exact, computed per row. Only the vocabulary size is approximate.
    """
    terms = (
        sharded_df.select(SHARD, analyzer.tokens(text).alias("tokens"))
        .selectExpr(SHARD, "size(tokens) AS length", "array_distinct(tokens) AS terms")
        .selectExpr(SHARD, "length", "posexplode_outer(terms) AS (place, term)")
    )
    is_first_doc_row = "coalesce(place, 0) = 0"
    sketches = terms.groupBy(SHARD, _merge_group()).agg(
        expr(f"count_if({is_first_doc_row}) AS documents"),
        expr(f"sum(if({is_first_doc_row}, length, 0)) AS tokens"),
        count("term").alias("postings"),
        _distinct_sketch(col("term")),
    )
    return (
        sketches.withColumn(SHARD, explode(array(SHARD, lit(-1))))
        .groupBy(SHARD)
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("tokens").alias("tokens"),
            _distinct_estimate().alias("estimated_terms"),
            F.sum("postings").alias("estimated_postings"),
        )
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot `columns` into (`name`, `value`) rows, with values converted to strings."""
    cells = [
        struct(lit(name).alias("name"), column_as_text(df, name).alias("value"))
        for name in columns
    ]
    cells_df = df.select(*passthrough_cols, array(*cells).alias("_cells"))
    return cells_df.select("*", inline_outer("_cells")).drop("_cells")


def _merge_group() -> Column:
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("_merge_group")


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), HLL_PRECISION
    ).alias("sketch")


def _distinct_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
