"""Filters and facets over the exact-value table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from shardwright.functions.text import never_null
from shardwright.index.snapshot import Snapshot
from shardwright.names import ID, SHARD
from shardwright.operators.ordering import Aggregate

# Rows are pre-aggregated into aligned spans of 1, 16, 256, ... amounts. For a given shift, span n
# covers the amounts where amount >> shift == n. Rows with a null amount get a dedicated span.
SPAN_BITS = 4
SHIFTS = list(range(0, 64, SPAN_BITS))
NO_AMOUNT_SHIFT = -1
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def find_by_value(
    snapshot: Snapshot, field: str, value: str | int | float
) -> DataFrame:
    """Return the `_id` and `_shard` of documents whose exact-value `field` equals `value`."""
    value_col = {str: "v_string", float: "v_double"}.get(type(value), "v_long")
    typed_value = int(value) if value_col == "v_long" else value
    values = snapshot.table("values")
    return values.filter(
        (col("field") == field) & (col(value_col) == typed_value)
    ).select(ID, SHARD)


def attach_doc_values(
    documents: DataFrame, snapshot: Snapshot, value_cols: dict[str, str]
) -> DataFrame:
    """Add exact-value fields as columns to `documents`, joining on `_id` and `_shard`.

    `value_cols` maps each field to the value column that stores it. The values are read in one scan.
    """
    pivot_cols = [
        F.max(when(col("field") == field, col(name))).alias(field)
        for field, name in value_cols.items()
    ]
    values = snapshot.table("values").filter(col("field").isin(list(value_cols)))
    return documents.join(
        values.groupBy(ID, SHARD).agg(*pivot_cols), [ID, SHARD], "left"
    )


def aggregate_by_range_filter(
    df: DataFrame, filters: DataFrame, key: str, **agg_funcs: Aggregate
) -> DataFrame:
    """Aggregate the columns in `agg_funcs` over the matching rows per filter `key`, omitting unmatched filters.

    `df` has a `label` and a bigint `amount`. Each filter has a `label` to match and the inclusive
    bounds `low` and `high`. A null in a filter disables that condition; a null in a row fails any
    active condition. The functions must support re-aggregating their own results, like `sum` or `max`.

    Any range decomposes into at most a few hundred aligned spans. Rows are pre-aggregated by span and
    rolled up per filter, which avoids joining filters to individual rows.
    """
    span_keys = ["_scope", "_shift", "_span"]
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    label_scope = never_null(col("label"))
    wildcard_scope = never_null(lit(None))
    filter_spans = _decompose_ranges(filters.withColumn("_scope", label_scope)).select(
        key, *span_keys
    )
    row_spans = (
        df.withColumn(
            "_scope", explode(array_distinct(array(wildcard_scope, label_scope)))
        )
        .withColumn(
            "_shift",
            explode(
                when(isnull("amount"), lit([NO_AMOUNT_SHIFT])).otherwise(lit(SHIFTS))
            ),
        )
        .withColumn("_span", expr("coalesce(shiftright(amount, _shift), 0)"))
    )
    return (
        filter_spans.join(row_spans.groupBy(span_keys).agg(*agg_exprs), span_keys)
        .groupBy(key)
        .agg(*agg_exprs)
    )


def facet_counts(
    hits: DataFrame, facets: dict[str, Column], *measures: Column
) -> DataFrame:
    """Count each search's `hits` by `facet` and `bucket`, for all facets in one pass."""
    buckets = [
        struct(lit(name).alias("facet"), bucket.alias("bucket"))
        for name, bucket in facets.items()
    ]
    return (
        hits.select("*", inline(array(*buckets)))
        .groupBy("search_id", "facet", "bucket")
        .agg(count("*").alias("hits"), *measures)
    )


def _decompose_ranges(filters: DataFrame) -> DataFrame:
    """Decompose each filter's range into the largest aligned spans that it fully contains."""

    def build_in_range_sql(span: str, shift: str) -> str:
        span_start = f"shiftleft({span}, {shift})"
        return f"({span_start} >= low AND ({span_start} | ~shiftleft(-1L, {shift})) <= high)"

    mask = (1 << SPAN_BITS) - 1
    boundary_spans = "shiftright(low, _shift)", "shiftright(high, _shift)"
    candidate_spans = [
        f"sequence({boundary} & ~{mask}, {boundary} | {mask})"
        for boundary in boundary_spans
    ]
    parent_in_range = build_in_range_sql(
        f"shiftright(_span, {SPAN_BITS})", f"_shift + {SPAN_BITS}"
    )
    amount_spans = (
        filters.withColumns(
            {
                "low": coalesce("low", lit(LOWEST)),
                "high": coalesce("high", lit(HIGHEST)),
            }
        )
        .withColumn("_shift", explode(lit(SHIFTS)))
        .withColumn("_span", explode(array_union(*map(expr, candidate_spans))))
        .filter("_span BETWEEN shiftright(low, _shift) AND shiftright(high, _shift)")
        .filter(
            f"{build_in_range_sql('_span', '_shift')} AND (_shift = {SHIFTS[-1]} OR NOT {parent_in_range})"
        )
    )
    unbounded = filters.filter("low IS NULL AND high IS NULL")
    return amount_spans.unionByName(
        unbounded.withColumns({"_shift": lit(NO_AMOUNT_SHIFT), "_span": lit(0)})
    )
