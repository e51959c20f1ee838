"""Mapping inference for documents whose field values are all strings."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    when,
)

from shardwright.functions.numbers import parse_float
from shardwright.functions.times import ISO_DATE_PATTERN
from shardwright.sources.files import Folder

INTEGER_PATTERN = r"^[+-]?[0-9]++\z"


def infer_field_types(documents: DataFrame, entries_col: str) -> DataFrame:
    """Infer the narrowest `mapped_type` that fits each field's values, with document, null and distinct counts.

    `entries_col` names an array of (field, content) structs. The type is null for an all-null field.
    Each distinct value is checked once. Aggregating by value before aggregating by field avoids
    sending all rows of a common field to a single task.
    """
    value_counts = (
        documents.select(inline(entries_col))
        .filter("field IS NOT NULL")
        .groupBy("field", "content")
        .count()
    )
    content = col("content")
    candidate_types = [
        when(bool_and(content.isNull() | check), name)
        for name, check in _build_type_checks(content).items()
    ]
    field_stats = value_counts.groupBy("field").agg(
        when(count(content) > 0, coalesce(*candidate_types, lit("string"))).alias(
            "mapped_type"
        ),
        expr("sum(if(content IS NULL, count, 0)) AS null_values"),
        count(content).alias("distinct_values"),
    )
    doc_counts = (
        documents.select(
            explode(array_distinct(col(entries_col)["field"])).alias("field")
        )
        .groupBy("field")
        .agg(count("*").alias("documents"))
    )
    return field_stats.join(doc_counts, "field").select(
        "field", "mapped_type", "documents", "null_values", "distinct_values"
    )


def write_inferred_mapping(field_types: DataFrame, path: str) -> None:
    """Write inferred types as a JSON mapping of exact-value fields, in the format a build accepts."""
    fields = (
        field_types.filter("mapped_type IS NOT NULL")
        .select("field", "mapped_type")
        .collect()
    )
    properties = {
        field: {"type": mapped_type, "index": "not_analyzed"}
        for field, mapped_type in sorted(fields)
    }
    directory, filename = posixpath.split(path)
    Folder(field_types.sparkSession, directory or ".").create(
        filename, {"properties": properties}
    )


def read_inferred_mapping(spark: SparkSession, path: str) -> dict:
    """Read a mapping written by `write_inferred_mapping`, as a definition for `Mapping.parse`."""
    directory, filename = posixpath.split(path)
    return Folder(spark, directory or ".").read(filename)


def _build_type_checks(content: Column) -> dict[str, Column]:
    """Build predicates that check whether untrimmed text parses as each type, from narrowest to widest."""
    long_value = when(content.rlike(INTEGER_PATTERN), content).try_cast("bigint")
    return {
        "boolean": content.isin("true", "false"),
        "integer": coalesce(long_value.between(-(2**31), 2**31 - 1), lit(False)),
        "long": long_value.isNotNull(),
        "double": ~content.contains(" ") & parse_float(content, "double").isNotNull(),
        "date": when(content.rlike(ISO_DATE_PATTERN), content)
        .try_cast("date")
        .isNotNull(),
    }
