"""Typing documents, and setting aside those that cannot be indexed.

The checks add to the column `_errors`: a list of (field, raw_value, reason). Where nothing can
fail, the column is not made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnull,
    lit,
    map_entries,
    map_filter,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from shardwright.functions import times
from shardwright.functions.coercion import (
    is_safe_coercion,
    as_text,
    coerce,
    coercion_failure_reason,
)
from shardwright.names import (
    BODY,
    ERRORS,
    ROWS,
    VERSION,
    column,
    document_key,
    field_name,
    existing_columns,
)
from shardwright.operators.documents import column_as_text
from shardwright.operators.fields import get_leaf_fields, map_leaves
from shardwright.plans.mapping import Mapping

ERRORS_SCHEMA = "array<struct<field: string, raw_value: string, reason: string>>"


def parse_local_time(
    rows: DataFrame,
    source: str,
    target: str,
    zone: str = times.DEFAULT_ZONE,
    fail_on: Sequence[str] = (),
) -> DataFrame:
    """Read wall-clock text into the instant `target`, and add an `outcome` that says how.

    The outcomes 'missing', 'malformed' and 'impossible' (February 30) have no instant. A 'gap',
    skipped by a clock change, is read as UTC. An 'overlap', shown twice, is the earlier instant.
    All else is 'ok'. Outcomes listed in `fail_on` fail the job instead.
    """
    text = column_as_text(rows, source)
    wall = col("_wall")
    outcome = (
        when(text.isNull(), "missing")
        .when(wall.isNull() & times.is_malformed(text), "malformed")
        .when(wall.isNull(), "impossible")
        .when(times.in_dst_gap(wall, zone), "gap")
        .when(times.in_dst_overlap(wall, zone), "overlap")
        .otherwise("ok")
    )
    results = {target: times.to_instant(wall, zone), "outcome": outcome}
    if fail_on:
        failure = raise_error(concat_ws(" ", outcome, lit(f"time in {source}:"), text))
        refuse = when(outcome.isin(*fail_on), failure)
        results = {name: refuse.otherwise(result) for name, result in results.items()}
    return (
        rows.withColumn("_wall", times.wall_clock(text))
        .withColumns(results)
        .drop("_wall")
    )


def convert_local_times(
    documents: DataFrame,
    fields: Sequence[str],
    zone: str = times.DEFAULT_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Replace wall-clock fields by their instants, by the rules of `parse_local_time`.

    A malformed time marks its document as rejected or, if `strict`, fails the job.
    """
    for name in fields:
        text = column_as_text(documents, name)
        wall = col("_wall")
        malformed = wall.isNull() & times.is_malformed(text)
        instant = times.to_instant(wall, zone)
        documents = documents.withColumn("_wall", times.wall_clock(text))
        if strict:
            failure = raise_error(concat(lit(f"malformed time in {name}: "), text))
            instant = when(malformed, failure).otherwise(instant)
        else:
            error = _error_when(
                malformed, field_name(name), text, lit("malformed_time")
            )
            documents = _with_errors(documents, [error])
        documents = documents.withColumn(name, instant).drop("_wall")
    return documents


def apply_mapping(documents: DataFrame, mapping: Mapping) -> DataFrame:
    """Give each mapped field its type, at any depth and in every element. Other fields stay as they are.

    An unfit value becomes null and marks its document as rejected, unless the field is mapped
    with `ignore_malformed`. Null fits every type. Fields within the map `_body` are only checked.
    """

    def typed_value(value: Column, kind: DataType, name: str) -> Column:
        return (
            coerce(value, kind, mapping.field(name).type)
            if name in mapping.fields
            else value
        )

    mapped = [
        leaf for leaf in get_leaf_fields(documents) if leaf.name in mapping.fields
    ]
    errors = []
    holders = {
        name: f"_typed_{place}"
        for place, name in enumerate(leaf.column for leaf in mapped)
    }
    for leaf in mapped:
        field = mapping.field(leaf.name)
        if field.ignore_malformed or is_safe_coercion(leaf.kind, field.type):
            continue
        if leaf.path or leaf.is_list:
            errors.append(
                _type_mismatch_errors(
                    _to_key_value_entries(leaf.name, leaf.values), leaf.kind, field.type
                )
            )
        else:
            unfit = leaf.value.isNotNull() & isnull(holders[leaf.column])
            errors.append(
                _error_when(
                    unfit,
                    leaf.name,
                    leaf.text,
                    coercion_failure_reason(leaf.value, leaf.kind, field.type),
                )
            )
    if BODY in documents.columns:
        checked = mapping.names_by_type(
            lambda field: not (
                field.needs_column
                or field.ignore_malformed
                or is_safe_coercion(StringType(), field.type)
            )
        )
        errors += [
            _type_mismatch_errors(_body_entries(names), StringType(), kind)
            for kind, names in checked.items()
        ]

    converted = {
        holder: map_leaves(
            column(name), documents.schema[name].dataType, field_name(name), typed_value
        )
        for name, holder in holders.items()
    }
    documents = _with_errors(documents.withColumns(converted), errors)
    return documents.withColumns(
        {name: col(holder) for name, holder in holders.items()}
    ).drop(*converted)


def is_accepted(documents: DataFrame) -> Column:
    """Whether a document passed every check."""
    return size(ERRORS) == 0 if ERRORS in documents.columns else lit(True)


def reject_invalid(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked documents into the accepted ones and one reject row per failing field."""
    if ERRORS not in documents.columns:
        documents = documents.withColumn(ERRORS, array().cast(ERRORS_SCHEMA))
    accepted = is_accepted(documents)
    rejects = documents.filter(~accepted).select(
        *document_key(documents),
        *existing_columns(documents, VERSION, ROWS),
        inline(ERRORS),
    )
    return documents.filter(accepted).drop(ERRORS), rejects


def _error_when(
    failed: Column, field: str, raw_value: Column, reason: Column
) -> Column:
    parts = (
        lit(field).alias("field"),
        raw_value.alias("raw_value"),
        reason.alias("reason"),
    )
    return when(failed, array(struct(*parts))).otherwise(array())


def _to_key_value_entries(key: str, values: Column) -> Column:
    return transform(
        values, lambda value: struct(lit(key).alias("key"), value.alias("value"))
    )


def _body_entries(names: list[str]) -> Column:
    return map_entries(
        map_filter(BODY, lambda name, value: name.isin(names) & value.isNotNull())
    )


def _type_mismatch_errors(entries: Column, kind: DataType, mapped_type: str) -> Column:
    """The errors among (key, value) entries whose values are not null."""

    def error(entry: Column) -> Column:
        return struct(
            entry["key"],
            as_text(entry["value"], kind),
            coercion_failure_reason(entry["value"], kind, mapped_type),
        )

    unfit = F.filter(
        entries, lambda entry: coerce(entry["value"], kind, mapped_type).isNull()
    )
    return coalesce(transform(unfit, error).cast(ERRORS_SCHEMA), array())


def _with_errors(documents: DataFrame, errors: list[Column]) -> DataFrame:
    if not errors:
        return documents
    return documents.withColumn(
        ERRORS, concat(*existing_columns(documents, ERRORS), *errors)
    )
