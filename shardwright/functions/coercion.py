"""Type coercion from any Spark type to one of the mapping types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, unix_micros, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    IntegralType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shardwright.functions.numbers import (
    finite_or_null,
    is_number,
    parse_float,
    whole_number,
)
from shardwright.functions.times import parse_epoch_millis

# For each mapping type, the Spark types that can always be coerced to it.
SAFE_SOURCE_TYPES = {
    "string": (DataType,),
    "integer": (ByteType, ShortType, IntegerType),
    "long": (IntegralType,),
    "float": (IntegralType,),
    "double": (IntegralType,),
    "boolean": (DataType,),
    "date": (DateType, TimestampType, TimestampNTZType, IntegralType),
}
MAPPING_TYPES = tuple(SAFE_SOURCE_TYPES)

# Strings that coerce to false. All other strings coerce to true.
FALSE_STRINGS = ("false", "off", "no", "0", "")


def as_text(value: Column, spark_type: DataType) -> Column:
    """Cast a value to string. Timestamps are formatted in UTC regardless of the session time zone."""
    if isinstance(spark_type, TimestampType):
        since_epoch = unix_micros(value) * expr("INTERVAL '0.000001' SECOND")
        value = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return value if isinstance(spark_type, StringType) else value.cast("string")


def is_safe_coercion(spark_type: DataType, mapped_type: str) -> bool:
    """Return whether `coerce` always succeeds for these types, so validation can be skipped."""
    return isinstance(spark_type, SAFE_SOURCE_TYPES[mapped_type])


def coerce(value: Column, spark_type: DataType, mapped_type: str) -> Column:
    """Coerce `value` to its mapped type, returning null on failure. Integer types truncate fractions."""
    is_numeric = isinstance(spark_type, NumericType)
    if mapped_type == "string":
        return as_text(value, spark_type)
    if mapped_type == "boolean":
        return (
            value != 0
            if is_numeric
            else ~as_text(value, spark_type).isin(*FALSE_STRINGS)
        )
    if mapped_type == "date":
        return _as_date(value, spark_type)
    if mapped_type in ("integer", "long"):
        return (
            value if is_numeric else whole_number(as_text(value, spark_type))
        ).try_cast(mapped_type)
    if is_numeric:
        return finite_or_null(value.cast(mapped_type))
    return parse_float(as_text(value, spark_type), mapped_type)


def coercion_failure_reason(
    value: Column, spark_type: DataType, mapped_type: str
) -> Column:
    """Return the reason code for a non-null value that `coerce` converted to null."""
    if mapped_type == "date":
        return lit("not_a_date")
    return when(is_number(as_text(value, spark_type)), "out_of_range").otherwise(
        "not_a_number"
    )


def _as_date(value: Column, spark_type: DataType) -> Column:
    """Keep dates and timestamps. Convert integers and strings to epoch millis, which may exceed the timestamp range."""
    if isinstance(spark_type, (DateType, TimestampType)):
        return value
    if isinstance(spark_type, TimestampNTZType):
        return concat(value.cast("string"), lit("Z")).cast(TimestampType())
    if isinstance(spark_type, IntegralType):
        return value.cast("bigint")
    return parse_epoch_millis(as_text(value, spark_type))
