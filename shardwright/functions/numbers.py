"""Numeric string parsing that is stricter than Spark's casts, which accept '15d' and 'NaN'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    substring_index,
    when,
)

# Capture groups: sign, integer part, fractional part, exponent. Leading and trailing spaces are ignored.
NUMBER_PATTERN = (
    r"^ *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)

# Fast path for the common case: no exponent, and too few digits to overflow a bigint.
SHORT_DECIMAL_PATTERN = r"^[+-]?[0-9]{1,18}(?:\.[0-9]*+)?\z"

# A number with this many integer digits always overflows a bigint.
OVERFLOWING_DIGITS = 20


def is_number(text: Column) -> Column:
    """Return whether `text` is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(NUMBER_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse `text` as a bigint, truncating toward zero. Return null if it is non-numeric or overflows.

    The decimal point is shifted in the string itself. Casting through a double would round
    '0.99999999999999999999' up to 1 and lose precision beyond 2^53.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    integer_length = length(digits) - length(fraction) + shift
    width = least(greatest(integer_length, lit(0)), lit(OVERFLOWING_DIGITS)).cast("int")
    return (
        when(text.rlike(SHORT_DECIMAL_PATTERN), substring_index(text, ".", 1))
        .when(is_number(text), concat(sign, lit("0"), rpad(digits, width, "0")))
        .try_cast("bigint")
    )


def finite_or_null(number: Column) -> Column:
    """Replace infinity and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def parse_float(text: Column, precision: str) -> Column:
    """Parse `text` as the nearest 'float' or 'double'. Return null if it is non-numeric or overflows."""
    return when(is_number(text), finite_or_null(text.try_cast(precision)))
