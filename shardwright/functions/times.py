"""Local time parsing and UTC calendar periods. All functions are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    nullif,
    regexp_extract,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import TimestampType

# Time zone and format (yyyy-M-d H:m:s) of local times in the source feeds.
DEFAULT_ZONE = "Europe/Bratislava"
LOCAL_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)

# ISO 8601: a full date; a date with year, month or day precision; and a timestamp with optional
# seconds and an optional offset of up to 18 hours.
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
ISO_DATE_PATTERN = _DATE_PATTERN + r"\z"
ISO_PARTIAL_DATE_PATTERN = r"^[0-9]{4}(?:-[0-9]{2}){0,2}\z"
ISO_TIMESTAMP_PATTERN = rf"({_DATE_PATTERN}{_TIME_PATTERN})(:[0-5][0-9](?:\.[0-9]{{1,9}})?)?({_OFFSET_PATTERN})?\z"
EPOCH_MILLIS_PATTERN = r"^-?[0-9]{1,18}\z"

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 1000 * MILLIS_PER_DAY


def is_malformed(text: Column) -> Column:
    """Return whether `text` is non-null and not in the local time format. February 30 is well-formed."""
    return text.isNotNull() & ~text.rlike(LOCAL_TIME_PATTERN)


def wall_clock(text: Column) -> Column:
    """Parse a local time string as if it were UTC. Return null if it is malformed or not a valid date and time."""
    return when(text.rlike(LOCAL_TIME_PATTERN), concat(text, lit("Z"))).try_cast(
        TimestampType()
    )


def in_dst_gap(local_time: Column, zone: str) -> Column:
    """Return whether `local_time` falls in a DST gap and so does not exist in `zone`."""
    return from_utc_timestamp(to_utc_timestamp(local_time, zone), zone) != local_time


def in_dst_overlap(local_time: Column, zone: str) -> Column:
    """Return whether `local_time` is ambiguous in `zone`, occurring again under the next day's UTC offset."""
    first_utc = to_utc_timestamp(local_time, zone)
    next_day_micros = unix_micros(first_utc) + MICROS_PER_DAY
    offset = (
        unix_micros(from_utc_timestamp(timestamp_micros(next_day_micros), zone))
        - next_day_micros
    )
    second_utc = timestamp_micros(unix_micros(local_time) - offset)
    return (second_utc > first_utc) & (
        from_utc_timestamp(second_utc, zone) == local_time
    )


def to_instant(local_time: Column, zone: str) -> Column:
    """Convert a local time in `zone` to UTC, using its first occurrence. Times in a DST gap are treated as UTC."""
    return when(in_dst_gap(local_time, zone), local_time).otherwise(
        to_utc_timestamp(local_time, zone)
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse an ISO 8601 or integer string as epoch milliseconds. Return null for any other input.

    Four digits are read as a year. Missing components default to their earliest value, and the offset to UTC.
    """
    prefix, seconds, offset = (
        nullif(regexp_extract(text, ISO_TIMESTAMP_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    normalized = concat(
        prefix, coalesce(seconds, lit(":00")), coalesce(offset, lit("Z"))
    )
    return (
        when(
            text.rlike(ISO_PARTIAL_DATE_PATTERN),
            unix_date(text.try_cast("date")).cast("bigint") * MILLIS_PER_DAY,
        )
        .when(text.rlike(EPOCH_MILLIS_PATTERN), text.try_cast("bigint"))
        .otherwise(unix_millis(normalized.try_cast(TimestampType())))
    )


def epoch_millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / MILLIS_PER_DAY).cast("int"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_millis_to_date(unix_millis(instant))


def utc_month(instant: Column) -> Column:
    """Return the UTC month of a timestamp as 'yyyy-MM'."""
    return format_month(utc_day(instant))


def format_month(date: Column) -> Column:
    """Format a date as 'yyyy-MM'."""
    return date_format(date, "yyyy-MM")
