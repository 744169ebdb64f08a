"""Timestamp expressions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    make_interval,
    pmod,
    replace,
    struct,
    timestamp_millis,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_millis,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 60 * 60
DAY = 24 * HOUR

# Accepted payload timestamp formats: a date, optionally followed by a time with an optional UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. The zone defaults to UTC and the time to midnight; invalid input becomes null."""
    with_timezone = (
        when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2030-01-02T03:04:05.670000+00:00``, omitting fractional seconds when zero."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    text = to_csv(
        struct(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"},
    )
    return replace(text, lit(".000000+"), lit("+"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(time_bucket(timestamp, HOUR), lit(24))


def truncate_to_millis(timestamp: Column | str) -> Column:
    return timestamp_millis(unix_millis(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds to ``timestamp`` in a form that stream-stream joins can use for state eviction."""
    if abs(seconds) < DAY:
        return timestamp + expr(f"INTERVAL {seconds} SECONDS")
    # An interval literal would add calendar days in the session time zone, where DST days last 23 or 25 hours.
    return timestamp + make_interval(secs=lit(seconds))
