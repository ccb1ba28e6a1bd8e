"""UTC date and time helpers that use epoch arithmetic and ignore the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal. ``value`` must be timezone-aware to be machine-independent."""
    if value.tzinfo is None:
        raise ValueError(f"{value} needs a time zone")
    return F.lit(value)


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the time bucket index since the epoch, for buckets of length ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``."""
    return micros_between(start, end) <= seconds * MICROS_PER_SECOND


def utc_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_day(timestamp).cast("string"),
        F.pmod(period_number(timestamp, HOUR), 24),
        F.pmod(period_number(timestamp, MINUTE), 60),
        F.pmod(F.unix_seconds(timestamp), 60),
    )
