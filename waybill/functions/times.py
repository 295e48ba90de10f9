"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) values.

Spark's ``timestampdiff``, ``date_trunc`` and ``date_format`` convert these values through the session
time zone, which shifts any that fall in a DST gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time_sql(text: str) -> str:
    """Return the SQL for :func:`parse_time`, for use in a larger expression."""
    return (
        f"if({text} RLIKE r'{_TIME_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def parse_time(text: str) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format, returning null if it is invalid."""
    return F.expr(parse_time_sql(text))


def time_literal(value: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def exact_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from start to end as a decimal, so incrementally updated totals stay exact."""
    return F.expr(f"CAST({end} - {start} AS decimal(20,6))")


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from start to end, negative if end precedes start."""
    return exact_seconds_between(start, end).cast("double")


def elapsed_hours(start: str, end: str) -> Column:
    """Return the fractional hours from start to end."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def elapsed_days(start: str, end: str) -> Column:
    """Return the fractional 24-hour days from start to end."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def calendar_days(start: str, end: str) -> Column:
    """Return the calendar days from start to end, ignoring the time of day."""
    return F.expr(f"datediff(CAST({end} AS date), CAST({start} AS date))")


def epoch_seconds(timestamp: str) -> Column:
    """Return the seconds since the Unix epoch."""
    return exact_seconds_between(_EPOCH, timestamp)


def day_of(timestamp: str) -> Column:
    """Return the date part of a timestamp."""
    return F.expr(f"CAST({timestamp} AS date)")


def month_of(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({timestamp} AS date), 'month')")


def hour_of(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC, the format of all stored timestamps."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})")


def utc_now() -> Column:
    """Return the current UTC time as ``timestamp_ntz``."""
    return to_utc_ntz("current_timestamp()")
